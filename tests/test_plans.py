"""Physical plan shapes the jobs rely on at scale."""

import pytest

from labelwatch.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_preview_limits_each_batch_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.batch_preview(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_label_map_is_broadcast(spark, data_dir):
    plan = _plan(reports.label_enrich(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_store_reports_need_no_python(spark, data_dir):
    for job in (reports.label_stats_report, reports.retrain_report, reports.label_drift):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        assert "MapInArrow" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("job", [reports.label_drift, reports.label_distribution_shift, reports.label_share_movers])
def test_drift_reports_read_the_log_once(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1
