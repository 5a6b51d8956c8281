"""How fast the cluster has to score to keep its delay goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.session import checkpoint_root

#: Seconds of request time that one task looks at in one piece.
BLOCK_S = 60


def required_scoring_rate(messages: DataFrame, goal_s: int = 60) -> DataFrame:
    """For each UTC day, the smallest steady rate at which every request is scored within ``goal_s`` seconds, if
    requests are scored in order and none waits when the day starts: ``day, n_requests, required_rate``.

    The rate has to cover the busiest stretch: the one with the most requests per second of its length plus
    the goal. To find it without comparing all stretches, start from a stretch's rate and look for the one
    with the largest excess of requests over that rate; its rate is higher, and no stretch exceeds the last one.
    This takes a few rounds. A round finds the best first and last requests within each minute, and then
    across the minutes of a day, so no task holds more than a minute of requests or a day of minutes.
    """
    checkpoint_root(messages.sparkSession)
    second = F.unix_micros("msg_ts") / 1e6
    midnight = F.unix_timestamp(F.date_trunc("day", "msg_ts"))
    arrivals = (messages.select(F.to_date("msg_ts").alias("day"), F.floor(second / BLOCK_S).alias("block"), (second - midnight).alias("s"))
                .groupBy("day", "block", "s").agg(F.count(F.lit(1)).alias("n")))
    in_block = Window.partitionBy("day", "block").orderBy("s")
    arrivals = arrivals.withColumn("after", F.sum("n").over(in_block)).withColumn("before", F.col("after") - F.col("n")).checkpoint()
    blocks = arrivals.groupBy("day", "block").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").checkpoint()
    rates = arrivals.groupBy("day").agg(F.sum("n").alias("n_requests")).withColumn("rate", F.col("n_requests") / (86400 + goal_s)).checkpoint()
    while True:
        better = _busier(arrivals, blocks, rates, goal_s).checkpoint()
        if not better.where("grew").limit(1).count():
            return better.select("day", "n_requests", F.col("rate").alias("required_rate"))
        rates = better.drop("grew")


def _busier(arrivals: DataFrame, blocks: DataFrame, rates: DataFrame, goal_s: int) -> DataFrame:
    """For each day the rate of the stretch that exceeds the day's present rate most, if one does."""
    # A stretch from s to t exceeds the rate by last(t) - first(s) - goal_s * rate requests.
    first, last = F.col("before") - F.col("rate") * F.col("s"), F.col("after") - F.col("rate") * F.col("s")
    so_far = Window.partitionBy("day", "block").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    point = lambda value, count: F.struct(value.alias("value"), F.col(count).alias("count"), F.col("s").alias("s"))
    # There is one rate for each day.
    within = arrivals.join(F.broadcast(rates), "day").withColumn("from", F.min(point(first, "before")).over(so_far)).withColumn("to", point(last, "after"))
    stretch = F.struct((F.col("to.value") - F.col("from.value")).alias("excess"), (F.col("to.count") - F.col("from.count")).alias("n"), (F.col("to.s") - F.col("from.s")).alias("length"))
    best = within.groupBy("day", "block").agg(
        F.max(stretch).alias("inside"), F.min(point(first, "before")).alias("from"), F.max("to").alias("to"))
    # Counts within a block start at zero, so those of the blocks before are added.
    best = best.join(blocks, ["day", "block"])
    shifted = lambda c: F.struct((F.col(c)["value"] + F.col("earlier")).alias("value"), (F.col(c)["count"] + F.col("earlier")).alias("count"), F.col(c)["s"].alias("s"))
    before = Window.partitionBy("day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    across = best.select("day", "block", "inside", shifted("from").alias("from"), shifted("to").alias("to")).withColumn("from", F.min("from").over(before))
    found = across.groupBy("day").agg(F.max(F.greatest("inside", stretch)).alias("best"))
    rate = F.col("best.n") / (F.col("best.length") + goal_s)
    return rates.join(found, "day").select("day", "n_requests", F.greatest("rate", rate).alias("rate"), (rate > F.col("rate") * (1 + 1e-12)).alias("grew"))
