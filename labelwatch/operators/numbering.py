"""Gapless numbering of rows in a total order without a global window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Instead the
rows are range-partitioned and sorted; each row's position inside its partition
comes from ``monotonically_increasing_id`` (partition id in the upper bits, position
in the lower), and each partition's first number is the sum of the sizes of the
partitions before it: one small row per partition, joined back.

The sorted, numbered intermediate is checkpointed (written under the cluster's
checkpoint folder), so the range boundaries are computed once and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.session import checkpoint_root

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], start: int = 1, out_col: str = "request_id") -> DataFrame:
    """Add ``out_col`` = start, start + 1, ... in ascending ``order_cols`` order.

    Strings compare by UTF-8 bytes. Rows equal in ``order_cols`` get distinct numbers
    in an unspecified order.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order_cols)
    positioned = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    positioned = positioned.withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small and bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *df.columns,
        (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint").alias(out_col),
    )
