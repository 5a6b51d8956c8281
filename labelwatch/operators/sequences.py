"""Order-dependent helpers that stay distributed.

A running maximum over a totally ordered key would normally be a window with no
partition, which sends every row to one task. Here rows are cut into fixed blocks
of the key; each block computes its own running maximum in parallel, and the
maximum of all earlier blocks (one row per block) is carried in by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def carry_max(df: DataFrame, order_col: str, values: dict[str, str], inclusive: bool = True,
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """For each row add ``out = max(value)`` over rows whose ``order_col`` is at most
    (``inclusive``) or strictly below this row's. ``values`` maps output to input names.

    ``order_col`` must be an integral column with distinct values.
    """
    blk = "_carry_block"
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    staged = df.withColumn(blk, F.floor(F.col(order_col) / block))
    for out, value in values.items():
        staged = staged.withColumn(f"_in_{out}", F.max(value).over(within))
    per_block = staged.groupBy(blk).agg(*[F.max(v).alias(f"_bm_{o}") for o, v in values.items()])
    earlier = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of the key: small, bounded by key range / block.
    prefix = per_block.select(blk, *[F.max(f"_bm_{o}").over(earlier).alias(f"_prev_{o}") for o in values])
    joined = staged.join(prefix, blk, "left")
    for out in values:
        joined = joined.withColumn(out, F.greatest(F.col(f"_in_{out}"), F.col(f"_prev_{out}")))
    return joined.drop(blk, *[f"_in_{o}" for o in values], *[f"_prev_{o}" for o in values])
