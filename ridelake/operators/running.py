"""Running aggregates that share a busy key among many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, keys: list[str], block: str, order: str, value: str, out: str,
            kind: str = "max", inclusive: bool = True) -> DataFrame:
    """Add the running ``max`` or ``sum`` of ``value`` per key in the order of ``order``.

    ``block`` cuts the order into stretches, such as the day of a time. Each
    stretch is summed up first, a window over these few rows gives the value
    at which a stretch opens, and only rows of one key and stretch are sorted
    together. ``order`` must be unique per key. Without ``inclusive``, the
    row itself does not count. Null before the first value.
    """
    agg = {"max": F.max, "sum": F.sum}[kind]
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        df.groupBy(*keys, block).agg(agg(value).alias("_total"))
        .select(*keys, block, agg("_total").over(earlier).alias("_opening"))
    )
    inside = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    own, before = agg(value).over(inside), F.col("_opening")
    both = F.greatest(before, own) if kind == "max" else F.coalesce(before + own, before, own)
    return df.join(opening, [*keys, block]).withColumn(out, both).drop("_opening")
