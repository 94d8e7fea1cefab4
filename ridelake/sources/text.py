"""Zone rows from raw comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_FIELDS = ("LocationID", "Borough", "Zone", "service_zone")


def _unquote(col):
    """Remove one pair of surrounding double quotes, keeping inner text exactly."""
    return F.regexp_replace(col, r'^"(.*)"$', "$1")


def parse_zone_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split ``id,"Borough","Zone","service_zone"`` lines into typed zone rows.

    Lines that do not give exactly four fields with a whole-number first
    field are dropped; that removes the header and blank lines. Values such
    as NA, NV and N/A stay text.
    """
    parts = F.split(F.col(value_col), ",", -1)
    fields = [_unquote(F.get(parts, i)) for i in range(4)]
    return (
        lines.select(parts.alias("_p"), *[f.alias(n) for f, n in zip(fields, ZONE_FIELDS)])
        .where((F.size("_p") == 4) & F.col("LocationID").rlike(r"^[+-]?[0-9]+$"))
        .select(
            F.col("LocationID").try_cast("bigint").alias("LocationID"),
            "Borough", "Zone", "service_zone",
        )
        .where(F.col("LocationID").isNotNull())
    )
