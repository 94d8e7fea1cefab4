"""Search of one table in another, in parts whose size does not grow with the tables."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def parts_for(rows: int, most: int) -> int:
    """Number of parts of about ``most`` rows; at least one."""
    return max(1, -(-rows // most))


def search_in_parts(left: DataFrame, left_id: str, left_parts: int, right: DataFrame, right_id: str, right_parts: int,
                    search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``search`` to every part of ``left`` with every part of ``right``.

    The id columns deal the rows into parts by their hash, so rows of one id
    share a part. Each pair of parts is a task's work of its own. ``search``
    sees only pairs of parts that both have rows.
    """
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def part(name: str, of: int) -> Column:
        return F.pmod(F.xxhash64(name, F.lit("part")), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        return search(a, b).cast(columns) if len(a) and len(b) else columns.empty_table()

    left = left.withColumn("left_part", part(left_id, left_parts)).withColumn("right_part", every(right_parts))
    right = right.withColumn("right_part", part(right_id, right_parts)).withColumn("left_part", every(left_parts))
    keys = ["left_part", "right_part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)
