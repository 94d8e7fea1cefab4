"""Document queries against DuckDB over the same tables."""

import pytest

from ridelake.llm import exact_dedup, line_dedup
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (line_dedup.frequent_line_report, line_dedup.FREQUENT_LINES_SQL),
    (exact_dedup.exact_copy_groups, exact_dedup.EXACT_COPIES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, query, sql, size):
    folder = f"{data_root()}/{size}"
    assert_matches_sql(query(spark, folder), folder, sql)
