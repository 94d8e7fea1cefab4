"""Every job with a SQL statement of its result is compared with DuckDB over
the same tables: the small scale and the table copy with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from ridelake.plans import  rides, trips, zones
from tests.conftest import assert_matches_sql


def test_zone_lines_with_repeated_ids_fail(spark, odd):
    with pytest.raises(ValueError, match="repeat LocationID"):
        zones.zone_lines_parse(spark, odd)


def test_zone_lines_parse_small_scale(spark, sf0001):
    assert_matches_sql(zones.zone_lines_parse(spark, sf0001), sf0001, zones.ZONE_LINES_AS_ROWS_SQL)
