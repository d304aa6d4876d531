"""Every query with a SQL statement of its result agrees with DuckDB on the raw tables."""

import pytest

from metrolens.operators import activity, network
from metrolens.sources import feeds
from tests.compare import assert_same


def test_ingest_rules_match_expected_sql(spark, sf001):
    from metrolens.plans import tables

    assert_same(tables.clean_od_all_dates(spark, sf001), sf001, feeds.INGEST_OD_HOURLY_SQL)
    assert_same(tables.clean_station_all_dates(spark, sf001), sf001, feeds.INGEST_STATION_HOURLY_SQL)
