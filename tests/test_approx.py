import os

import duckdb
import pytest

from tessera.plans import taxi


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_daily_distinct_routes_within_five_percent(spark, sf):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM '{sf}/taxi_trips.parquet'")
    exact = {r[0]: (r[1], r[2]) for r in con.execute(taxi.DAILY_TRIPS_SQL).fetchall()}
    got = {r.pickup_date: (r.trips, r.routes) for r in taxi.daily_distinct_routes(spark, sf).collect()}
    assert set(got) == set(exact)
    for day, (trips, routes) in got.items():
        assert trips == exact[day][0]
        assert abs(routes - exact[day][1]) <= 0.05 * exact[day][1]


def test_fare_quantiles_rank_error(spark, sf):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT DISTINCT * FROM '{sf}/taxi_trips.parquet'")
    for row in taxi.fare_quantiles(spark, sf).collect():
        values = [v for (v,) in con.execute(
            f"SELECT total_amount FROM t WHERE payment_type = {row.payment_type}").fetchall()]
        n = len(values)
        assert n == row.trips
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            assert v in values
            smaller = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert smaller <= (q + 0.01) * n and at_most >= (q - 0.01) * n
