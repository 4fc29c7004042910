import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators import quality, reports
from tessera.operators.merge import KeyedTable
from tessera.plans import taxi
from tessera.sources.monthly import MissingMonthError, month_summary, read_monthly_parquet, read_stored_months, store_month
from tessera.streaming import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("fn,sql", [
    (taxi.payment_type_report, taxi.PAYMENT_TYPE_REPORT_SQL),
    (taxi.rate_code_report, taxi.RATE_CODE_REPORT_SQL),
    (taxi.revenue_components_report, taxi.REVENUE_COMPONENTS_SQL),
    (taxi.day_hour_report, taxi.DAY_HOUR_REPORT_SQL),
    (taxi.route_report, taxi.ROUTE_REPORT_SQL),
])
def test_reports_match_expected_sql_and_order(spark, sf, tmp_path, fn, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM '{sf}/taxi_trips.parquet'")
    got = fn(spark, sf, str(tmp_path), show=False).collect()
    want = con.execute(sql).fetchall()
    assert _norm(got) == _norm(want)
    if fn is not taxi.route_report:
        assert [tuple(r)[:2] for r in got] == [tuple(r)[:2] for r in want]


def test_report_csv_round_trip(spark, sf, tmp_path):
    out = str(tmp_path)
    taxi.rate_code_report(spark, sf, out, show=False)
    taxi.rate_code_report(spark, sf, out, show=False)  # a rerun replaces, never appends
    lines = [ln for f in sorted(os.listdir(f"{out}/df_rate_code")) if f.endswith(".csv")
             for ln in open(f"{out}/df_rate_code/{f}").read().splitlines()]
    assert lines[0] == "RateCodeID,TotalRevenue"
    assert lines[1].startswith(",")  # the null rate code is an empty field and sorts first
    assert len(lines) == 1 + taxi.rate_code_report(spark, sf, out, show=False).count()


def test_suite_counts(spark, sf, tmp_path):
    got = {r.report: r.rows for r in taxi.report_suite(spark, sf, str(tmp_path), show=False).collect()}
    assert set(got) == set(reports.REPORTS)
    assert got["df_vendor"] == taxi.vendor_report(spark, sf, str(tmp_path), show=False).count()
    with pytest.raises(FileNotFoundError, match="cannot read trip source"):
        taxi.report_suite(spark, str(tmp_path / "missing"), str(tmp_path), show=False)


def test_monthly_union_widens_and_names_missing_month(spark, tmp_path):
    a = spark.createDataFrame([(1, 2.5)], "VendorID int, fee double")
    b = spark.createDataFrame([(2, 1.5)], "VendorID bigint, Fee double")
    a.write.parquet(f"{tmp_path}/t_2023-01.parquet")
    b.write.parquet(f"{tmp_path}/t_2023-02.parquet")
    df = read_monthly_parquet(spark, str(tmp_path), 2023, [1, 2], "t_{year}-{month:02d}.parquet")
    assert dict(df.dtypes)["VendorID"] == "bigint" and df.count() == 2
    with pytest.raises(MissingMonthError, match="2023-03"):
        read_monthly_parquet(spark, str(tmp_path), 2023, [1, 2, 3], "t_{year}-{month:02d}.parquet")


def test_reports_from_drifting_monthly_files_without_trip_ids(spark, sf, tmp_path):
    trips = spark.read.parquet(f"{sf}/taxi_trips.parquet").drop("trip_id").limit(50).cache()
    for month in range(1, 13):
        # Files hold 50 trips each, whatever their pickup dates; the second is empty.
        file = trips.where(F.lit(month != 2)).withColumn("VendorID", F.col("VendorID").cast("bigint" if month % 2 else "int"))
        file = file if month % 2 else file.withColumnRenamed("airport_fee", "Airport_fee")
        file.write.parquet(f"{tmp_path}/yellow_tripdata_2023-{month:02d}.parquet")
    got = taxi.monthly_file_union(spark, str(tmp_path), 2023).collect()
    assert [(r.month, r.trips) for r in got] == [(m, 0 if m == 2 else 50) for m in range(1, 13)]
    assert got[1].revenue == 0 and got[0].revenue == got[11].revenue != 0
    out = str(tmp_path / "out")
    suite = taxi.report_suite(spark, str(tmp_path), out, show=False, year=2023, key=None)
    assert {r.report for r in suite.collect()} == set(reports.REPORTS)
    assert spark.read.csv(f"{out}/df_vendor", header=True).agg(F.sum("TripCount")).first()[0] == 550


def test_quarantine_reasons(spark):
    from datetime import datetime

    rows = [(1, datetime(2023, 5, 1, 10), datetime(2023, 5, 1, 9), -3.0),
            (2, datetime(2022, 12, 31, 23), datetime(2023, 1, 1, 0), 5.0),
            (3, datetime(2023, 5, 1, 10), datetime(2023, 5, 1, 10), 0.0)]
    df = spark.createDataFrame(rows, "trip_id bigint, tpep_pickup_datetime timestamp_ntz, "
                                     "tpep_dropoff_datetime timestamp_ntz, total_amount double")
    got = {r.trip_id: r.reasons for r in quality.quarantine_trips(df, 2023).collect()}
    assert got == {1: ["dropoff_before_pickup", "negative_total"], 2: ["pickup_outside_year"], 3: []}


def test_upsert_is_idempotent(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "trip_id")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "trip_id bigint, v string")
    table.merge(spark, batch)
    table.merge(spark, batch)
    table.merge(spark, spark.createDataFrame([(3, "c"), (1, "a")], "trip_id bigint, v string"))
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_stream_restart_does_not_double_count(spark, tmp_path):
    src = tmp_path / "src"
    trips = spark.createDataFrame(
        [(1, "2023-01-01 10:00:00", 5.0, 1.0, 1.0), (2, "2023-01-01 10:30:00", 2.5, None, 2.0)],
        "trip_id bigint, ts string, total_amount double, passenger_count double, trip_distance double"
    ).withColumn("tpep_pickup_datetime", F.to_timestamp_ntz("ts")).drop("ts")
    trips.write.parquet(f"{src}/b1")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    schema = spark.read.parquet(f"{src}/b1").schema
    stream = spark.readStream.schema(schema).parquet(f"{src}/*")
    jobs.day_hour_stream(spark, stream, ck, out)
    trips.filter("trip_id = 2").write.parquet(f"{src}/b2")  # a re-sent record after a restart
    jobs.day_hour_stream(spark, spark.readStream.schema(schema).parquet(f"{src}/*"), ck, out)
    row = spark.read.parquet(out).first()
    assert (row.TripCount, row.TotalRevenue, row.TotalPassengers) == (2, 7.5, 1.0)


def test_a_month_delivered_again_replaces_only_itself(spark, tmp_path):
    table = f"{tmp_path}/table"
    for name, rows in {"march": [(3, 1.0), (3, -2.0)], "april": [(4, 5.0)], "corrected": [(3, 1.0)], "empty": []}.items():
        spark.createDataFrame(rows, "VendorID int, total_amount double").write.parquet(f"{tmp_path}/{name}")

    def stored():
        return [(r.trips, r.revenue) for r in month_summary(read_stored_months(spark, table), [3, 4, 5], "file_month").collect()]

    for name, month in (("april", 4), ("march", 3)):
        store_month(spark, f"{tmp_path}/{name}", table, month)
    april = sorted((tmp_path / "table" / "month=04").rglob("*.parquet"))
    # A delivery that stopped halfway has no mark of completion.
    spark.read.parquet(f"{tmp_path}/corrected").write.parquet(f"{table}/month=03/delivery=2")
    (tmp_path / "table" / "month=03" / "delivery=2" / "_SUCCESS").unlink()
    assert stored() == [(2, -1.0), (1, 5.0), (0, 0.0)]
    for _ in range(2):
        store_month(spark, f"{tmp_path}/corrected", table, 3)
        assert stored() == [(1, 1.0), (1, 5.0), (0, 0.0)]
    store_month(spark, f"{tmp_path}/empty", table, 3)
    assert stored() == [(0, 0.0), (1, 5.0), (0, 0.0)]
    assert sorted((tmp_path / "table" / "month=04").rglob("*.parquet")) == april


def test_landing_continues_in_separately_started_runs(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("in", "trips", "checkpoint")]

    def arrive(month, ids):
        spark.createDataFrame([(i, float(i)) for i in ids], "trip_id bigint, fare double").write.parquet(f"{paths[0]}/trips_2023-{month:02d}.parquet")

    arrive(1, [1, 2, 2])
    jobs.land_monthly_files(spark, *paths)
    arrive(2, [2, 3])
    for _ in range(2):
        landed = jobs.land_monthly_files(spark, *paths)
        assert sorted((r.trip_id, r.file_month, r.run) for r in landed.collect()) == [(1, 1, 1), (2, 1, 1), (3, 2, 2)]


def test_reports_grow_with_each_monthly_file_alone(spark, tmp_path):
    """Totals are floored once over all months, and a month that runs again isn't counted twice."""
    columns = {c: "double" for names in reports.REPORT_COLUMNS.values() for c in names} | {
        "VendorID": "int", reports.PICKUP: "timestamp", "PULocationID": "bigint", "DOLocationID": "bigint"}
    schema = ", ".join(f"{c} {t}" for c, t in columns.items())

    def trip(month, total):
        values = {"VendorID": 1, "payment_type": 1.0, reports.PICKUP: datetime(2023, month, 5, 10, 30), "PULocationID": 7, "DOLocationID": 8}
        return tuple({**dict.fromkeys(columns), **values, "total_amount": total}[c] for c in columns)

    def add(month, rows):
        file = f"{tmp_path}/in/{month}-{len(list(tmp_path.glob('in/*')))}"
        spark.createDataFrame(rows, schema).write.parquet(file)
        got = taxi.add_month_to_reports(spark, file, month, f"{tmp_path}/totals", f"{tmp_path}/reports").collect()
        return {r.report: (r.rows, r.trips, r.revenue) for r in got}

    empty = add(1, [])
    assert empty["df_vendor"] == (0, 0, None) and empty["df_routes"] == (0, 0, 0.0)
    assert add(2, [trip(2, 0.006), trip(2, 1.0)])["df_routes"] == (1, 2, 1.0)
    for _ in range(2):
        both = add(3, [trip(3, 0.006)])
        assert both["df_routes"] == (1, 3, 1.01) and both["df_day_hour"] == (2, 3, 1.0)
        assert both["df_payment_type"] == both["df_rate_code"] == (1, None, 1.01) and both["df_rev"] == (1, None, None)


def test_files_that_have_arrived_share_a_batch(spark, tmp_path):
    from tessera.streaming import jobs

    # Made up: five files, each with one trip that is in all of them.
    spark.range(10).selectExpr("id DIV 2 * (id % 2) AS trip_id", "id AS file").repartitionByRange(5, "file").write.parquet(f"{tmp_path}/trips.parquet")
    trips = jobs.stream_table(spark, str(tmp_path), "trips").select("trip_id")
    jobs.dedup_landing(spark, trips, f"{tmp_path}/checkpoint", f"{tmp_path}/landed")
    assert sorted(r.trip_id for r in spark.read.parquet(f"{tmp_path}/landed").collect()) == [0, 1, 2, 3, 4]
    assert [p.name for p in (tmp_path / "checkpoint" / "commits").iterdir() if not p.name.startswith(".")] == ["0"]


def test_landing_stores_changes_of_the_state_only(spark, tmp_path):
    spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 7.0)], "trip_id long, total_amount double").write.parquet(str(tmp_path / "taxi_trips.parquet"))
    jobs.dedup_landing(spark, jobs.stream_table(spark, str(tmp_path), "taxi_trips"), str(tmp_path / "checkpoint"), str(tmp_path / "landed"))
    assert sorted(r.trip_id for r in spark.read.parquet(str(tmp_path / "landed")).collect()) == [1, 2]
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
