import os

import pytest

from tessera.operators import reports
from tessera.plans import booking, runs
from tessera.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_python_free(spark, sf):
    trips = read_table(spark, sf, "taxi_trips")
    df = reports.day_hour_report(reports.distinct_trips(trips, reports.REPORT_COLUMNS["df_day_hour"]))
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("fare_amount", "PULocationID", "airport_fee", "VendorID"):
        assert unused not in scan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [runs.binary_run_metrics, runs.best_epoch_per_metric, booking.search_day_of_year])
def test_tabular_jobs_stay_in_the_jvm(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)
