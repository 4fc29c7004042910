import os
import random

import duckdb
import pytest

from tessera.operators.dependencies import column_dependencies
from tessera.operators.evaluation import threshold_curve
from tessera.plans import runs


@pytest.mark.parametrize("job, sql", [(runs.binary_threshold_curve, runs.BINARY_THRESHOLD_CURVE_SQL),
                                      (runs.training_length_comparison, runs.TRAINING_LENGTH_COMPARISON_SQL)])
def test_jobs_match_sql(spark, data_dir, job, sql):
    source, con = os.path.join(data_dir, "sf0.01"), duckdb.connect()
    for name in ("model_scores", "fit_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'")

    def rows(found):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found), key=str)

    assert rows(map(tuple, job(spark, source).collect())) == rows(con.execute(sql).fetchall())


def test_thresholds_closer_than_a_range_are_told_apart(spark):
    draw = random.Random(2)
    scored = [("a", draw.choice([0.5, 0.50001, draw.random()]), draw.randrange(2)) for _ in range(300)] + [("b", 1.0, 0), ("b", 0.0, 0)]
    found = {(r.run, r.threshold): tuple(r)[2:] for r in threshold_curve(spark.createDataFrame(scored, "run string, p double, y int"), ["run"], "y", "p").collect()}
    expected = {}
    for run, t, _ in scored:
        flagged = [y for g, p, y in scored if g == run and p >= t]
        positives = sum(y for g, _, y in scored if g == run)
        expected[run, t] = (len(flagged), sum(flagged), sum(flagged) / len(flagged), sum(flagged) / positives if positives else 0.0)
    assert found == expected


def test_dependencies_match_all_pairs(spark):
    draw = random.Random(3)
    rows = [(i, i // 2, draw.randrange(3)) for i in (draw.randrange(8) for _ in range(40))]
    found = {(r.leader, r.follower): tuple(r)[2:] for r in column_dependencies(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"]).collect()}
    pairs = [(x, y) for i, x in enumerate(rows) for y in rows[:i]]
    for (leader, follower), (n, agreement, chance) in found.items():
        i, j = "abc".index(leader), "abc".index(follower)
        same = [x[j] == y[j] for x, y in pairs if x[i] == y[i]]
        assert n == len(same) and agreement == pytest.approx(sum(same) / len(same))
        assert chance == pytest.approx(sum(x[j] == y[j] for x, y in pairs) / len(pairs))
    assert len(found) == 6 and found["a", "b"][1] == 1
    none = column_dependencies(spark.createDataFrame([], "a int, b int"), ["a", "b"]).first()
    assert tuple(none)[2:] == (0, None, None)
