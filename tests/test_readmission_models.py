import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling
from tessera.plans import readmission


def test_unseen_values_have_no_indicator_and_no_share(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    _, prep = readmission.fit_feature_table(spark, source)
    raw = readmission.complete_encounters(spark, source)[0].limit(1)
    new = raw.withColumns({"gender": F.lit("unseen"), "diag_2": F.lit("unseen")})
    features = dict(zip(prep.feature_names, readmission.encode_new(new, prep).first().features, strict=True))
    assert features["diag_2_freq"] == 0 and not any(v for f, v in features.items() if f.startswith("gender_"))


def test_group_folds_are_level_and_keep_groups_whole(spark):
    rows = spark.createDataFrame([(g,) for g in [None, *range(10)] for _ in range(3 if g else 40)], "g int")
    folded = sampling.group_kfold(rows, "g", 4)
    groups = folded.distinct().groupBy("fold").count().collect()
    assert folded.count() == rows.count() and sorted(r["count"] for r in groups) == [2, 3, 3, 3]
