import numpy as np
from pyspark.sql import functions as F

from tessera.plans import scan_dataset
from tests.test_images import make_png


def _write(folder, files):
    for path, content in files.items():
        target = folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(folder)


def test_new_scans_join_the_dataset_once(spark, tmp_path):
    """Made up: flat pictures, each told by its grey level, in class folders named like numbers."""
    def flat(level, colour=True):
        shape = (3, 4, 3 if colour else 1)
        return make_png(np.full(shape, level, np.uint8), 2 if colour else 0)

    dataset = f"{tmp_path}/dataset"
    before = {"data/01/a.png": flat(10), "data/01/b.png": flat(20), "data/02/c.png": flat(10)}
    splits = spark.createDataFrame([(p, "test") for p in before], "path string, split string")
    scan_dataset.start_dataset(spark, _write(tmp_path / "before", before), splits, dataset)
    stored = {f: f.stat().st_mtime_ns for f in (tmp_path / "dataset").rglob("*.parquet")}

    arriving = {"data/02/x.png": flat(10, colour=False), "data/02/new.png": flat(30), "data/01/same.png": flat(30),
                "data/01/other.png": flat(40), "data/01/broken.png": flat(50)[:-20], "data/01/notes.txt": b"notes"}
    folder = _write(tmp_path / "arriving", arriving)
    first = {r.path: r for r in scan_dataset.add_scans(spark, folder, dataset).collect()}
    assert {p: r.same_as for p, r in first.items()} == {
        "data/02/x.png": "data/01/a.png", "data/02/new.png": "data/01/same.png", "data/01/same.png": None, "data/01/other.png": None}
    assert all((r.split is None) == (r.same_as is not None) for r in first.values())
    excluded = {r.reason: r.files for r in spark.read.parquet(f"{dataset}/excluded/delivery=2").collect()}
    assert excluded == {"not an image name": 1, "unreadable": 1}

    again = scan_dataset.add_scans(spark, folder, dataset)
    assert again.count() == 4 and again.filter(F.col("same_as").isNull() | F.col("split").isNotNull()).count() == 0
    kept = {r.path: (bytes(r.content), r.label) for r in scan_dataset.stored_scans(spark, dataset).collect()}
    assert kept == {p: (c, p.split("/")[1]) for p, c in {**before, **arriving}.items() if p in before or p in ("data/01/same.png", "data/01/other.png")}
    assert all(f.stat().st_mtime_ns == at for f, at in stored.items())
