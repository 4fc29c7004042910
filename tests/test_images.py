import struct
import zlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from tessera.operators import images
from tessera.plans import scans


def make_png(pixels: np.ndarray, color_type: int = 2, filter_type: int = 0) -> bytes:
    """Build a small PNG in memory (used to test the decoder and image operators)."""
    h, w = pixels.shape[:2]
    raw = b"".join(bytes([filter_type]) + _filter(pixels[r].tobytes(), pixels[r - 1].tobytes() if r else None,
                                                   filter_type, pixels.shape[2] if pixels.ndim == 3 else 1)
                   for r in range(h))

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _filter(line: bytes, prev: bytes | None, kind: int, bpp: int) -> bytes:
    if kind == 0:
        return line
    out = bytearray(len(line))
    for i, v in enumerate(line):
        a = line[i - bpp] if i >= bpp else 0
        b = prev[i] if prev else 0
        if kind == 1:
            out[i] = (v - a) & 0xFF
        elif kind == 2:
            out[i] = (v - b) & 0xFF
    return bytes(out)


def test_downscale_geometry():
    img = np.zeros((52, 103, 3), np.uint8)
    assert images.nearest_downscale(img).shape == (10, 20, 3)
    assert images.nearest_downscale(np.zeros((4, 4, 3), np.uint8)) is None


def test_bilinear_resize_constant_and_range():
    img = np.full((7, 9, 3), 200, np.uint8)
    out = images.bilinear_resize(img, 299, 299)
    assert out.shape == (299, 299, 3) and np.allclose(out, 200.0)


def test_image_table_operators(spark):
    px = np.zeros((20, 30, 3), np.uint8)
    px[..., 0] = 10
    px[..., 1] = 20
    px[..., 2] = 30
    # made-up file tree for the test: a truncated PNG, a stray text file, a loose file and a split-folder copy
    files = spark.createDataFrame([
        ("data/a/one.png", make_png(px)), ("data/a/two.PNG", make_png(px)),
        ("data/b/broken.png", make_png(px)[:40]), ("data/b/notes.txt", b"hello"),
        ("data/loose.png", make_png(px)), ("data/train_test_val/test/a/x.png", make_png(px))],
        "path string, content binary")
    manifest = images.image_manifest(files.select("path"))
    assert sorted(r.path for r in manifest.collect()) == [
        "data/a/one.png", "data/a/two.PNG", "data/b/broken.png", "data/b/notes.txt"]
    decoded = images.decode_images(manifest.join(files, "path"))
    reasons = {r.path: r.reason for r in decoded.collect()}
    assert reasons["data/b/broken.png"] == "unreadable" and reasons["data/b/notes.txt"] == "not an image name"
    ok = decoded.filter("reason IS NULL")
    swapped = images.swap_channels(ok).first()
    assert list(swapped.pixels[:3]) == [30, 20, 10]
    cropped = images.crop(ok, 4, 2, 16, 12).first()
    assert (cropped.height, cropped.width, len(cropped.pixels)) == (12, 16, 12 * 16 * 3)
    scaled = images.rescale(ok).first()
    assert abs(scaled.pixels[0] - 10 / 255) < 1e-7
    bright = images.brightness(ok, epoch=1, seed=42).collect()
    assert all(-51 <= r.offset <= 51 for r in bright)
    assert all(0 <= v <= 255 for r in bright for v in r.pixels)


def test_read_image_folder_returns_rgb(spark, tmp_path):
    px = np.zeros((4, 6, 3), np.uint8)
    px[..., 0], px[..., 1], px[..., 2] = 10, 20, 30
    (tmp_path / "cls").mkdir()
    (tmp_path / "cls" / "img.png").write_bytes(make_png(px))
    row = images.read_image_folder(spark, str(tmp_path)).first()
    assert (row.label, row.height, row.width, row.channels) == ("cls", 4, 6, 3)
    assert list(row.pixels[:3]) == [10, 20, 30]


def test_a_folder_of_pictures_is_listed_and_decoded(spark, tmp_path):
    px = np.full((4, 6, 3), 7, np.uint8)
    # Made up: a name with a space and an accent, a PNG called .jpg, a broken file, notes, and files outside class folders.
    for name, data in {"a/é one.png": make_png(px), "a/two.JPG": make_png(px), "b/cut.png": make_png(px)[:50], "b/notes.txt": b"hello",
                       "loose.png": make_png(px), "train_test_val/x.png": make_png(px)}.items():
        path = tmp_path / "data" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    found = {r.path: (r.label, r.reason) for r in images.picture_files(spark, str(tmp_path)).collect()}
    assert found == {"data/a/é one.png": ("a", None), "data/a/two.JPG": ("a", None), "data/b/cut.png": ("b", "unreadable"),
                     "data/b/notes.txt": ("b", "not an image name")}
    summary = images.image_summary(images.read_image_folder(spark, str(tmp_path)), size=16)
    paths = {r[0]: r.mean_red for r in summary.select(images.path_below(str(tmp_path), F.col("path")), "mean_red").collect()}
    assert paths["data/a/é one.png"] == paths["data/a/two.JPG"] == 7


def test_scan_jobs_keep_class_names_and_count_what_they_leave_out(spark, tmp_path):
    # Made up: class folders named like numbers, and a picture too small for the box.
    big, small = make_png(np.zeros((20, 30, 3), np.uint8)), make_png(np.zeros((5, 5, 3), np.uint8))
    rows = [(f"data/0{i % 2 + 1}/{i}.png", big) for i in range(20)] + [("data/01/small.png", small)]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{tmp_path}/scan_files.parquet")
    for _ in range(2):
        stored = scans.scan_split_materialize(spark, str(tmp_path), f"{tmp_path}/splits").collect()
        assert {r.label for r in stored} == {"01", "02"} and sum(r.files for r in stored) == 21
    assert scans.scan_image_crop(spark, str(tmp_path), f"{tmp_path}/crop").count() == 20
    assert spark.read.parquet(f"{tmp_path}/crop/excluded").first().excluded == 1


def test_model_input_never_shuffles_resized_pixels(spark, tmp_path):
    # Made up: one-coloured pictures in two class folders.
    rows = [(f"data/{'ab'[i % 2]}/{i}.png", make_png(np.full((4, 6, 3), 51 * i, np.uint8))) for i in range(4)]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{tmp_path}/scan_files.parquet")
    made = scans.scan_model_input(spark, str(tmp_path))
    found = {r.path[-5]: (r.label_index, r.one_hot, round(r.pixels[0], 4), len(r.pixels)) for r in made.collect()}
    assert found == {str(i): (i % 2, [1 - i % 2, i % 2], round(0.2 * i, 4), 299 * 299 * 3) for i in range(4)}
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Join")  # the plan lists the last step first


def test_resizing_equals_the_four_corner_formula():
    img = np.random.default_rng(1).integers(0, 256, (5, 7, 3)).astype(np.float64)
    out = images.bilinear_resize(img, 11, 13)
    y, x = ((np.arange(n) + 0.5) * m / n - 0.5 for n, m in ((11, 5), (13, 7)))
    for i, j in ((0, 0), (5, 6), (10, 12), (3, 9)):
        a, b = np.clip(y[i], 0, 4), np.clip(x[j], 0, 6)
        t, l = int(a), int(b)
        u, r = min(t + 1, 4), min(l + 1, 6)
        top, bottom = (img[k, l] * (1 - (b - l)) + img[k, r] * (b - l) for k in (t, u))
        assert np.array_equal(out[i, j], top * (1 - (a - t)) + bottom * (a - t))
