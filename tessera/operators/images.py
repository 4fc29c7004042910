"""Image-table operators: one row per image, pixels as row-major RGB.

Decoding and pixel geometry run in tasks with NumPy (vectorised per image);
everything else (manifests, splits, joins, labels) is plain DataFrame work.
Only ``spread`` shuffles: otherwise each image is transformed where it lies.
"""

from __future__ import annotations

import math
import re
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_uniform
from tessera.session import ship_package
from tessera.sources.pictures import holds_picture

IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg", ".bmp", ".gif")
SPLIT_FOLDER = "train_test_val"
ROWS_AT_ONCE = 16
IMAGES_PER_TASK = 256

DECODED_SCHEMA = ("path string, label string, height int, width int, channels int, pixels binary, "
                  "reason string")


def image_manifest(files: DataFrame, root: str = "data", *more: F.Column, skip_folder: str = SPLIT_FOLDER) -> DataFrame:
    """(path, label) and ``more`` columns for every file directly inside a class folder ``<root>/<label>/<file>``."""
    parts = F.split(F.col("path"), "/")
    return (files.filter((F.size(parts) == 3) & (parts[0] == F.lit(root)) & (parts[1] != F.lit(skip_folder)))
            .select("path", parts[1].alias("label"), *more))


def spread(images: DataFrame, count: int) -> DataFrame:
    """Deal ``count`` images to tasks: files are small beside what is made of them, so their size says little about the work."""
    return images.repartition(max(images.sparkSession.sparkContext.defaultParallelism, -(-count // IMAGES_PER_TASK)))


def has_image_name(path_col: str = "path") -> F.Column:
    lower = F.lower(F.col(path_col))
    cond = F.lit(False)
    for ext in IMAGE_EXTENSIONS:
        cond = cond | lower.endswith(ext)
    return cond


def _decode_batches(batches):
    from tessera.sources.png import PngError, decode_png

    for pdf in batches:
        out = {k: [] for k in ("path", "label", "height", "width", "channels", "pixels", "reason")}
        for path, label, content, named in zip(pdf["path"], pdf["label"], pdf["content"], pdf["named"]):
            h = w = c = None
            px = None
            reason = None
            if not named:
                reason = "not an image name"
            else:
                try:
                    h, w, px = decode_png(bytes(content) if content is not None else b"")
                    c = 3
                except (PngError, ValueError, struct.error):
                    reason = "unreadable"
            for k, v in (("path", path), ("label", label), ("height", h), ("width", w), ("channels", c),
                         ("pixels", px), ("reason", reason)):
                out[k].append(v)
        yield pd.DataFrame(out).astype({"height": "Int32", "width": "Int32", "channels": "Int32"})


def decode_images(manifest_with_content: DataFrame) -> DataFrame:
    """Decode every file; ``reason`` is null for decoded images, else why the file was excluded."""
    ship_package(manifest_with_content.sparkSession)
    df = manifest_with_content.select("path", "label", "content", has_image_name().alias("named"))
    return df.mapInPandas(_decode_batches, DECODED_SCHEMA)


def read_image_folder(spark, root: str) -> DataFrame:
    """Decode a folder-per-class tree with Spark's image source into the decoded-image layout.

    Spark decodes to BGR (or BGRA, or one grey channel); rows are converted to
    RGB with three channels, and the label is the parent folder name.
    Undecodable files are dropped by the source.
    """
    ship_package(spark)
    imgs = (spark.read.format("image").option("dropInvalid", "true").option("recursiveFileLookup", "true")
            .load(root))
    # The source percent-encodes paths.
    path = F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B")))
    flat = imgs.select(path.alias("path"), F.col("image.height").alias("height"),
                       F.col("image.width").alias("width"), F.col("image.nChannels").alias("n"),
                       F.col("image.data").alias("data"))

    def fn(r):
        h, w, n = r["height"], r["width"], r["n"]
        a = np.frombuffer(bytes(r["data"]), dtype=np.uint8).reshape(h, w, n)
        rgb = np.repeat(a, 3, axis=2) if n == 1 else a[..., 2::-1]
        label = r["path"].rstrip("/").split("/")[-2]
        return {"path": r["path"], "label": label, "height": h, "width": w, "channels": 3,
                "pixels": np.ascontiguousarray(rgb).tobytes()}

    return _map_rows(flat, fn, "path string, label string, height int, width int, channels int, pixels binary")


def picture_files(spark, folder: str, root: str = "data") -> DataFrame:
    """Files of the class folders below ``folder``: ``path`` from there on, ``label``, and ``reason`` if one is left out.

    Only names and reasons leave the tasks. Spark lists neither empty files nor names that start with ``.`` or ``_``.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.withColumn("path", path_below(folder, F.col("path")))

    @F.pandas_udf("boolean")
    def whole(content: pd.Series) -> pd.Series:
        return content.map(lambda c: holds_picture(bytes(c)))

    reason = F.when(~has_image_name(), "not an image name").when(~whole("content"), "unreadable")
    return image_manifest(files, root, reason.alias("reason"))


def path_below(folder: str, path: F.Column) -> F.Column:
    """The part of a file's path below ``folder``, however its scheme is written."""
    plain = re.sub(r"^[a-z0-9]+:/*", "/", folder).rstrip("/")
    return F.substring_index(path, f"{plain}/", -1)


def exclusion_counts(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("files"))


def _pixels(row_pixels, h: int, w: int) -> np.ndarray:
    return np.frombuffer(bytes(row_pixels), dtype=np.uint8).reshape(h, w, 3)


def bilinear_resize(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Half-pixel-centred bilinear sampling, clamped at the borders, no antialiasing; float64 result."""
    h, w = img.shape[:2]
    y = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    x = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(y).astype(int)
    x0 = np.floor(x).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (y - y0)[:, None]
    wx = (x - x0)[None, :, None]
    a = img.astype(np.float64)
    # Along x first: that is done once for each row of the picture, not for each row of the result.
    across = (a[:, x0] * (1 - wx) + a[:, x1] * wx).reshape(h, -1)
    out, below = across[y0], across[y1]
    out *= 1 - wy
    below *= wy
    out += below
    return out.reshape(out_h, out_w, -1)


def nearest_downscale(img: np.ndarray, factor: int = 5) -> np.ndarray | None:
    """Width W // factor, height floor(w * H / W); exact nearest-neighbour pick; None when empty."""
    h, w = img.shape[:2]
    new_w = w // factor
    new_h = math.floor(new_w * (h / w))
    if new_w == 0 or new_h == 0:
        return None
    rows = np.minimum(np.floor((np.arange(new_h) + 0.5) * h / new_h).astype(int), h - 1)
    cols = np.minimum(np.floor((np.arange(new_w) + 0.5) * w / new_w).astype(int), w - 1)
    return img[rows][:, cols]


ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}


def _column(values: list, kind: str) -> pa.Array:
    """Values of one column; arrays of numbers are joined and cut by offsets, since they may hold a picture's every pixel."""
    if not kind.startswith("array<"):
        return pa.array(values, ARROW_TYPES[kind])
    numbers = {"array<float>": np.float32, "array<double>": np.float64}[kind]
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, numbers), *values], dtype=numbers)))


def _map_rows(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply ``fn(row dict) -> row dict | None`` to every row inside Arrow batches."""
    ship_package(df.sparkSession)
    fields = dict(f.strip().split(" ") for f in schema.split(","))

    def run(batches):
        for batch in batches:
            # Results can be far larger than the images they come from, so they go on a few at a time.
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = [r for r in map(fn, batch.slice(start, ROWS_AT_ONCE).to_pylist()) if r is not None]
                yield pa.RecordBatch.from_arrays([_column([r[f] for r in out], kind) for f, kind in fields.items()], names=list(fields))

    return df.mapInArrow(run, schema)


def resize(decoded: DataFrame, size: int = 299, scale: float | None = None, more: dict[str, str] | None = None) -> DataFrame:
    """Bilinear resize to size x size; with ``scale`` the values are also divided by it (float32).

    ``more`` names further columns to keep, with their types: results are so large that a later join would be costly.
    """
    more = more or {}

    def fn(r):
        out = bilinear_resize(_pixels(r["pixels"], r["height"], r["width"]), size, size)
        vals = out.astype(np.float32) if scale is None else (out / scale).astype(np.float32)
        return {"path": r["path"], "height": size, "width": size, "pixels": vals.ravel()} | {c: r[c] for c in more}

    return _map_rows(decoded.select("path", "height", "width", "pixels", *more), fn,
                     ", ".join(["path string, height int, width int, pixels array<float>", *(f"{c} {kind}" for c, kind in more.items())]))


def rescale(decoded: DataFrame) -> DataFrame:
    """Byte values to [0, 1] in single precision."""

    def fn(r):
        v = np.frombuffer(bytes(r["pixels"]), dtype=np.uint8).astype(np.float32) / np.float32(255.0)
        return {"path": r["path"], "height": r["height"], "width": r["width"], "pixels": v}

    return _map_rows(decoded.select("path", "height", "width", "pixels"), fn,
                     "path string, height int, width int, pixels array<float>")


def swap_channels(decoded: DataFrame) -> DataFrame:
    """RGB <-> BGR: first and third value of every pixel exchanged."""

    def fn(r):
        img = _pixels(r["pixels"], r["height"], r["width"])
        return {"path": r["path"], "height": r["height"], "width": r["width"],
                "pixels": np.ascontiguousarray(img[..., ::-1]).tobytes()}

    return _map_rows(decoded.select("path", "height", "width", "pixels"), fn,
                     "path string, height int, width int, pixels binary")


def crop(decoded: DataFrame, left: int, top: int, width: int, height: int) -> DataFrame:
    """Cut a box out of every image that holds it; images too small for the box are dropped."""
    fits = (F.col("width") >= left + width) & (F.col("height") >= top + height)

    def fn(r):
        img = _pixels(r["pixels"], r["height"], r["width"])
        box = img[top:top + height, left:left + width]
        return {"path": r["path"], "height": height, "width": width, "pixels": np.ascontiguousarray(box).tobytes()}

    return _map_rows(decoded.filter(fits).select("path", "height", "width", "pixels"), fn,
                     "path string, height int, width int, pixels binary")


def crop_exclusions(decoded: DataFrame, left: int, top: int, width: int, height: int) -> DataFrame:
    fits = (F.col("width") >= left + width) & (F.col("height") >= top + height)
    return decoded.filter(~fits).agg(F.count(F.lit(1)).alias("excluded"))


def downscale(decoded: DataFrame, factor: int = 5) -> DataFrame:
    """Nearest-neighbour shrink to a fifth of the width, keeping aspect ratio."""

    def fn(r):
        small = nearest_downscale(_pixels(r["pixels"], r["height"], r["width"]), factor)
        if small is None:
            return None
        return {"path": r["path"], "height": small.shape[0], "width": small.shape[1],
                "pixels": np.ascontiguousarray(small).tobytes()}

    return _map_rows(decoded.select("path", "height", "width", "pixels"), fn,
                     "path string, height int, width int, pixels binary")


def brightness_offset(epoch: int, seed: int = 42, factor: float = 0.2) -> F.Column:
    """The offset that ``brightness`` adds to the image at ``path`` in one epoch."""
    return (seeded_uniform(seed, "brightness", F.col("path"), F.lit(int(epoch))) * 2.0 - 1.0) * F.lit(factor * 255.0)


def brightness(decoded: DataFrame, epoch: int, seed: int = 42, factor: float = 0.2) -> DataFrame:
    """One seeded offset in [-factor*255, factor*255] per (image, epoch); values clipped to 0-255."""
    tagged = decoded.select("path", "height", "width", "pixels", F.lit(int(epoch)).alias("epoch"),
                            brightness_offset(epoch, seed, factor).alias("offset"))

    def fn(r):
        v = np.frombuffer(bytes(r["pixels"]), dtype=np.uint8).astype(np.float64)
        shifted = np.minimum(255.0, np.maximum(0.0, v + r["offset"])).astype(np.float32)
        return {"path": r["path"], "epoch": r["epoch"], "offset": r["offset"], "pixels": shifted}

    return _map_rows(tagged, fn, "path string, epoch int, offset double, pixels array<float>")


def grid_statistics(img: np.ndarray, grid: int = 8) -> np.ndarray:
    """Mean and spread of grey level in each cell of a grid x grid partition of the image."""
    grey = sum(img[..., c] for c in range(img.shape[2])) / img.shape[2]
    h, w = grey.shape
    ys = np.linspace(0, h, grid + 1).astype(int)
    xs = np.linspace(0, w, grid + 1).astype(int)
    means, spreads = [], []
    for i in range(grid):
        for j in range(grid):
            cell = grey[ys[i]:ys[i + 1], xs[j]:xs[j + 1]]
            means.append(cell.mean())
            spreads.append(cell.std())
    return np.array(means + spreads)


def image_features(decoded: DataFrame, size: int = 299, grid: int = 8, offset_col: str | None = None,
                   more: dict[str, str] | None = None) -> DataFrame:
    """(path, feats) and ``more`` columns, named with their types: fixed feature extractor used by the classifier head.

    Per image: optional brightness offset (clipped to 0-255), bilinear resize to
    the model size, scale to 0-1, then grid statistics of the grey level.
    """
    more = more or {}
    cols = ["path", "height", "width", "pixels", *more] + ([offset_col] if offset_col else [])

    def fn(r):
        img = _pixels(r["pixels"], r["height"], r["width"]).astype(np.float64)
        if offset_col:
            img = np.minimum(255.0, np.maximum(0.0, img + r[offset_col]))
        model_in = bilinear_resize(img, size, size) / 255.0
        return {"path": r["path"], "feats": grid_statistics(model_in, grid)} | {c: r[c] for c in more}

    return _map_rows(decoded.select(*cols), fn, ", ".join(["path string, feats array<double>", *(f"{c} {kind}" for c, kind in more.items())]))


def image_summary(decoded: DataFrame, size: int = 299, grid: int = 8) -> DataFrame:
    """(path, height, width, channel means, feats): what scoring needs of each image, without its pixels."""

    def fn(r):
        img = _pixels(r["pixels"], r["height"], r["width"])
        red, green, blue = img.reshape(-1, 3).mean(axis=0)
        feats = grid_statistics(bilinear_resize(img.astype(np.float64), size, size) / 255.0, grid)
        return {"path": r["path"], "height": r["height"], "width": r["width"], "mean_red": red, "mean_green": green, "mean_blue": blue, "feats": feats}

    return _map_rows(decoded.select("path", "height", "width", "pixels"), fn,
                     "path string, height int, width int, mean_red double, mean_green double, mean_blue double, feats array<double>")
