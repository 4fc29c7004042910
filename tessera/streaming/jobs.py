"""Streaming jobs with checkpointed progress.

* ``day_hour_stream``: trip records arrive in any order and may be re-sent.
  ``dropDuplicates(trip_id)`` without a watermark keeps every seen id in the
  state store (no record is ever dropped for lateness), and the per (date,
  hour) running sums are exact decimals. The complete, small report is
  re-published after every micro-batch.
* ``dedup_landing``: the same de-duplication feeding Spark's file sink,
  whose commit log makes the landed table exactly-once across restarts.
* ``best_epoch_stream``: log lines are reduced to the latest line per (run,
  epoch, split, metric) by a streaming ``max_by`` aggregation; after every
  batch the best-epoch table is recomputed from that reduced state and
  published.

Progress lives in a checkpoint folder: a restarted query resumes from its
last committed batch without losing or double-counting records. The
de-duplication state grows with the number of distinct trips, so unless the
session already names a state store provider, the jobs use the RocksDB
provider, which keeps state on local disk instead of executor memory and
checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import MONEY_TYPE
from tessera.operators.history import best_epochs
from tessera.session import path_exists, table_path, work_path

PICKUP = "tpep_pickup_datetime"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Counting the stored rows costs a look-up for each write, and without a changelog every batch uploads whole data files.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Bytes of files that a batch takes at most, but at least one file.
BATCH_SIZE = 1 << 30


def use_disk_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store, set for many keys, where the session has not set these itself."""
    for key, value in {STATE_PROVIDER_KEY: ROCKSDB_PROVIDER, **ROCKSDB_CONF}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def stream_table(spark: SparkSession, source: str, name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Read a Parquet table (file or folder) as a stream with its stored schema.

    A batch takes the files that have arrived, up to ``batch_size`` in all. Every batch opens and commits the whole state,
    so a batch for each file would make the cost grow with the number of files times the size of the state.
    """
    path = table_path(source, name)
    schema = spark.read.parquet(path).schema
    # a file stream needs a folder or a glob; a one-character class turns the table path into a glob
    # that matches exactly that path, whether it is a single file or a folder of part files
    glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size).parquet(glob)


def _run(writer, available_now: bool = True):
    use_disk_state(SparkSession.getActiveSession())
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def day_hour_stream(spark: SparkSession, trips: DataFrame, checkpoint: str, output: str):
    """Maintain the day-and-hour report from a trip stream; publishes ``output`` after every batch."""
    dedup = trips.select("trip_id", PICKUP, "total_amount", "passenger_count", "trip_distance") \
        .dropDuplicates(["trip_id"])
    sums = (dedup.groupBy(F.to_date(PICKUP).alias("Date"), F.hour(PICKUP).cast("int").alias("Hour"))
            .agg(F.count(F.lit(1)).alias("TripCount"),
                 F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("_rev"),
                 F.sum(F.col("passenger_count").cast(MONEY_TYPE)).alias("_pax"),
                 F.sum(F.col("trip_distance").cast(MONEY_TYPE)).alias("_dist")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.select("Date", "Hour", "TripCount",
                              (F.floor(F.col("_rev") * 100) / 100).cast("double").alias("TotalRevenue"),
                              F.col("_pax").cast("double").alias("TotalPassengers"),
                              F.col("_dist").cast("double").alias("TotalDistance"))
        report.coalesce(1).write.mode("overwrite").parquet(output)

    writer = (sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _run(writer)


def dedup_landing(spark: SparkSession, trips: DataFrame, checkpoint: str, output: str):
    """Land each trip id exactly once in a Parquet table (append-only file sink with a commit log)."""
    writer = (trips.dropDuplicates(["trip_id"]).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return _run(writer)


def land_monthly_files(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Land the trips of all files that have arrived in ``source`` since the last run, each trip id once.

    Progress and the ids seen are kept at ``checkpoint``: a run that is started anew with the same three paths goes on
    where the one before it ended. Landed trips carry ``file_month``, from the name of their file, and ``run``, counted from
    1. Returns the landed table.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    done = spark.read.parquet(output).agg(F.max("run")).first()[0] if path_exists(spark, f"{output}/_spark_metadata") else None
    trips = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    month = F.regexp_extract("_metadata.file_path", r"-(\d{2})\.parquet", 1).cast("int")
    landed = trips.withColumn("file_month", month).dropDuplicates(["trip_id"]).withColumn("run", F.lit((done or 0) + 1))
    _run(landed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", output))
    return spark.read.parquet(output)


def best_epoch_stream(spark: SparkSession, lines: DataFrame, checkpoint: str, output: str):
    """Keep the best-epoch table current as training log lines arrive."""
    latest = lines.groupBy("run_id", "epoch", "split", "metric").agg(
        F.max_by("value", "logged_at").alias("value"), F.max_by("task", "logged_at").alias("task"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        best_epochs(batch).coalesce(1).write.mode("overwrite").parquet(output)

    writer = (latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _run(writer)


def taxi_stream_day_hour(spark: SparkSession, source: str) -> DataFrame:
    root = work_path(spark, "streams", "day_hour", fresh=True)
    day_hour_stream(spark, stream_table(spark, source, "taxi_trips"), f"{root}/checkpoint", f"{root}/report")
    return spark.read.parquet(f"{root}/report").orderBy("Date", "Hour")


def taxi_stream_dedup_sink(spark: SparkSession, source: str) -> DataFrame:
    root = work_path(spark, "streams", "trip_landing", fresh=True)
    dedup_landing(spark, stream_table(spark, source, "taxi_trips"), f"{root}/checkpoint", f"{root}/trips")
    return spark.read.parquet(f"{root}/trips")


def history_stream_best_epoch(spark: SparkSession, source: str) -> DataFrame:
    root = work_path(spark, "streams", "best_epochs", fresh=True)
    best_epoch_stream(spark, stream_table(spark, source, "fit_history"), f"{root}/checkpoint", f"{root}/best")
    return spark.read.parquet(f"{root}/best")
