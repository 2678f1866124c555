"""Structured Streaming jobs over the serve log.

Scouts keep uploading rows: new serves, exact re-uploads and corrections
that arrive days later.  The jobs here read the log as a file stream with
its declared schema and keep three tables current:

* a **version store** of serve rows: every micro-batch writes the newest
  row per serve it saw to its own folder ``epoch=N``; the current table is
  the latest row per serve over all epochs.  Writing a batch overwrites only
  its own epoch folder, so a batch replayed after a failure or a restart
  leaves the same result (the checkpoint records which epochs committed).
* a **cleaned store**: the same, with each row's clean columns and its
  status (clean or rejected, with the reason), so a correction that turns
  an accepted serve into a rejected one removes it, and the other way round.
* a **profile store**: serves counted per player, speed and point
  probability.  A correction takes a serve from where it counted and adds it
  where it belongs now, so a batch costs its own serves, not the whole log.

Late rows are never dropped: versions are ordered by ``recorded_at``, not by
arrival, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyscope.operators.cleaning import CLEAN_COLUMNS, rejection_reason, with_typed_columns
from rallyscope.operators.dedupe import latest_rows
from rallyscope.operators.profiles import score
from rallyscope.sources.tables import SERVE_LOG


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def serve_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """The serve log read as a stream of new files, with the declared schema.

    ``source`` is a folder that receives new Parquet files, or a single
    Parquet file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(SERVE_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _epoch_path(store: str, epoch: int) -> str:
    return f"{store}/epoch={epoch:012d}"


# --- current rows ---------------------------------------------------------

def stream_latest(spark: SparkSession, source: str, store: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Consume everything available and add each batch's newest rows to the store."""
    def upsert(batch: DataFrame, epoch: int) -> None:
        latest_rows(batch).write.mode("overwrite").parquet(_epoch_path(store, epoch))

    _run(serve_stream(spark, source, files_per_batch), upsert, checkpoint)


def read_store(spark: SparkSession, store: str, schema=None) -> DataFrame:
    """All stored versions, without the epoch column."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(store).drop("epoch")


def current_rows(spark: SparkSession, store: str) -> DataFrame:
    """The current table: the latest stored version of every serve."""
    return latest_rows(read_store(spark, store, SERVE_LOG)).select(*SERVE_LOG.fieldNames())


# --- cleaned rows ---------------------------------------------------------

CLEAN_STORE_COLUMNS = CLEAN_COLUMNS + ["reason"]


def _cleaned(batch: DataFrame) -> DataFrame:
    latest = latest_rows(batch).withColumn("reason", rejection_reason())
    return with_typed_columns(latest).select(*CLEAN_STORE_COLUMNS)


def stream_clean(spark: SparkSession, source: str, store: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Store every batch's newest rows with clean columns or a rejection reason."""
    def upsert(batch: DataFrame, epoch: int) -> None:
        _cleaned(batch).write.mode("overwrite").parquet(_epoch_path(store, epoch))

    _run(serve_stream(spark, source, files_per_batch), upsert, checkpoint)


def current_clean(spark: SparkSession, store: str) -> DataFrame:
    """Clean serves as of now: latest version per serve, if that version passes."""
    latest = latest_rows(read_store(spark, store))
    return latest.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def current_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Serves whose latest version is rejected, with the reason."""
    latest = latest_rows(read_store(spark, store))
    return latest.filter(F.col("reason").isNotNull()).select("serve_id", "reason")


# --- speed profile --------------------------------------------------------

# Serve ids per folder of stored versions: late corrections open few of them.
BLOCK_SERVES = 1_000_000

# What a serve adds to the profile; server is NULL where cleaning rejects it.
PLACE = "server int, serve_speed double, point_probability double"
VERSIONS = (f"serve_id long, recorded_at timestamp_ntz, {PLACE}, old_server int, old_serve_speed double, "
            "old_point_probability double")
TOTALS = f"{PLACE}, serves long"


def _places(batch: DataFrame) -> DataFrame:
    """Where each serve of a batch counts by its newest version."""
    latest = latest_rows(batch).withColumn("reason", rejection_reason())
    typed = score(with_typed_columns(latest)).withColumn(
        "server", F.when(F.col("reason").isNull(), F.col("server")))
    return typed.select("serve_id", "recorded_at", "server", "serve_speed", "point_probability",
                        F.floor(F.col("serve_id") / BLOCK_SERVES).alias("block"))


def stream_profile(spark: SparkSession, source: str, store: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Keep counts per player, speed and point probability current by signed changes.

    A new version of a serve counts +1 where it belongs now and -1 where the
    version before it did; exact repeats and versions older than the stored one
    change nothing.  Batch N reads only what batches before it wrote and
    overwrites its own folders, so replaying it leaves the same sums.
    """
    versions, totals = f"{store}/versions", f"{store}/totals"

    def update(batch: DataFrame, epoch: int) -> None:
        arrived = _places(batch)
        if epoch:
            blocks = [r.block for r in arrived.select("block").distinct().collect()]
            stored = (spark.read.schema(f"{VERSIONS}, epoch long, block long").parquet(versions)
                      .filter((F.col("epoch") < epoch) & F.col("block").isin(blocks)))
            known = latest_rows(stored).select(
                "serve_id", F.col("recorded_at").alias("old_at"), F.col("server").alias("old_server"),
                F.col("serve_speed").alias("old_serve_speed"),
                F.col("point_probability").alias("old_point_probability"))
            arrived = arrived.join(known, "serve_id", "left").filter(
                F.col("old_at").isNull() | (F.col("recorded_at") > F.col("old_at"))).drop("old_at")
        else:
            arrived = arrived.withColumns({
                "old_server": F.lit(None).cast("int"), "old_serve_speed": F.lit(None).cast("double"),
                "old_point_probability": F.lit(None).cast("double")})
        arrived.write.mode("overwrite").partitionBy("block").parquet(_epoch_path(versions, epoch))

        written = spark.read.schema(VERSIONS).parquet(_epoch_path(versions, epoch))
        place = ["server", "serve_speed", "point_probability"]
        changes = written.select(*place, F.lit(1).alias("serves")).unionByName(
            written.select(*(F.col(f"old_{c}").alias(c) for c in place), F.lit(-1).alias("serves")))
        changes = changes.filter("server IS NOT NULL")
        if epoch:
            changes = changes.unionByName(spark.read.schema(TOTALS).parquet(_epoch_path(totals, epoch - 1)))
        changes.groupBy(*place).agg(F.sum("serves").alias("serves")).write.mode("overwrite").parquet(
            _epoch_path(totals, epoch))

    _run(serve_stream(spark, source, files_per_batch), update, checkpoint)


def current_profile(spark: SparkSession, store: str) -> DataFrame:
    """Per-player, per-speed profile from the newest sums of ``stream_profile``."""
    totals = spark.read.schema(f"{TOTALS}, epoch long").parquet(f"{store}/totals")
    newest = totals.agg(F.max("epoch").alias("epoch"))
    p, n = F.col("point_probability"), F.col("serves")

    def share(value) -> Column:
        return F.sum(value * n) / F.sum(n)

    return (totals.join(F.broadcast(newest), "epoch").filter(n > 0).groupBy("server", "serve_speed")
            .agg(F.sum(n).alias("serves"), share(p).alias("avg_prob"),
                 share(F.when(p == 0.0, 1.0).otherwise(0.0)).alias("avg_err_perc"),
                 share(F.when(p == 1.0, 1.0).otherwise(0.0)).alias("avg_ace_perc")))
