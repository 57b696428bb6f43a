"""Hourly counts of a scan, kept up to date while its log is still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.operators.ingest import gate_reason

# Each batch costs a fixed amount per partition of the state, however few files it has.
FILES_PER_BATCH = 2_000
COUNTS = "hour timestamp, files long, failed long, batch long"


def follow_scan(spark: SparkSession, log: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Read what the scan log holds now and add the hours it changed to ``out_dir``.

    Call it again with the same folders to go on. The state keeps every entry's seq, because a copy
    may come at any time and a late entry still counts in its own hour.
    """
    entries = spark.readStream.schema(schemas.SCAN_RESULTS).option("maxFilesPerTrigger", files_per_batch).parquet(log).dropDuplicates(["seq"])
    failed = F.count_if(gate_reason(F.col("playable"), F.col("duration")).isNotNull())
    hours = entries.groupBy(F.window("scanned_at", "1 hour").alias("span")).agg(F.count(F.lit(1)).alias("files"), failed.alias("failed"))

    def add(changed: DataFrame, batch: int) -> None:
        # A batch repeated after a stop adds the same rows again, which scan_progress reads as one.
        rows = changed.select(F.col("span.start").alias("hour"), "files", "failed", F.lit(batch).cast("long").alias("batch"))
        rows.write.mode("append").parquet(out_dir)

    query = hours.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def scan_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """(hour, files, failed, done) from the counts written so far; ``done`` includes all earlier hours."""
    latest = spark.read.schema(COUNTS).parquet(out_dir).groupBy("hour").agg(F.max(F.struct("batch", "files", "failed")).alias("last"))
    # One row per hour of scanning: the running sum stays small however many files an hour has.
    done = F.sum("files").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    return latest.select("hour", "last.files", "last.failed").withColumn("done", done)
