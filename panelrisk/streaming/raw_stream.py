"""Load-once ingest as one Structured Streaming query over the landing area.

Both feeds arrive as CSV files under one landing folder. A single file
stream reads them with the positional schema, tags feed and dose from each
file's path, and appends typed rows to a Parquet sink. The stream's
checkpoint records which files were taken in and the sink's commit log
records which batches were written, so each file's lines land exactly once
however many triggers run, and a stopped or failed query resumes where it
left off. With ``availableNow`` the query takes in everything present and
stops, which suits a scheduled refresh; files with old modified times are
still taken in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.sources import feeds

# Files older than this, relative to the newest, would be skipped by the
# file source; late copies keep their old stamps, so the window is wide.
MAX_FILE_AGE = "36500d"
# Files per micro-batch: bounds each batch when a large backlog has landed.
FILES_PER_BATCH = 1000


def raw_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Typed rows of every landed feed file, as a streaming DataFrame."""
    reader = (
        spark.readStream.schema(feeds.LINE_SCHEMA)
        .options(**feeds.CSV_OPTIONS)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.csv(landing).withColumn(
        "file_path", feeds.relative_path(F.col("_metadata.file_path"), landing)
    )
    return feeds.typed_lines(lines, "value")


def start_raw_load(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the load; it stops by itself once all available files are in."""
    return append_rows(raw_line_stream(spark, landing, max_files_per_trigger), sink, checkpoint)


def append_rows(rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append a stream's typed rows to the Parquet table `sink`, each once, until all input is in."""
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def run_raw_load(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Run the load to completion and return the raw rows committed to the sink."""
    start_raw_load(spark, landing, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stored_line_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Typed rows of both stored line tables under `root`, as one stream of their files.

    Each table is a Parquet file or a folder of part files. A file has the value column of its own feed.
    """
    reader = spark.readStream.schema("file_path string, entity string, code string, year string, cases string, coverage string")
    files = reader.option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", files_per_batch)
    lines = files.parquet(f"{root.rstrip('/')}/{{case,coverage}}_lines.parquet")
    return feeds.typed_lines(lines.withColumn("value", F.coalesce("cases", "coverage")), "value")


def run_with_restart(spark: SparkSession, root: str, sink: str, checkpoint: str) -> DataFrame:
    """Load the stored lines, stopping after the first file; then restart from the checkpoint and finish.

    The restarted query skips the files the checkpoint records and replays
    any batch that was not committed, so the sink ends with each file once.
    """
    first = append_rows(stored_line_stream(spark, root, files_per_batch=1), sink, checkpoint)
    while first.isActive and first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    append_rows(stored_line_stream(spark, root), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)
