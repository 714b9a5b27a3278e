"""Writing landed feed files: dated CSV snapshots and file-by-file landings.

Spark names its own output files, so each target file is produced in two
steps: the lines are written once, partitioned by a hash of their target
path, one task per target (so exactly one CSV part with its header per
target); then each part is moved to its target name with an overwriting
rename. A rerun of the same run date therefore replaces that snapshot
while other dates accumulate. The moves touch file metadata only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions import parsing as P
from panelrisk.sources import feeds


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p.getFileSystem(conf)


def write_csv_files(lines: DataFrame, root: str, target_col: str, columns: list[str]) -> None:
    """Write `columns` of `lines` as one headed CSV per distinct `target_col`.

    `target_col` holds the path of each line's file relative to `root`.
    """
    spark = lines.sparkSession
    root = root.rstrip("/")
    incoming = f"{root}/_incoming-{uuid.uuid4().hex}"
    keyed = lines.withColumn("_target_key", F.hex(F.xxhash64(target_col)))
    (
        keyed.repartition("_target_key")
        .select("_target_key", *columns)
        .write.partitionBy("_target_key")
        .options(**feeds.CSV_OPTIONS)
        .option("emptyValue", "")
        .option("maxRecordsPerFile", 0)
        .csv(incoming)
    )
    targets = keyed.select("_target_key", target_col).distinct().collect()

    jvm, conf, fs = _hadoop(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    found = {
        row[target_col]: fs.globStatus(Path(f"{incoming}/_target_key={row['_target_key']}/part-*")) for row in targets
    }
    split = [target for target, parts in found.items() if len(parts) != 1]
    if split:
        raise RuntimeError(f"{len(split)} targets were not written as one file each, such as {split[0]}; see {incoming}")
    for target, parts in found.items():
        dest = Path(f"{root}/{target}")
        fs.mkdirs(dest.getParent())
        context.rename(parts[0].getPath(), dest, overwrite)
    fs.delete(Path(incoming), True)


def snapshot_path(feed, antigen, run_date):
    """Relative path of a dated snapshot: the cases file or the coverage dose file."""
    return F.when(
        feed == "cases", F.concat(F.lit("cases/measles_cases_"), run_date, F.lit(".csv"))
    ).otherwise(
        F.concat(F.lit("coverage/run_date="), run_date, F.lit("/measles_coverage_"), F.lower(antigen), F.lit(".csv"))
    )


def utc_run_date(now: dt.datetime | None = None) -> str:
    """Today's run date in UTC as 'YYYYMMDD', fixed once per run on the driver."""
    return (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y%m%d")


def land_download(lines: DataFrame, root: str, feed: str, antigen: str | None = None,
                  run_date: str | None = None) -> DataFrame:
    """Land freshly downloaded lines of one feed (and dose) as today's snapshot.

    `lines` holds (entity, code, year, value); the run date defaults to the
    current UTC day, so a rerun on the same day replaces that snapshot.
    """
    run_date = run_date or utc_run_date()
    name = (
        f"download/cases/measles_cases_{run_date}.csv" if feed == "cases"
        else f"download/coverage/run_date={run_date}/measles_coverage_{antigen.lower()}.csv"
    )
    return land_snapshots(lines.withColumn("file_path", F.lit(name)), root)


def land_snapshots(lines: DataFrame, root: str, value_col: str = "value") -> DataFrame:
    """Write the lines of each feed, dose and run date as one dated CSV snapshot.

    `lines` holds (file_path, entity, code, year, <value_col>) of either
    feed; the feed, dose and run date come from each line's file path.
    Returns one row per snapshot written: feed, antigen, run_date, path
    (relative to `root`) and the number of lines read back from the file.
    """
    path = F.col("file_path")
    feed = P.feed_of(path)
    tagged = lines.where(feed.isNotNull()).select(
        feed.alias("feed"),
        F.when(feed == "coverage", P.coverage_antigen(path)).alias("antigen"),
        P.run_date_of(path).alias("run_date"),
        "entity", "code", "year", F.col(value_col).alias("value"),
    )
    tagged = tagged.withColumn("path", snapshot_path(F.col("feed"), F.col("antigen"), F.col("run_date")))
    write_csv_files(tagged, root, "path", list(feeds.LINE_FIELDS))

    spark = lines.sparkSession
    written = feeds.scan_feed(spark, root).select(feeds.relative_path("file_path", root).alias("path"))
    counts = written.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    snapshots = tagged.select("feed", "antigen", "run_date", "path").distinct()
    return snapshots.join(counts, "path", "left").select(
        "feed", "antigen", "run_date", "path", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines")
    )


def land_files(lines: DataFrame, root: str, value_col: str = "value") -> None:
    """Write each landed file's lines back as CSV at its own relative path under `root`."""
    write_csv_files(
        lines.select("file_path", "entity", "code", "year", F.col(value_col).alias("value")),
        root,
        "file_path",
        list(feeds.LINE_FIELDS),
    )
