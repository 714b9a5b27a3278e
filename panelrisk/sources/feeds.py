"""Landed feed files: positional CSV scans, routing by path and typed raw rows.

A landed feed is a set of CSV files with four positional fields
(entity, code, year, value). Every reader here yields the same "lines"
shape, ``file_path, entity, code, year, <value>`` with all fields as text,
whether it comes from a CSV scan (`scan_feed`) or from a table that
already holds the lines. Typing happens in `raw_cases` / `raw_coverage`,
which run as narrow projections on the executors (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelrisk.functions import parsing as P

# Positional schema of a landed CSV: header names play no part.
LINE_FIELDS = ("entity", "code", "year", "value")
LINE_SCHEMA = StructType([StructField(f, StringType()) for f in LINE_FIELDS])
# CSV dialect of landed files: comma separated, '"' quoting with doubled
# quotes inside, one header row, spaces kept as written. Lines do not span
# records, so large files split across tasks; pass multi_line=True to a
# reader for feeds whose quoted fields hold line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RAW_CASES_COLUMNS = ("entity", "code", "year", "measles_cases")
RAW_COVERAGE_COLUMNS = ("entity", "code", "year", "antigen", "coverage_pct")
# Column order of the combined raw rows produced by incremental and stream loads.
RAW_ROW_COLUMNS = (
    "feed", "file_path", "entity", "code", "year", "antigen", "measles_cases", "coverage_pct",
)


def scan_feed(
    spark: SparkSession, prefix: str, value_name: str = "value", multi_line: bool = False
) -> DataFrame:
    """Read every CSV under `prefix`, binding the first four fields by position.

    Header names are ignored, extra fields are dropped, empty fields are null;
    the source file of each line comes from the hidden ``_metadata`` column.
    """
    df = (
        spark.read.schema(LINE_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(prefix)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        "entity", "code", "year", F.col("value").alias(value_name),
    )


def relative_path(path: str | Column, root: str) -> Column:
    """The part of a file URI after `root` (e.g. 'file:/data/land/a/b.csv' -> 'a/b.csv')."""
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    p = F.col(path) if isinstance(path, str) else path
    return F.substring(p, F.instr(p, marker) + F.lit(len(marker)), F.lit(1 << 30))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """The object listing of a landing folder: path (relative to `root`), size and modified time.

    Uses the binary-file source with only its metadata columns selected, so
    file contents are never read; listing runs as a distributed job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        relative_path("path", root).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def route_objects(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Tag each listed object with its feed, coverage dose and run date.

    feed is 'cases', 'coverage' or null for objects that are no feed file
    ('_SUCCESS' markers, '.csv.tmp' leftovers); antigen is set for coverage
    files only; run_date is the 8-digit text from the path of feed files.
    """
    path = F.col(path_col)
    feed = P.feed_of(path)
    return listing.select(
        path.alias("path"),
        feed.alias("feed"),
        F.when(feed == "coverage", P.coverage_antigen(path)).alias("antigen"),
        F.when(feed.isNotNull(), P.run_date_of(path)).alias("run_date"),
        *[c for c in listing.columns if c != path_col],
    )


def manifest(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Per feed and run date, the sorted distinct paths of the feed files present."""
    routed = route_objects(listing, path_col).where(F.col("feed").isNotNull())
    return routed.groupBy(F.col("feed").alias("dataset"), "run_date").agg(
        F.sort_array(F.collect_set("path")).alias("keys")
    )


def cases_lines(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Lines of cases feed files only."""
    return lines.where(P.is_cases_file(F.col(path_col)))


def coverage_lines(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Lines of coverage feed files only, with the dose tag taken from the path."""
    return lines.withColumn("antigen", P.coverage_antigen(F.col(path_col))).where(
        F.col("antigen").isNotNull()
    )


def raw_cases(lines: DataFrame, value_col: str = "cases", keep_path: bool = False) -> DataFrame:
    """Typed raw cases rows: one per line of a cases file, repeats kept.

    entity and code are copied as written; year is an integer; the count has
    its commas removed, is rounded half up to a whole number and is 0 when blank.
    """
    cols = [F.col("file_path")] if keep_path else []
    return cases_lines(lines).select(
        *cols,
        F.col("entity"),
        F.col("code"),
        P.parse_year("year").alias("year"),
        P.parse_count(value_col).alias("measles_cases"),
    )


def raw_coverage(lines: DataFrame, value_col: str = "coverage", keep_path: bool = False) -> DataFrame:
    """Typed raw coverage rows of both doses: one per line, repeats kept.

    antigen is 'MCV1' or 'MCV2' from the file path; coverage_pct has its
    commas removed and is rounded half up to 4 places; null stays null.
    """
    cols = [F.col("file_path")] if keep_path else []
    return coverage_lines(lines).select(
        *cols,
        F.col("entity"),
        F.col("code"),
        P.parse_year("year").alias("year"),
        F.col("antigen"),
        P.parse_percent(value_col).alias("coverage_pct"),
    )


def raw_rows(
    case_lines: DataFrame,
    coverage_lines_df: DataFrame,
    cases_value: str = "cases",
    coverage_value: str = "coverage",
) -> DataFrame:
    """Both feeds typed into one row shape, each tagged with feed and file path."""
    cases = raw_cases(case_lines, cases_value, keep_path=True).select(
        F.lit("cases").alias("feed"), "file_path", "entity", "code", "year",
        F.lit(None).cast("string").alias("antigen"), "measles_cases",
        F.lit(None).cast("decimal(38,4)").alias("coverage_pct"),
    )
    cov = raw_coverage(coverage_lines_df, coverage_value, keep_path=True).select(
        F.lit("coverage").alias("feed"), "file_path", "entity", "code", "year", "antigen",
        F.lit(None).cast("bigint").alias("measles_cases"), "coverage_pct",
    )
    return cases.unionByName(cov)


def typed_lines(lines: DataFrame, value_col: str = "value", path_col: str = "file_path") -> DataFrame:
    """Type lines of either feed held in one DataFrame, routing each by its path."""
    path = F.col(path_col)
    feed = P.feed_of(path)
    return lines.where(feed.isNotNull()).select(
        feed.alias("feed"),
        path.alias("file_path"),
        F.col("entity"),
        F.col("code"),
        P.parse_year("year").alias("year"),
        F.when(feed == "coverage", P.coverage_antigen(path)).alias("antigen"),
        F.when(feed == "cases", P.parse_count(value_col)).alias("measles_cases"),
        F.when(feed == "coverage", P.parse_percent(value_col)).alias("coverage_pct"),
    )
