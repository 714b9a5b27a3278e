"""Newly delivered CSV text: each file loads as a whole or not at all.

`lines` has one row per physical line: file_path, line_no (the header is 1) and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions import parsing as P
from panelrisk.sources.feeds import CSV_OPTIONS

FIELDS = ("entity", "code", "year", "value")
READABLE_YEAR, READABLE_VALUE = r"^[0-9]+$", r"^[0-9]+(\.[0-9]+)?$"


def split_lines(lines: DataFrame) -> DataFrame:
    """The four fields of every data line of a feed file, and whether year and value can be read.

    Identical rows count once. Empty and missing fields are null, further ones are ignored.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    fields = F.from_csv("line", ", ".join(f"{f} string" for f in FIELDS), options)
    data = lines.select("file_path", "line_no", "line").distinct().where(
        (F.col("line_no") > 1) & P.feed_of("file_path").isNotNull()
    ).select("file_path", "line_no", "line", fields.alias("f"))
    split = data.select("file_path", "line_no", "line", *[F.nullif(F.col("f")[f], F.lit("")).alias(f) for f in FIELDS])
    year = F.col("year").isNull() | (F.col("year").rlike(READABLE_YEAR) & P.try_year("year").isNotNull())
    value = F.col("value").isNull() | F.regexp_replace("value", ",", "").rlike(READABLE_VALUE)
    return split.withColumn("readable", year & value)


def stopped_lines(split: DataFrame) -> DataFrame:
    """The unreadable lines, each of which stops its file."""
    return split.where(~F.col("readable")).select("file_path", "line_no", "line")


def clean_files(split: DataFrame) -> DataFrame:
    """Lines of the files without an unreadable one."""
    stopped = stopped_lines(split).select("file_path").distinct()
    return split.join(stopped, "file_path", "left_anti").select("file_path", *FIELDS)
