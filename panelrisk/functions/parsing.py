"""Typing of landed CSV fields and routing of feed files by their path.

All functions return Column expressions built from pyspark.sql.functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.settings import COVERAGE_TYPE

# Path rules of the landing area. A cases file contains this marker and ends
# in the CSV suffix; a coverage file names its dose right after the coverage
# marker, followed by '_' (dated file name, "measles_coverage_mcv2_YYYYMMDD.csv")
# or '.' (dated folder, ".../run_date=YYYYMMDD/measles_coverage_mcv1.csv").
CSV_SUFFIX = ".csv"
CASES_MARKER = "measles_cases_"
COVERAGE_DOSE_PATTERN = r"measles_coverage_(mcv[12])[_.]"
# The run date is the 8 digits after "run_date=", else right before ".csv".
RUN_DATE_FOLDER_PATTERN = r"run_date=([0-9]{8})"
RUN_DATE_NAME_PATTERN = r"([0-9]{8})\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cases_file(path: str | Column) -> Column:
    p = _col(path)
    return p.contains(CASES_MARKER) & p.endswith(CSV_SUFFIX)


def coverage_antigen(path: str | Column) -> Column:
    """'MCV1' / 'MCV2' for a coverage feed file, else null."""
    p = _col(path)
    first, second = (p.contains(f"measles_coverage_{dose}_") | p.contains(f"measles_coverage_{dose}.") for dose in ("mcv1", "mcv2"))
    # Only a path that names both doses needs the slower pattern, which takes the one named first.
    both = F.upper(F.regexp_extract(p, COVERAGE_DOSE_PATTERN, 1))
    dose = F.when(first & second, both).when(first, F.lit("MCV1")).when(second, F.lit("MCV2"))
    return F.when(p.endswith(CSV_SUFFIX), dose)


def feed_of(path: str | Column) -> Column:
    """'cases', 'coverage' or null (not a feed file)."""
    return (
        F.when(is_cases_file(path), F.lit("cases"))
        .when(coverage_antigen(path).isNotNull(), F.lit("coverage"))
    )


def run_date_of(path: str | Column) -> Column:
    """The 8-digit run date written in a feed file's path, or null."""
    p = _col(path)
    folder = F.regexp_extract(p, RUN_DATE_FOLDER_PATTERN, 1)
    name = F.regexp_extract(p, RUN_DATE_NAME_PATTERN, 1)
    return F.when(folder != "", folder).when(name != "", name)


def run_date_text(number: str | Column) -> Column:
    """The 8-digit text of a run date held as a number."""
    return F.lpad(_col(number).cast("string"), 8, "0")


def _number_text(c: Column) -> Column:
    """Field text with every comma removed."""
    return F.replace(c, F.lit(","), F.lit(""))


def _readable(text: Column, value: Column, what: str) -> Column:
    """`value`, or an error that stops the query where text that is not blank gave none."""
    return F.coalesce(value, F.when(~is_blank(text), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text))))


def parse_count(text: str | Column) -> Column:
    """Case count: commas removed, whole number rounded half up, 0 when blank; other text is an error."""
    value = _readable(_col(text), _number_text(_col(text)).try_cast("decimal(38,0)"), "count").cast("bigint")
    return F.coalesce(value, F.lit(0).cast("bigint"))


def parse_percent(text: str | Column) -> Column:
    """Coverage percent: commas removed, 4 decimals rounded half up, null stays null; other text is an error."""
    return _readable(_col(text), _number_text(_col(text)).try_cast(COVERAGE_TYPE), "percentage")


def try_year(text: str | Column) -> Column:
    """The year, null when blank or unreadable."""
    return F.trim(_col(text)).try_cast("int")


def parse_year(text: str | Column) -> Column:
    """The year, null when blank; other text is an error."""
    return _readable(_col(text), try_year(text), "year")


def is_blank(text: str | Column) -> Column:
    """Null or empty after trimming spaces."""
    c = _col(text)
    return c.isNull() | (F.trim(c) == "")


def is_bad_number(text: str | Column) -> Column:
    """Non-blank text that is not a number once commas are removed."""
    c = _col(text)
    return ~is_blank(c) & _number_text(c).try_cast("decimal(38,4)").isNull()
