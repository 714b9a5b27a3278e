"""Staged tables that grow by new lines, against full rebuilds and a plain version of each run."""

import uuid
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from panelrisk import jobs
from panelrisk.plans.build import build
from panelrisk.plans.catch_up import StagedWarehouse
from panelrisk.session import shared_dir
from tests.oracle import data_dir

RUNS = r"""
SELECT file_path, entity, code, year, {value} AS value,
       COALESCE(NULLIF(regexp_extract(file_path, 'run_date=([0-9]{{8}})', 1), ''), NULLIF(regexp_extract(file_path, '([0-9]{{8}})\.csv$', 1), '')) AS run_date,
       file_path IN (SELECT path FROM '{root}/load_checkpoint.parquet') AS recorded
FROM '{root}/{table}.parquet'
"""


def by_hand(root):
    """What each run adds and changes, with one dictionary per feed."""
    found = {}
    for feed, table, value in (("cases", "case_lines", "cases"), ("coverage", "coverage_lines", "coverage")):
        rows = duckdb.sql(RUNS.format(root=root, table=table, value=value)).fetchall()
        staged = {}
        for date in [True, *sorted({r[5] for r in rows if not r[6]}, key=lambda d: (d is None, d))]:
            part = [r for r in rows if r[6]] if date is True else [r for r in rows if not r[6] and r[5] == date]
            before = {key: dict(row) for key, row in staged.items()}
            for path, entity, code, year, text, *_ in part:
                if code is None or not (year or "").strip() or int(year) <= 1999:
                    continue
                number = Decimal(text.replace(",", "")) if text and text.strip() else None
                if feed == "cases":
                    measure, number = "cases", (number or Decimal(0)).quantize(Decimal(1), ROUND_HALF_UP)
                else:
                    measure, number = "mcv1" if "mcv1" in path.rsplit("/", 1)[1] else "mcv2", number
                row = staged.setdefault((code.upper(), entity and entity.upper(), int(year)), {})
                if number is not None:
                    number = number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
                    row[measure] = max(number, row.get(measure, number))
            if date is not True:
                found[date, feed] = (
                    len({r[0] for r in part}), len(part), len(staged) - len(before), sum(before[k] != staged[k] for k in before), len(staged))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_and_tables(spark, scale):
    root, folder = data_dir(scale), f"{shared_dir(spark)}/catch-up-{uuid.uuid4().hex[:8]}"
    got = {(r["run_date"], r["feed"]): tuple(r)[2:] for r in jobs.monthly_catch_up(spark, root, folder).collect()}
    assert got == by_hand(root)
    # another object on the same folder knows all of it and finds nothing new
    again, full = StagedWarehouse(spark, folder), build(spark, root)
    for feed, whole in (("cases", full.stg_cases), ("coverage", full.stg_coverage)):
        stored = again.staged(feed)
        assert stored.count() == whole.count() and stored.exceptAll(whole.select(*stored.columns)).isEmpty()
    runs = again._commits().count()
    assert jobs.monthly_catch_up(spark, root, folder).count() == 0
    assert again._commits().count() == runs


def test_broken_run_changes_nothing(spark):
    folder = f"{shared_dir(spark)}/catch-up-{uuid.uuid4().hex[:8]}"
    cases = "file_path string, entity string, code string, year string, cases string"
    none = spark.createDataFrame([], cases.replace("cases", "coverage"))
    # Made-up lines; the second file holds an unreadable count.
    good = spark.createDataFrame([("a/cases/measles_cases_20240105.csv", "Alpha", "AAA", "2020", "7")], cases)
    bad = good.union(spark.createDataFrame([("a/cases/measles_cases_20240205.csv", "Alpha", "AAA", "2020", "n/a")], cases))
    warehouse = StagedWarehouse(spark, folder)
    assert [tuple(r) for r in warehouse.catch_up(good, none).collect()] == [("20240105", "cases", 1, 1, 1, 0, 1)]
    with pytest.raises(Exception, match="unparseable"):
        warehouse.catch_up(bad, none)
    assert warehouse.files().count() == 1 and warehouse.staged("cases").count() == 1 and warehouse.staged("coverage").count() == 0


def test_runs_store_their_changes_only(spark):
    folder = f"{shared_dir(spark)}/catch-up-{uuid.uuid4().hex[:8]}"
    cases = "file_path string, entity string, code string, year string, cases string"
    none = spark.createDataFrame([], cases.replace("cases", "coverage"))
    # Made-up lines: 50 countries at first, then a file a month that repeats one, raises one and adds one.
    first = [("a/cases/measles_cases_20231205.csv", f"Land {i}", f"L{i}", "2020", "7") for i in range(50)]
    later = [
        (f"a/cases/measles_cases_2024{month:02}05.csv", name, code, "2020", value)
        for month in range(1, 7)
        for name, code, value in (("Land 1", "L1", "7"), ("Land 2", "L2", str(month + 7)), (f"New {month}", f"N{month}", "1"))
    ]
    warehouse = StagedWarehouse(spark, folder)
    warehouse.start(spark.createDataFrame(first, cases), none)
    got = warehouse.catch_up(spark.createDataFrame(first + later, cases), none).collect()
    assert [tuple(r) for r in got] == [(f"2024{m:02}05", "cases", 1, 3, 1, 1, 50 + m) for m in range(1, 7)]
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/cases").count() == 50 + 6 * 2
    assert warehouse.staged("cases").where("country_code = 'L2'").first()["measles_cases"] == 13
