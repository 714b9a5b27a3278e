"""Staged tables that are kept in a folder and grow by their new lines only.

Staging keeps the largest value of each country-year, and a maximum over all lines is the maximum of the
stored one and that of the new lines. So each run adds only the rows that its files bring or raise, and a
staged table is the maximum over the rows of all runs; lines of loaded files are never read again, nor is a
table written anew.

The folder holds everything that a later run needs. Each run has its own part of the tables and of the list
of files, and commits with one small row, written last. Parts without that row don't count: a run that breaks
off leaves the warehouse as it was, and the next one takes the same files again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.functions import parsing as P
from panelrisk.operators import quality, staging
from panelrisk.session import path_status
from panelrisk.settings import DEFAULT_RULES, RiskRules
from panelrisk.sources import feeds

KEY = ["country_code", "country_name", "year"]
#: Staged columns by feed; all measures only ever rise.
MEASURES = {
    "cases": {"measles_cases": "bigint"},
    "coverage": {"measles_coverage_mcv1_pct": "decimal(38,4)", "measles_coverage_mcv2_pct": "decimal(38,4)", "measles_coverage_pct": "decimal(38,4)"},
}
COMMITS = "seq int, run string, cases bigint, coverage bigint"
FILES = "path string, feed string, run_date string, lines bigint, run string"
REPORT = "run_date string, feed string, files bigint, lines bigint, new_rows bigint, raised_rows bigint, staged_rows bigint"


class StagedWarehouse:
    """Both staged feeds and the list of files they hold, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, rules: RiskRules = DEFAULT_RULES):
        self.spark, self.folder, self.rules = spark, folder.rstrip("/"), rules

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if path_status(self.spark, path) is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _append(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").partitionBy("run").parquet(f"{self.folder}/{name}")

    def _commits(self) -> DataFrame:
        return self._read("runs", COMMITS)

    def _committed(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self._commits().select("run")), "run", "left_semi").drop("run")

    def files(self) -> DataFrame:
        """The loaded files: path, feed, run date and lines."""
        return self._committed(self._read("files", FILES))

    def _parts(self, feed: str) -> DataFrame:
        """The rows that each committed run added to a staged table."""
        measures = ", ".join(f"{name} {kind}" for name, kind in MEASURES[feed].items())
        return self._committed(self._read(feed, f"country_code string, country_name string, year int, {measures}, run string"))

    def staged(self, feed: str) -> DataFrame:
        """The staged table of 'cases' or 'coverage' as of the latest run."""
        return self._parts(feed).groupBy(*KEY).agg(*[F.max(c).alias(c) for c in MEASURES[feed]])

    def _new_rows(self, feed: str, lines: DataFrame, run: Column) -> DataFrame:
        """The lines staged apart for each `run`, an expression of their file's path."""
        if feed == "cases":
            raw = feeds.raw_cases(lines, "cases", keep_path=True).withColumn("run", run)
            return staging.stage_cases(self.spark, raw, self.rules, ["run"])
        raw = feeds.raw_coverage(lines, "coverage", keep_path=True).withColumn("run", run)
        return staging.stage_coverage(self.spark, raw, self.rules, ["run"])

    def _changes(self, feed: str, new: DataFrame) -> DataFrame:
        """The new rows that add a key to the staged table as it is before their run, or raise a measure."""
        rows = self._parts(feed).withColumn("run", F.lit("")).unionByName(new)
        earlier = Window.partitionBy(*KEY).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        stood = {c: F.max(c).over(earlier) for c in MEASURES[feed]}
        risen = reduce(lambda x, y: x | y, [F.col(c).isNotNull() & F.coalesce(F.col(c) > old, F.lit(True)) for c, old in stood.items()])
        is_new = F.count(F.lit(1)).over(earlier) == 0
        return rows.withColumns({"is_new": is_new, "raised": ~is_new & risen}).where("run != '' AND (is_new OR raised)")

    def _list_files(self, feed: str, lines: DataFrame, run: Column) -> None:
        files = lines.groupBy(F.col("file_path").alias("path")).agg(F.count("*").alias("lines"))
        self._append(files.select("path", F.lit(feed).alias("feed"), P.run_date_of("path").alias("run_date"), "lines", run.alias("run")), "files")

    def _commit(self, seq: int, run: str, rows: dict[str, int]) -> None:
        self.spark.createDataFrame([(seq, run, rows["cases"], rows["coverage"])], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")

    def start(self, case_lines: DataFrame, coverage_lines: DataFrame) -> None:
        """Fills a new warehouse with these lines in one run; one that holds anything stays as it is."""
        if not self._commits().isEmpty():
            return
        run, rows = f"start-{uuid.uuid4().hex[:12]}", {}
        for feed, lines in (("cases", feeds.cases_lines(case_lines)), ("coverage", feeds.coverage_lines(coverage_lines))):
            self._list_files(feed, lines, F.lit(run))
            self._append(self._new_rows(feed, lines, F.lit(run)), feed)
            rows[feed] = self._read(feed, "run string").where(F.col("run") == run).count()
        self._commit(1, run, rows)

    def catch_up(self, case_lines: DataFrame, coverage_lines: DataFrame) -> DataFrame:
        """Loads all files that aren't loaded yet, one run for each of their run dates, earliest first.

        A file without a run date comes last. One row per run date and feed with new files; without any,
        no run takes place. An unreadable year or number stops everything before the first run.

        What each run changes follows from the rows of the earlier ones, so one pass over the stored and the new
        rows finds the changes of all runs, however many there are.
        """
        known, batch = F.broadcast(self.files().select(F.col("path").alias("file_path"))), uuid.uuid4().hex[:12]
        new = {
            feed: lines.join(known, "file_path", "left_anti")
            for feed, lines in (("cases", feeds.cases_lines(case_lines)), ("coverage", feeds.coverage_lines(coverage_lines)))
        }
        for feed, lines in new.items():
            quality.require_clean_values(lines, feed)

        def run_of(path: str) -> Column:
            return F.concat(F.lit(f"{batch}-"), F.coalesce(P.run_date_of(path), F.lit(quality.NO_DATE)))

        of_batch, counts = F.col("run").startswith(batch), {}
        for feed, lines in new.items():
            self._list_files(feed, lines, run_of("path"))
        loaded = self._read("files", FILES).where(of_batch).groupBy("run", "run_date", "feed").agg(F.count("*").alias("files"), F.sum("lines").alias("lines"))
        loaded = sorted(loaded.collect(), key=lambda r: (r["run"], r["feed"]))
        for feed in {r["feed"] for r in loaded}:
            self._append(self._changes(feed, self._new_rows(feed, new[feed], run_of("file_path"))), feed)
            changes = self._read(feed, "is_new boolean, raised boolean, run string").where(of_batch)
            for run, *found in changes.groupBy("run").agg(F.count_if("is_new"), F.count_if("raised")).collect():
                counts[run, feed] = found
        now = self._commits().orderBy(F.desc("seq")).first()
        seq, rows = (now["seq"], {feed: now[feed] for feed in MEASURES}) if now else (0, dict.fromkeys(MEASURES, 0))
        report = []
        for seq, run in enumerate(dict.fromkeys(r["run"] for r in loaded), seq + 1):
            for r in (r for r in loaded if r["run"] == run):
                added, raised = counts.get((run, r["feed"]), (0, 0))
                rows[r["feed"]] += added
                report.append((r["run_date"], r["feed"], r["files"], r["lines"], added, raised, rows[r["feed"]]))
            self._commit(seq, run, rows)
        return self.spark.createDataFrame(report, REPORT)
