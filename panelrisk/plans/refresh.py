"""Full refresh of the warehouse, optionally followed by retraining and scoring.

Order: load new landed files once into the raw store; publish raw views
over committed loads; staging and dimension as stored views; facts and
marts as replaced tables (the facts read checkpoints of the staged feeds and
each mart reads the stored facts, so the raw data is aggregated once per
refresh); then the data-check report. Rows and null values are counted while
each dataset is written, so neither the report nor the row counts read it
again. A second refresh over the same
landed files loads nothing new and rewrites every table with the same rows.

`update` keeps a running warehouse: its folder records each finished run with the row counts of its
outputs, so a later session, too, only does something when there are new files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import features, model, quality, risk, staging, star
from panelrisk.plans.publish import Publisher
from panelrisk.session import materialise, path_status
from panelrisk.settings import DEFAULT_RULES, RiskRules
from panelrisk.sources.ingest import LoadStore

MODEL_NAME = "measles_risk_classifier"
FINISHED = "loads bigint, place int, output string, rows bigint"


@dataclass
class Refresh:
    spark: SparkSession
    folder: str
    rules: RiskRules = DEFAULT_RULES
    #: Where the classifier is saved; by default in this refresh's own folder.
    model_path: str | None = None

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")
        self.store = LoadStore(self.spark, f"{self.folder}/raw_store")
        self.publisher = Publisher(self.spark, f"{self.folder}/warehouse")
        #: Metrics of each output of the latest run, in the order of publication.
        self.seen: dict[str, dict[str, int]] = {}
        self.model_path = self.model_path or f"{self.folder}/models/{MODEL_NAME}"

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """A checkpoint of `df`, whose rows and null values are counted on the way."""
        seen = Observation()
        stored = materialise(df.observe(seen, *quality.write_metrics(name)))
        self.seen[name] = seen.get
        return stored

    def _table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace the table `layer.name`, counting its rows and null values on the way; the stored rows."""
        seen = Observation()
        table = self.publisher.table(df.observe(seen, *quality.write_metrics(name)), layer, name)
        self.seen[name] = seen.get
        return self.spark.table(table)

    def _count(self, view: str) -> None:
        """Count the rows of a view over stored files, for which Spark reads no column."""
        self.seen[view.split(".")[-1]] = {"rows": self.spark.table(view).count()}

    def _raw_view(self, name: str, columns: str) -> str:
        store = self.store.folder
        sql = (
            f"SELECT {columns} FROM parquet.`{store}/{name}` "
            f"WHERE load_id IN (SELECT load_id FROM parquet.`{store}/checkpoint`)"
        )
        return self.publisher.view(sql, "RAW", name)

    def publish_staged(self, feed: str) -> tuple[str, str]:
        """Publish the raw and staging views of one feed over what is loaded; returns their names."""
        if feed == "cases":
            raw = self._raw_view("raw_cases", "entity, code, year, measles_cases")
            return raw, self.publisher.view(staging.stage_cases_sql(raw, self.rules), "STAGE", "stg_measles_cases")
        raw = self._raw_view("raw_coverage", "entity, code, year, antigen, coverage_pct")
        return raw, self.publisher.view(staging.stage_coverage_sql(raw, self.rules), "STAGE", "stg_measles_coverage")

    def publish_views(
        self, case_lines: DataFrame, coverage_lines: DataFrame, listing: DataFrame | None = None
    ) -> tuple[str, str, str, str, str]:
        """Load new files and publish the raw, staging and dimension views; returns their names."""
        self.store.load_new(case_lines, coverage_lines, listing)
        raw_cases, stg_cases = self.publish_staged("cases")
        raw_cov, stg_cov = self.publish_staged("coverage")
        dim = self.publisher.view(staging.dim_country_sql(stg_cov, stg_cases), "CORE", "dim_country")
        return raw_cases, raw_cov, stg_cases, stg_cov, dim

    def run(self, case_lines: DataFrame, coverage_lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
        spark = self.spark
        raw_cases, raw_cov, stg_cases, stg_cov, _ = self.publish_views(case_lines, coverage_lines, listing)
        self.seen = {}
        self._count(raw_cases)
        self._count(raw_cov)

        # The views stay the published definitions. This refresh reads each staged feed once
        # into a checkpoint and builds the dimension, facts and checks from those, so
        # the raw lines are aggregated once per feed rather than once per downstream table.
        sc = self._stored(spark.table(stg_cases), "stg_measles_cases")
        sv = self._stored(spark.table(stg_cov), "stg_measles_coverage")
        d = self._stored(staging.dim_country(spark, sv, sc), "dim_country")

        fc = self._table(star.fact_cases(sc, d), "CORE", "fact_measles_cases")
        fv = self._table(star.fact_coverage(sv, d), "CORE", "fact_measles_coverage")
        self._table(risk.country_year_risk(fv, fc, self.rules), "MART", "mart_measles_country_year_risk")
        self._table(features.training_set(fc, fv, d, self.rules), "MART", "mart_measles_risk_training")
        self._table(features.scoring_set(fc, fv, d), "MART", "mart_measles_risk_scoring")

        references = quality.referential_checks({"dim_country": d, "fact_measles_cases": fc, "fact_measles_coverage": fv})
        nulls = quality.observed_not_null_checks(spark, self.seen)
        self._table(quality.check_report(nulls, references), "MART", "check_report")
        return self.row_counts()

    def _finished(self) -> DataFrame | None:
        """Row counts of the latest finished run, if no load came after it."""
        path = f"{self.folder}/finished"
        if path_status(self.spark, path) is None:
            return None
        latest = self.spark.read.schema(FINISHED).parquet(path).where(F.col("loads") == self.store.load_count())
        return None if latest.isEmpty() else latest

    def update(self, case_lines: DataFrame, coverage_lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
        """Refresh, retrain and score when there are new files; else leave everything as it is.

        What was loaded and finished is read from the folder, so it doesn't matter which session did it. A
        run that broke off after its load is finished by the next one. Returns the row counts.
        """
        done = self._finished()
        if done is None or self.store.has_new(case_lines, coverage_lines):
            self.run(case_lines, coverage_lines, listing)
            counted = [(self.store.load_count(), i, *row) for i, row in enumerate(self.retrain_and_score().collect())]
            self.publisher.keep()
            self.spark.createDataFrame(counted, FINISHED).coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")
            done = self._finished()
        elif not self.publisher.published:
            self.publisher.restore()
        return done.orderBy("place").select("output", "rows")

    def retrain_and_score(self) -> DataFrame:
        """Retrain on the training mart, evaluate, score the scoring mart and publish."""
        spark = self.spark
        split = model.holdout_split(spark.table("MART.mart_measles_risk_training"))
        train_rows = split.where(F.col("split") == "train").drop("split")
        test_rows = split.where(F.col("split") == "test").drop("split")
        fitted = model.train(train_rows, self.model_path)

        self._table(model.evaluate(fitted, test_rows), "MART", "model_metrics")
        self._table(model.feature_importance(spark, fitted), "MART", "feature_importance")
        scoring = spark.table("MART.mart_measles_risk_scoring")
        self._table(model.predict(fitted, scoring), "MART", "mart_measles_risk_predictions")
        flat = (
            "SELECT country_code, country_name, year, CAST(prediction.class AS INT) AS predicted_class, "
            "prediction.probability['1'] AS prob_high_risk, prediction.probability['0'] AS prob_low_risk "
            "FROM MART.mart_measles_risk_predictions"
        )
        self._count(self.publisher.view(flat, "MART", "mart_measles_risk_scores"))
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        """(output, rows) per output of the latest run, in the order of publication."""
        return self.spark.createDataFrame([(name, seen["rows"]) for name, seen in self.seen.items()], "output string, rows bigint")
