"""Reports over the log of an external risk classifier's scoring calls.

The log holds one row per call with the output as JSON text. The flat view
turns it into a class and two probabilities; the other reports keep the
newest valid score per country-year, watch models for disagreement and
drift, and measure logged predictions against the training labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import predictions as PJ

KEY = ["country_code", "country_name", "year"]
#: Equal slices of the probability range within which running totals are taken.
PROBABILITY_SLICES = 1024
SCORE_COLUMNS = [
    "prediction_id", "country_code", "country_name", "year", "model_name", "scored_at",
    "predicted_class", "prob_high_risk", "prob_low_risk",
]
LATEST_COLUMNS = [
    "country_code", "country_name", "year", "prediction_id", "model_name", "scored_at",
    "predicted_class", "prob_high_risk", "prob_low_risk", "calls",
]


def flat_scores(log: DataFrame, text_col: str = "prediction") -> DataFrame:
    """One row per call: class as an integer and both probabilities as doubles."""
    v = PJ.parsed(F.col(text_col))
    return log.select(
        "prediction_id", "country_code", "country_name", "year", "model_name", "scored_at",
        PJ.class_int(v).alias("predicted_class"),
        PJ.probability(v, "1").alias("prob_high_risk"),
        PJ.probability(v, "0").alias("prob_low_risk"),
    )


def quarantine(log: DataFrame, text_col: str = "prediction") -> DataFrame:
    """Calls whose output is missing, unreadable or inconsistent, with the first reason."""
    return log.select("prediction_id", PJ.rejection_reason(F.col(text_col)).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_calls(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("predicted_class").isNotNull())


def latest_scores(scores: DataFrame) -> DataFrame:
    """Newest valid call per (code, name, year), ties to the largest id; null code is a group.

    A grouped ``max_by`` on (scored_at, prediction_id): partial aggregation
    keeps one candidate per group per task before the shuffle.
    """
    order = F.struct("scored_at", "prediction_id")
    picked = F.max_by(
        F.struct("prediction_id", "model_name", "scored_at", "predicted_class", "prob_high_risk", "prob_low_risk"),
        order,
    )
    return (
        valid_calls(scores)
        .groupBy(*KEY)
        .agg(picked.alias("p"), F.count(F.lit(1)).alias("calls"))
        .select(*KEY, "p.*", "calls")
        .select(*LATEST_COLUMNS)
    )


def model_disagreement(scores: DataFrame) -> DataFrame:
    """Country-years whose valid calls include both classes."""
    return (
        valid_calls(scores)
        .groupBy(*KEY)
        .agg(
            F.countDistinct("model_name").alias("models"),
            F.count(F.lit(1)).alias("calls"),
            F.avg((F.col("predicted_class") == 1).cast("double")).alias("high_share"),
            F.bool_or(F.col("predicted_class") == 0).alias("_low"),
            F.bool_or(F.col("predicted_class") == 1).alias("_high"),
        )
        .where("_low and _high")
        .drop("_low", "_high")
    )


def model_score_summary(scores: DataFrame) -> DataFrame:
    """Per model: calls, invalid outputs, share and mean probability of high risk, time span."""
    valid = F.col("predicted_class").isNotNull()
    return scores.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~valid).alias("invalid_calls"),
        F.avg(F.when(valid, (F.col("predicted_class") == 1).cast("double"))).alias("high_share"),
        F.avg(F.when(valid, F.col("prob_high_risk"))).alias("mean_prob_high"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )


def class_metrics(pairs: DataFrame, group: list[str], label: str, predicted: str) -> DataFrame:
    """Per group and class 0/1: precision, recall, F1 and support; zero denominators give null.

    Counts come from one aggregation of the (label, prediction) pairs; a prediction of a further class
    counts as a miss of its label.
    """
    def of(cls: int) -> F.Column:
        is_label, is_predicted = F.col(label) == cls, F.col(predicted) == cls
        return F.struct(
            F.lit(cls).alias("class"),
            F.count_if(is_label & is_predicted).alias("hit"),
            F.count_if(~is_label & is_predicted).alias("wrong_pred"),
            F.count_if(is_label & ~is_predicted).alias("missed"),
        )

    counts = pairs.groupBy(*group).agg(F.array(of(0), of(1)).alias("classes"))
    per_class = counts.select(*group, F.explode("classes").alias("c")).select(*group, "c.*")
    hit = F.col("hit").cast("double")
    precision = F.try_divide(hit, (F.col("hit") + F.col("wrong_pred")).cast("double"))
    recall = F.try_divide(hit, (F.col("hit") + F.col("missed")).cast("double"))
    return per_class.select(
        *group,
        F.col("class").cast("int").alias("class"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
        (F.col("hit") + F.col("missed")).cast("bigint").alias("support"),
    )


def labelled_calls(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Every valid call, repeats included, with the largest training label of its code and year."""
    labels = training.groupBy("country_code", "year").agg(F.max("high_risk_next_year").alias("label"))
    return valid_calls(scores).where(F.col("country_code").isNotNull()).join(labels, ["country_code", "year"])


def logged_prediction_evaluation(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Per model and class, logged predictions scored against training labels."""
    return class_metrics(labelled_calls(scores, training), ["model_name"], "label", "predicted_class")


def best_thresholds(calls: DataFrame) -> DataFrame:
    """Per model the probability from which flagging calls as high risk gives the best F1.

    `calls` has model_name, prob_high_risk and label. Every probability that a model has given is tried;
    the largest wins ties. Running totals are taken within slices of the probability range and added to
    those of the higher slices, so a model with very many calls is not summed in one task.
    """
    prob, hit = F.col("prob_high_risk"), F.col("label") == 1
    steps = calls.where(prob.isNotNull()).groupBy("model_name", prob.alias("threshold")).agg(
        F.count("*").alias("n"), F.count_if(hit).alias("hits")
    ).withColumn("slice", F.floor(F.col("threshold") * PROBABILITY_SLICES))
    slices = steps.groupBy("model_name", "slice").agg(
        F.sum("n").alias("in_n"), F.sum("hits").alias("in_hits"),
        F.sum(F.when(F.col("threshold") >= 0.5, F.col("n"))).alias("half_n"),
        F.sum(F.when(F.col("threshold") >= 0.5, F.col("hits"))).alias("half_hits"),
    )
    model = Window.partitionBy("model_name")
    higher = model.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    totals = slices.select(
        "model_name", "slice",
        *[F.coalesce(F.sum(f"in_{c}").over(higher), zero).alias(f"above_{c}") for c in ("n", "hits")],
        F.sum("in_n").over(model).alias("calls"), F.sum("in_hits").over(model).alias("positives"),
        *[F.coalesce(F.sum(f"half_{c}").over(model), zero).alias(f"half_{c}") for c in ("n", "hits")],
    ).where("positives > 0")
    down = Window.partitionBy("model_name", "slice").orderBy(F.desc("threshold"))
    flagged, found = (F.col(f"above_{c}") + F.sum(c).over(down) for c in ("n", "hits"))
    tried = steps.join(totals, ["model_name", "slice"]).withColumn("flagged", flagged).withColumn("found", found)
    f1 = 2 * F.col("found") / (F.col("flagged") + F.col("positives"))
    best = F.max(F.struct(f1.alias("f1"), "threshold", "found", "flagged")).alias("b")
    per_model = tried.groupBy("model_name", "calls", "positives", "half_n", "half_hits").agg(best)
    return per_model.select(
        "model_name", "b.threshold",
        (F.col("b.found") / F.col("b.flagged")).alias("precision"),
        (F.col("b.found") / F.col("positives")).alias("recall"),
        "b.f1",
        (2 * F.col("half_hits") / (F.col("half_n") + F.col("positives"))).alias("f1_at_half"),
        "calls", "positives",
    )


def _merged_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring steps of each model merged until the share of positives rises from step to step.

    The rows come sorted by model and probability.
    """
    steps: list[tuple] = []
    columns = None
    for batch in batches:
        columns, finished = batch.columns, []
        for model, low, high, calls, positives in batch.itertuples(index=False, name=None):
            if steps and steps[-1][0] != model:
                finished, steps = finished + steps, []
            while steps and steps[-1][4] * calls >= positives * steps[-1][3]:
                _, low, _, more_calls, more_positives = steps.pop()
                calls, positives = calls + more_calls, positives + more_positives
            steps.append((model, low, high, calls, positives))
        yield pd.DataFrame(finished, columns=columns)
    if steps:
        yield pd.DataFrame(steps, columns=columns)


def calibration_steps(calls: DataFrame) -> DataFrame:
    """Per model the rising steps from logged to calibrated probability that are closest to the labels.

    `calls` has model_name, prob_high_risk and label. Ranges of the probabilities are merged side by side first, then
    the steps left of each model. Steps with rising shares of whole calls are few: a task holds at most about
    n^(2/3) of them for n calls, however many probabilities the model has given.
    """
    prob = F.col("prob_high_risk")
    values = calls.where(prob.isNotNull()).groupBy("model_name", prob.alias("from_prob")).agg(
        F.count("*").alias("calls"), F.count_if(F.col("label") == 1).alias("positives")
    ).select("model_name", "from_prob", F.col("from_prob").alias("to_prob"), "calls", "positives")
    order = ["model_name", "from_prob"]
    merged = values.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_merged_steps, values.schema)
    steps = merged.repartition("model_name").sortWithinPartitions(*order).mapInPandas(_merged_steps, values.schema)
    return steps.withColumn("calibrated", F.col("positives") / F.col("calls"))


def band_vs_logged_class(risk: DataFrame, latest: DataFrame) -> DataFrame:
    """Pairs of (risk band, latest logged class) for matching country-years."""
    rows = risk.distinct().select(*KEY, "risk_band")
    return (
        rows.join(latest.select(*KEY, "predicted_class"), KEY)
        .groupBy("risk_band", "predicted_class")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def unscored_latest_rows(scoring: DataFrame, latest: DataFrame) -> DataFrame:
    """Scoring rows with no valid logged score for their code and year (any name)."""
    scored = latest.select("country_code", "year")
    return (
        scoring.select(*KEY).distinct().join(scored, ["country_code", "year"], "left_anti").select(*KEY)
    )


def model_drift_by_year(scores: DataFrame) -> DataFrame:
    """Per model and scored year: calls, valid calls, share and mean probability of high
    risk, the change of that share since the model's previous scored year, and its gap to
    the share over all models in the same year.

    One partial aggregation reduces the log to a row per model and year
    (models times years, independent of the number of calls); the two
    windows then run over that small result.
    """
    valid = F.col("predicted_class").isNotNull()
    per = scores.groupBy("model_name", "year").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(valid).alias("valid_calls"),
        F.count_if(F.col("predicted_class") == 1).alias("_high"),
        F.avg(F.when(valid, F.col("prob_high_risk"))).alias("mean_prob_high"),
    )
    share = F.try_divide(F.col("_high").cast("double"), F.col("valid_calls").cast("double"))
    # Calls without a year form their own group and have no previous year.
    by_model = Window.partitionBy("model_name", F.col("year").isNull()).orderBy("year")
    by_year = Window.partitionBy("year")
    panel = F.try_divide(
        F.sum("_high").over(by_year).cast("double"), F.sum("valid_calls").over(by_year).cast("double")
    )
    return (
        per.withColumn("high_share", share)
        .withColumn("all_models_high_share", panel)
        .select(
            "model_name",
            "year",
            "calls",
            "valid_calls",
            "high_share",
            "mean_prob_high",
            (F.col("high_share") - F.lag("high_share").over(by_model)).alias("high_share_change"),
            "all_models_high_share",
            (F.col("high_share") - F.col("all_models_high_share")).alias("gap_to_all_models"),
        )
    )
