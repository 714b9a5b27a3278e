"""Continuous flattening of classifier outputs into the newest score per country-year.

Scoring calls arrive as files in any order of their time stamps. A
streaming aggregation keyed by (code, name, year) keeps, in Spark's
checkpointed state store, the newest valid call (latest scored_at, ties to
the largest id) and the count of valid calls. Each micro-batch emits the
keys it changed (update mode); ``foreachBatch`` merges them into the next
version of a table with one row per key. A late call with an older stamp
never replaces a newer one because the state, not arrival order, decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.operators import logged

KEY = logged.KEY


def newest_scores_update(scores: DataFrame) -> DataFrame:
    """Streaming aggregation of flattened calls to the newest valid one per key."""
    picked = F.max_by(
        F.struct("prediction_id", "model_name", "scored_at", "predicted_class", "prob_high_risk", "prob_low_risk"),
        F.struct("scored_at", "prediction_id"),
    )
    return (
        logged.valid_calls(scores)
        .groupBy(*KEY)
        .agg(picked.alias("p"), F.count(F.lit(1)).alias("calls"))
        .select(*KEY, "p.*", "calls")
    )


def versions(spark: SparkSession, table: str) -> list[int]:
    """The batches whose version of the table was written to its end."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("version=")) for f in found)


def start_scores_upsert(calls: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Stream logged calls into the newest-score table, which keeps one row per key.

    Each batch writes the table's next version: its own rows, and those of the version before for all
    other keys. A replayed batch starts from the same earlier version and overwrites its own.
    """
    spark = calls.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in versions(spark, table) if v < batch_id]
        if earlier:
            same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in KEY]
            before = spark.read.parquet(f"{table}/version={earlier[-1]}").alias("old")
            batch = batch.unionByName(before.join(batch.select(*KEY).alias("new"), same, "left_anti"))
        batch.write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    return (
        newest_scores_update(logged.flat_scores(calls))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """The newest score per key: the table's newest version."""
    return spark.read.parquet(f"{table}/version={versions(spark, table)[-1]}").select(*logged.LATEST_COLUMNS)
