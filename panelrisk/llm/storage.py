"""Tables that a job computes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.session import run_folder


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet under the cluster's shared folder and read back.

    Later steps start from these files, so a lost executor costs no more than the running step.
    """
    path = run_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
