"""From raw documents to token ids: quality, repeated lines, near copies, benchmark passages, tokens.

Each stage takes `(spark, docs, folder)` and returns the documents that it keeps, with their columns;
the last returns their tokens. Every stage is written as Parquet before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import byte_bpe, decontamination, line_dedup, quality_model, simhash
from panelrisk.llm.jobs import GOOD_SCORE, vocabulary
from panelrisk.llm.storage import stored
from panelrisk.session import read_table


def packed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, and all other columns in one, so that no operator's column replaces them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))


def unpacked(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The columns that `packed` put away, in their order."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("row")[c].alias(c) for c in columns])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted to the labelled ones among them, doesn't reject."""
    model = quality_model.learn(docs, read_table(spark, folder, "labels"))
    scored = quality_model.add_scores(packed(docs), model)
    return unpacked(scored.where(F.col("score") >= GOOD_SCORE), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines seen earlier; a document of which nothing is left goes."""
    cut = line_dedup.drop_repeated_lines(packed(docs))
    left = unpacked(cut.where((F.col("removed_lines") == 0) | F.col("text").rlike("\\S")), docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = decontamination.find_passages(packed(docs), read_table(spark, folder, "benchmark"))
    return unpacked(found.where(F.size("hits") == 0), docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and whether decoding them gives the text again.

    The ids are stored before they are decoded, with a digest in place of the text: a task then runs one Python
    worker at a time, and the batches that reach the decoder hold no texts.
    """
    ranks = vocabulary(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    encoded = byte_bpe.encode_column(docs.select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_column(stored(encoded.select("doc_id", "ids", F.sha2(text, 256).alias("text_sha256"))), ranks)
    intact = F.sha2("decoded", 256) == F.col("text_sha256")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("good_quality", good_quality),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_copies", without_near_copies),
    ("without_benchmark_passages", without_benchmark_passages),
    ("as_tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table `documents`, each to what the one before has kept."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
