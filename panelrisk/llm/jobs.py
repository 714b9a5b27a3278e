"""Jobs that apply the corpus operators to whole tables, each `(spark, folder) -> DataFrame`.

The folder holds the tables `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text), `labels` (doc_id, quality) and `pages` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import (
    byte_bpe, decontamination, fill_in_middle, hash_ring, line_dedup, main_text, ngram_join, periodic_runs, personal_data, quality_model,
    quality_rules, simhash, token_tree,
)
from panelrisk.llm.cleaning import cleaning_edits
from panelrisk.session import read_table

#: The vocabulary's file in the folder that TOKENIZER_DIR names; the score from which quality is good.
VOCABULARY, GOOD_SCORE = "byte_bpe_multi_50k.tiktoken", 0.7


def vocabulary(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """The ranks in `path`, by default those of the shared tokenizer folder."""
    return byte_bpe.load_ranks(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def digest(parts: Column) -> Column:
    """SHA-256 of an array's values, joined by commas."""
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; per document the token count and digests of both results."""
    ranks = vocabulary(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_column(byte_bpe.encode_column(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark")).drop("text")
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item_id"]))))
    counted = found.select("doc_id", "n_words", decontamination.covered_words().alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, counted and with their places."""
    found = personal_data.personal_spans(read_table(spark, folder, "documents"))
    fixed = F.filter("finds", lambda f: f["fixed"])
    names = lambda finds: F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    count = lambda kind: F.size(F.filter(fixed, lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), digest(names(fixed)).alias("base_sha256"), F.array_join(names("finds"), ",").alias("spans")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents out to 16 shards whose row counts differ by one at most."""
    placed = hash_ring.place(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its quality rules keep it."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document from a model fitted to three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.learn(docs, read_table(spark, folder, "labels"))
    scored = quality_model.add_scores(docs, model).drop("text")
    return scored.select(
        "doc_id", (quality_model.id_remainder("doc_id") == 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def token_counts_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after masking personal data and dropping repeated lines."""
    ranks = vocabulary(spark)
    trees = token_tree.add_trees(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    counted = token_tree.count_after_edits(trees, ranks, cleaning_edits)
    return counted.select("doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_encoded")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Rearranges every document for fill-in-the-middle training and restores it; part lengths and digests of both texts."""
    moved = fill_in_middle.move_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        sha(F.col("fim_text")).alias("output_sha256"), sha(fill_in_middle.restored(F.col("fim_text"), F.col("form"))).alias("restored_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs of repeated words, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.add_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", periodic_runs.longest_run().alias("top"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length, period = -F.col("top.less"), F.col("top.period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("top.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def ngram_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The number of different word 4-grams of every document and the smallest id among those it is linked with."""
    classes = ngram_join.similar_classes(read_table(spark, folder, "documents"))
    return classes.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")
