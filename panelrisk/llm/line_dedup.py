"""Removing lines that repeat an earlier line, exactly or nearly, by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity, and two sets whose Jaccard similarity
reaches the threshold share a word among the first few of each; only such pairs are looked at, and only
if the sets' sizes, what follows the first shared word in each and a 128-bit parity map of the words allow
the overlap that the threshold needs. None of these filters loses a pair. What is left is verified word by word.

A line goes as soon as one earlier line is similar, so its other partners don't matter. Lines that share
two neighbouring rare words with an earlier line are therefore settled first, against one line of
each such group, which keeps a large group of near copies from being compared pair by pair.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.storage import stored

#: Word groups by hash whose frequency orders words by rarity; bits that mark lines to verify.
WORD_GROUPS, MARK_WORDS = 1 << 15, 1 << 15
#: Neighbouring pairs of rare words by which near copies find each other first.
LEAD_PAIRS = 2


@dataclass(frozen=True)
class LineRules:
    #: Least Jaccard similarity in percent.
    similarity: int = 80


def split_words(text: Column) -> Column:
    """The lower-cased words of a text, with empty ones between neighbouring blanks.

    Every kind of white space is made a blank first: splitting at a single character needs no pattern.
    """
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(F.lower(text), " ")


def words_of(text: Column) -> Column:
    """Hashes of the words of a text, repeats included."""
    return F.transform(F.array_remove(split_words(text), ""), lambda w: F.xxhash64(w))


def fixed_table(rows: DataFrame, key: str, value: str, size: int) -> Column:
    """A constant array with `value` at each `key` from 0 to `size` - 1, 0 where `rows` has none."""
    found = {r[0]: r[1] for r in rows.select(key, value).collect()}
    return F.split(F.lit(",".join(str(found.get(i, 0)) for i in range(size))), ",").cast("array<bigint>")


def rarity(docs: DataFrame, text_col: str) -> Column:
    """For each word group the logarithm of how often its words occur in all documents."""
    group = F.xxhash64("w").bitwiseAND(F.lit(WORD_GROUPS - 1)).alias("g")
    counts = docs.select(F.explode(split_words(F.col(text_col))).alias("w")).where("w <> ''").groupBy(group).agg(F.count("*").alias("n"))
    return fixed_table(counts.select("g", F.floor(F.log2("n") * 2).alias("level")), "g", "level", WORD_GROUPS)


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Document key, id, line number and line of every line."""
    return docs.select(
        F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line")
    )


def needed(a: Column, b: Column, rules: LineRules) -> Column:
    """Words that sets of `a` and `b` words share at least when they are similar enough."""
    return F.ceil(rules.similarity * (a + b) / (100 + rules.similarity))


def may_match(a: str, b: str, rules: LineRules) -> Column:
    """Length and parity filters for two rows with `n`, `even` and `odd`."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("even", "odd"))
    return (100 * F.least(n, m) >= rules.similarity * F.greatest(n, m)) & (differing <= n + m - 2 * needed(n, m, rules))


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str, rules: LineRules) -> DataFrame:
    """The `later` line sets of the pairs `later, earlier` whose similarity reaches the threshold.

    Only the lines in question are split into words: they are marked in a bit map of fixed size first.
    """
    pairs = stored(pairs.distinct())
    asked = pairs.select(F.explode(F.array("later", "earlier")).alias("num")).distinct()
    places = stored(sets.join(asked, "num").select("num", "doc", "pos"))
    mark = F.xxhash64("doc", "pos")
    slot, bit = F.shiftrightunsigned(mark, 6).bitwiseAND(F.lit(MARK_WORDS - 1)), mark.bitwiseAND(F.lit(63)).cast("int")
    marks = places.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("b")).groupBy("slot").agg(F.bit_or("b").alias("b"))
    table = fixed_table(marks, "slot", "b", MARK_WORDS)
    lines = lines_of(docs, id_col, text_col).where(F.getbit(F.get(table, slot.cast("int")), bit) == 1)
    words = lines.join(places, ["doc", "pos"]).select("num", F.array_distinct(words_of(F.col("line"))).alias("words"))
    words = stored(words)
    both = pairs.join(words.withColumnsRenamed({"num": "later", "words": "x"}), "later").join(
        words.withColumnsRenamed({"num": "earlier", "words": "y"}), "earlier"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= rules.similarity * (F.size("x") + F.size("y") - shared)).select("later").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """`doc` (a key of the row), `id` and `pos` of every line that is similar to an earlier one.

    Lines are ordered by document id (null first), then by line number. Null and empty texts and blank
    lines have no words. Rows that agree in id and text count as one document.
    """
    level = rarity(docs, text_col)
    ordered = F.sort_array(F.transform(
        F.array_distinct(words_of(F.col("line"))),
        lambda w: F.shiftleft(F.get(level, w.bitwiseAND(F.lit(WORD_GROUPS - 1)).cast("int")), 56).bitwiseOR(F.shiftrightunsigned(w, 8)),
    ))
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("bigint"), w.bitwiseAND(F.lit(63)).cast("int"))
    parity = lambda half: F.aggregate("words", F.lit(0).cast("bigint"), lambda acc, w: F.when(
        F.getbit(w, F.lit(6)) == half, acc.bitwiseXOR(bit(w))).otherwise(acc))
    n = F.size("words")
    lines = stored(lines_of(docs, id_col, text_col).select("doc", "id", "pos", ordered.alias("words")).select(
        "doc", "id", "pos", n.alias("n"), F.xxhash64("words").alias("set"), parity(0).alias("even"), parity(1).alias("odd"),
        F.slice("words", 1, (n - F.ceil(rules.similarity * n / 100) + 1).cast("int")).alias("prefix"),
    )).where("n > 0")
    first = F.min(F.struct("id", "doc", "pos", "prefix")).alias("first")
    sets = stored(
        lines.groupBy("set", "n", "even", "odd").agg(first).select("set", "n", "even", "odd", "first.*")
        .orderBy("id", "doc", "pos").withColumn("num", F.monotonically_increasing_id())
    )

    pair_keys = F.slice(F.sort_array(F.transform(
        F.sequence(F.lit(1), F.size("prefix") - 1), lambda i: F.xxhash64(F.get("prefix", i - 1), F.get("prefix", i))
    )), 1, LEAD_PAIRS)
    leads = sets.where(F.size("prefix") > 1).select("num", "n", "even", "odd", F.explode(pair_keys).alias("key"))
    heads = leads.groupBy("key").agg(
        F.min("num").alias("num"), F.min_by("n", "num").alias("n"), F.min_by("even", "num").alias("even"), F.min_by("odd", "num").alias("odd"), F.count("*").alias("size")
    ).where("size > 1")
    near = leads.alias("a").join(heads.alias("b"), F.expr("a.key = b.key and b.num < a.num") & may_match("a", "b", rules))
    settled = stored(verified(near.selectExpr("a.num as later", "b.num as earlier"), sets, docs, id_col, text_col, rules))

    # a settled set still serves as an earlier partner; its number is turned negative, so it asks for none
    marked = stored(sets.join(settled.select(F.col("later").alias("num"), F.lit(True).alias("done")), "num", "left").select(
        F.when(F.col("done"), F.bitwise_not("num")).otherwise(F.col("num")).alias("num"), "n", "even", "odd", "prefix"
    ))
    # a set is similar to no other one when a single further word takes it below the threshold
    marked = marked.where(100 * F.col("n") >= rules.similarity * (F.col("n") + 1))
    # without nullable columns both sides of the join are the same plan, so the postings are shuffled once
    whole = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    posted = marked.select(*map(whole, ("num", "n", "even", "odd")), F.posexplode("prefix").alias("at", "word")).withColumn(
        "word", F.coalesce(F.col("word").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0).cast("bigint")))
    a, b = posted.alias("a"), posted.alias("b")
    partner = F.greatest(F.col("b.num"), F.bitwise_not("b.num"))
    # the first word that both share comes early enough in each for all that must follow
    follows = F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at")) >= needed(F.col("a.n"), F.col("b.n"), rules)
    found = a.join(b, F.expr("a.word = b.word") & (partner < F.col("a.num")) & follows & may_match("a", "b", rules))
    further = verified(found.select(F.col("a.num").alias("later"), partner.alias("earlier")), sets, docs, id_col, text_col, rules)

    gone = settled.union(further).select(F.col("later").alias("num"), F.lit(True).alias("gone"))
    fate = sets.join(gone, "num", "left").select("set", "n", "even", "odd", F.struct("id", "doc", "pos").alias("kept"), "gone")
    return lines.join(fate, ["set", "n", "even", "odd"]).where(
        F.col("gone") | (F.struct("id", "doc", "pos") != F.col("kept"))
    ).select("doc", "id", "pos")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """`docs` with the repeated lines taken out of the text, and `removed_lines`, how many there were.

    The other columns stay as they are; an input column `removed_lines` is replaced. A text that loses
    all its lines becomes empty; a null text stays null.
    """
    gone = repeated_lines(docs, id_col, text_col, rules).groupBy("doc").agg(F.collect_set("pos").alias("gone"))
    joined = docs.drop("removed_lines").select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("doc")).join(gone, "doc", "left")
    kept = F.array_join(F.filter(F.split(F.col("row")[text_col], "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(kept)
    return joined.select(
        *[text.alias(c) if c.lower() == text_col.lower() else F.col("row")[c].alias(c) for c in docs.drop("removed_lines").columns],
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
    )
