"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from panelrisk.llm import (
    byte_bpe, cleaning, decontamination, hash_ring, line_dedup, main_text, personal_data, quality_model, quality_rules, simhash, token_tree,
)
from panelrisk.llm.jobs import vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'s", "'re", " ", "  ", "\n", "\t", "a", "B", "é", "1", "٣", "!!", "'", "　", "the", "x ", "漢字", "\U0001f600", "\x1c", "\x85", "²"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, simhash string, score string, hits string, ids string, finds string"


def words(rnd, n, size=400):
    return [f"w{int(rnd.random() ** 2 * size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Texts with near copies, repeated lines, nulls, empty and long ones."""
    rnd = random.Random(5)
    texts = ["\n".join(" ".join(words(rnd, rnd.randint(1, 30))) for _ in range(rnd.randint(1, 5))) for _ in range(80)]
    for i in range(0, 60, 3):
        changed = texts[i].split(" ")
        changed[rnd.randrange(len(changed))] = "new"
        texts.append(" ".join(changed))
    return [*texts, *texts[:5], None, None, "", " \n ", "one", "x" * 200_000, " ".join(words(rnd, 30_000, 9))]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """The corpus as documents whose further columns are named like the operators' own."""
    rows = [(i if i % 17 else None, t, None if i % 7 == 0 else "en", f"s{i % 2}", 0, *["mine"] * 5) for i, t in enumerate(corpus)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


@pytest.fixture(scope="module")
def ranks(spark):
    return vocabulary(spark)


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_the_reference_encoder(spark, docs, ranks, reference):
    rnd = random.Random(1)
    odd = ["".join(rnd.choice(SIGNS) for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in odd], "text string").union(docs.select("text"))
    for row in byte_bpe.decode_column(byte_bpe.encode_column(rows, ranks), ranks).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_counts_follow_edits(ranks, reference, monkeypatch):
    monkeypatch.setattr(token_tree, "LEAF", 3)
    rnd, encoder = random.Random(2), byte_bpe.Encoder(ranks)
    for _ in range(500):
        text = "".join(rnd.choice(SIGNS) for _ in range(rnd.randint(0, 60)))
        starts, counts = encoder.piece_counts(text)
        heads = np.arange(0, len(starts), 3)
        leaves = (np.diff(np.append(starts[heads], len(text))).tolist(), np.add.reduceat(counts, heads).tolist()) if text else ([], [])
        tree = token_tree.TokenTree(text, *leaves, encoder)
        for _ in range(4):
            edits, upto = [], 0
            for _ in range(rnd.randint(0, 4)):
                start = rnd.randint(upto, len(tree.text))
                upto = rnd.randint(start, min(len(tree.text), start + 8))
                edits.append((start, upto, "".join(rnd.choice(SIGNS) for _ in range(rnd.randint(0, 4)))))
            want = tree.text
            for start, end, new in reversed(edits):
                want = want[:start] + new + want[end:]
            tree.edit(edits)
            assert tree.text == want and tree.total() == len(reference.encode_ordinary(want))


def test_many_edits_encode_a_text_about_once(ranks):
    encoder = byte_bpe.Encoder(ranks)
    for count in (1_000, 8_000):
        text = "the same line again\n" * count  # every line but the first goes
        starts, counts = encoder.piece_counts(text)
        heads = np.arange(0, len(starts), token_tree.LEAF)
        tree = token_tree.TokenTree(text, np.diff(np.append(starts[heads], len(text))).tolist(), np.add.reduceat(counts, heads).tolist(), encoder)
        tree.edit(cleaning.cleaning_edits(text))
        assert tree.total() == encoder.piece_counts(tree.text)[1].sum() and tree.encoded <= 2 * len(text)


def test_token_counts_after_cleaning(spark, docs, ranks, reference):
    rows = docs.union(spark.createDataFrame([(900, "Write to a.b@c.example.org now.\nsame\nsame\nend", *[None] * 8)], SCHEMA))
    counted = token_tree.count_after_edits(token_tree.add_trees(rows, ranks), ranks, cleaning.cleaning_edits)
    for row in counted.collect():
        text = row.text or ""
        assert row.n_tokens == len(reference.encode_ordinary(text))
        for start, end, new in reversed(cleaning.cleaning_edits(text)):
            text = text[:start] + new + text[end:]
        assert row.n_tokens_after == len(reference.encode_ordinary(text))
        assert row.doc_id != 900 or text == "Write to <email> now.\nsame\nend"


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, docs, corpus, block_bytes):
    rnd = random.Random(3)
    items = [("long", " ".join(corpus[3].split()[:25]).upper()), ("short", "one"), ("none", ""), ("null", None), (None, " ".join(corpus[4].split()[:12]))]
    items += [(f"i{i}", " ".join(words(rnd, 14, 12))) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[A-Z]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    found = decontamination.find_passages(docs.select("doc_id", "text"), benchmark, block_bytes=block_bytes)
    for row in found.withColumn("n", decontamination.covered_words()).collect():
        own, hit, names = split(row.text), set(), set()
        at = {}
        for i in range(len(own)):
            at.setdefault(own[i], []).append(i)
        for name, item in items:
            w = split(item)
            for s in range(max(0, len(w) - 9) if len(w) >= 10 else bool(w)):
                window = w[s:s + 10]
                for i in at.get(window[0], ()):
                    if own[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names.add(name)
        assert (row.n_words, row.n, {h.item_id for h in row.hits}) == (len(own), len(hit), names)


def test_personal_data():
    text = "x.y@a.example.org, 10.2.3.4 and 300.1.1.1; 4111 1111 1111 1111 or 4111 1111 1111 1112; +1 (372) 555-7739 é@b c@d"
    found = [(k, text[a:b]) for a, b, k in personal_data.fixed_spans(text)]
    assert found == [("email", "x.y@a.example.org"), ("ip", "10.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (372) 555-7739")]
    assert personal_data.fixed_spans("a@" * 50_000 + "1" * 100_000) == []


def test_loose_finds_are_kept_by_their_votes(spark):
    texts = ["mail me at jo@a.org"] * 20 + ["mail: ann (at) home (dot) org"] * 5 + ["serial number x1234 1234 1234 1234"] * 5 + [None, ""]
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    kinds = Counter((f.kind, f.fixed) for r in rows for f in r.finds)
    assert len(rows) == len(texts) and kinds == {("email", True): 20, ("email", False): 5}


def test_shards_depend_on_ids_and_texts_alone(spark, monkeypatch):
    # A short ring and small blocks, so that most shards overflow and equal rows fill several blocks.
    monkeypatch.setattr(hash_ring, "TICKS", 64)
    monkeypatch.setattr(hash_ring, "BLOCK", 10)
    rows = [(i, f"text {i % 50}") for i in range(600)] + [(None, None)] * 95 + [(7, "other"), (7, "")]
    placed = [
        sorted(map(repr, hash_ring.place(spark.createDataFrame(given, "doc_id bigint, text string").repartition(n)).collect()))
        for n, given in ((1, rows), (5, rows[::-1]))
    ]
    assert placed[0] == placed[1] and len(placed[0]) == len(rows)


def test_ring_balances_and_moves_little(spark, docs):
    placed = hash_ring.place(docs.select("doc_id", "text"), shards=7).collect()
    counts = Counter(r.shard for r in placed)
    assert len(placed) == docs.count() and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in placed) == [(s, i) for s in range(7) for i in range(counts[s])]
    counts = np.random.default_rng(4).multinomial(100_000, np.full(hash_ring.TICKS, 1 / hash_ring.TICKS))

    def shard_of(shards):
        out = np.empty(100_000, dtype=int)
        first = np.cumsum(counts) - counts
        for tick, a, b, shard, _ in hash_ring.fill_ring(counts, shards, 256):
            out[first[tick] + a:first[tick] + b] = shard
        return out

    assert (shard_of(16) != shard_of(17)).mean() < 0.3


def test_quality_counts(docs):
    for row in quality_rules.add_counts(docs.select("text")).collect():
        text = row.text or ""
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        inside = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(own), sum(map(len, own)), len(inside), len(lines) - len(set(lines)))


def test_quality_fences_adapt_to_their_group(spark):
    rnd = random.Random(6)
    plain = lambda mark: " ".join(w + mark for w in words(rnd, 80, 10**6))
    rows = [(i, plain(""), "en", "prose") for i in range(300)] + [(i, plain("#"), "en", "code") for i in range(300, 600)] + [(600, plain("#"), "en", "prose"), (601, None, None, None)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert sum(kept.values()) == 600 and not kept[600] and not kept[601]


def test_quality_fences_do_not_switch_at_a_group_size(spark):
    rnd = random.Random(10)
    plain = lambda mark: " ".join(w + mark for w in words(rnd, 80, 10**6))
    rows = [(i, plain(""), "en", "prose") for i in range(200)]
    for source, size in (("few", 2), ("under", 19), ("over", 21)):
        rows += [(len(rows) + i, plain("#"), "en", source) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    verdicts = quality_rules.judge(docs, rules=quality_rules.FenceRules(group_size=20)).join(docs, "doc_id")
    kept = {r.source: r.n for r in verdicts.groupBy("source").agg(F.count_if("kept").alias("n")).collect()}
    assert kept == {"prose": 200, "few": 0, "under": 19, "over": 21}


def test_repeated_lines(docs, corpus):
    rows = docs.selectExpr("doc_id", "text", "xxhash64(doc_id, text) as doc").distinct().collect()
    seen, want = [], set()
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, r.doc)):
        for i, line in enumerate((row.text or "").split("\n")):
            own = set(line.lower().split())
            if own:
                if any(100 * len(own & other) >= 80 * len(own | other) for other in seen):
                    want.add((row.doc, i))
                seen.append(own)
    got = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc, r.pos) for r in got} == want and want
    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.count() == docs.count() and cut.agg(F.sum("removed_lines")).first()[0] >= len(want)
    nodes = cut._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", nodes)


def test_short_lines_and_lines_without_blanks_repeat_too(spark):
    texts = ["All rights reserved.\n今日は天気がいいので散歩に行きました。\none two three four", "all rights reserved.\n\n今日は天気がいいので散歩に行きました。\nrights reserved.", "one two three four five\n \nnew"]
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 1: "\nrights reserved.", 2: " \nnew"}


def test_quality_model_on_held_out_texts():
    rnd = random.Random(7)
    good = [" ".join(words(rnd, rnd.randint(5, 80), 5000)).encode() for _ in range(600)]
    bad = [b" ".join(w + b"$$" for w in t.split()) if i % 2 else t.upper() + b"!!" for i, t in enumerate(good[:300])]
    x = np.array([quality_model.text_features(t) for t in [*good, *bad]])
    y = np.array([1.0] * 600 + [0.0] * 300)
    part = np.arange(900) % 4 == 2
    score = quality_model.fit(x[~part], y[~part]).score(x[part])
    assert ((score >= 0.7) == y[part]).mean() > 0.97
    assert quality_model.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_distinct_words_are_counted_in_the_whole_text():
    at = quality_model.FEATURES.index("distinct_words")
    own = [b"w%d" % i for i in range(1000)]
    share = lambda parts: quality_model.text_features(b" ".join(parts))[at]
    assert share(own) == share(own * 3) == 1 and share([]) == 0
    assert share(own + [b"same"] * 1500) == (1000 + 1 + 1) / 2500


def test_main_text():
    page = """<!doctype html><html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href="/x">Menu</a></nav>
    <div class="cookie-notice">We use cookies.</div>%s<form>Your mail <input></form><aside>See also</aside><div id="comments"><p>First!</p></div><footer>&copy; X</footer></body></html>"""
    prose = "<p>It is the story of a man who was in the house by the sea, and that is all that we know of it to this day.</p>"
    body = f"<h1>A &amp; B</h1>{prose}<p>Short  one.<br>Next</p><ul><li><a href='/a>b'>linked</a></li></ul>{prose}"
    plain = re.sub("<[^>]*>", "", prose)
    want = f"A & B {plain} Short one. Next {plain}"
    assert main_text.main_text(page % f"<article>{body}</article>") == want
    assert main_text.main_text(page % f"<div>{body}</div>") == want
    assert main_text.main_text("") == main_text.main_text("<nav>a</nav>") == ""


def test_main_text_beside_an_article_card():
    prose = "It is the story of a man who was in the house by the sea, and that is all that we know of it to this day."
    page = f"<nav><a href='/'>Home</a></nav><div><h2>One</h2><p>{prose}</p><p>Short.</p></div><article><a href='/b'>Another story</a></article><footer>X</footer>"
    assert main_text.main_text(page) == f"One {prose} Short."
    numbers = "10 20 30 40 " * 10
    page = f"<nav>Home</nav><article><h1>Short news</h1><p>{prose}</p><table><tr><td>{numbers}</table></article><div>{numbers}</div>"
    assert main_text.main_text(page) == f"Short news {prose} {numbers.strip()}"


def test_main_text_inside_elements_named_after_a_side_part():
    prose = "It is the story of a man who was in the house by the sea, and that is all that we know of it to this day."
    for opening in ("<div class='has-sidebar'>", "<div class='page no-sidebar'>", "<div class='widget'><h2>Part</h2>", "<form id='all'>"):
        page = f"<nav>Home</nav>{opening}<article><p>{prose}</p><div class='share-buttons'>Send</div></article></div><footer>X</footer>"
        assert main_text.main_text(page).removeprefix("Part ") == prose
    assert main_text.main_text(f"<div class='has-sidebar'><p>{prose}</p><div class='sidebar'>Tags</div></div>") == prose
    page = f"<article><p>{prose}</p></article><div class='comments-area'><article><p>It is so.</p></article><article>{prose}</article></div>"
    assert main_text.main_text(page) == prose


def test_main_text_of_pages_without_optional_tags():
    prose = "It is the story of a man who was in the house by the sea, and that is all that we know of it to this day."
    page = "<!doctype html><html><head><meta charset=utf-8><title>T</title><link rel=x href=y><body><nav>Home</nav>%s<footer>X</footer>"
    for side in ("<p class='ad'>Buy it now", "<p hidden>Buy it now", "<p class=ad>Buy <b>it</b> now</p>", "<ul><li class='comment'>So it is<ul><li>Yes</li></ul> it is</ul>",
                 "<dl><dt class=ad>Buy<dd hidden>now</dl>", "<table><tr class='ad'><td>Buy<td>now</table>"):
        assert main_text.main_text(page % f"<article><p>{prose}{side}<p>{prose}</article>") == f"{prose} {prose}", side
    cells = "<table><tr><td hidden>a<td>b<tr><th class='ad'>c<th>d</table><ul><li class='promo'>e<li>f</ul>"
    assert main_text.main_text(page % f"<article><p>{prose}</p>{cells}</article>") == f"{prose} b d f"
    for tag in ("<a title=it's href=/x>", "<img alt=5\" src=a>", "<a title='a > b' href=\"/>\">", "<a data-x = 'it>' y>"):
        assert main_text.main_text(page % f"<article><p>{prose} {tag}so</a></p></article>") == f"{prose} so", tag


def test_main_text_table_with_null_and_repeated_pages(spark):
    rows = [(1, None, "mine"), (2, "", "mine"), (3, "<p>so</p>", "mine"), (3, "<p>so</p>", "mine")]
    pages = main_text.extract(spark.createDataFrame(rows, "page_id bigint, html string, text string"))
    assert sorted((r.page_id, r.text) for r in pages.collect()) == [(1, ""), (2, ""), (3, "so"), (3, "so")]


def test_main_text_in_other_languages():
    finnish = "Vanha mies asui talossa meren rannalla, eikä kukaan kylässä tiennyt hänestä enempää kuin hänen nimensä."
    japanese = "海辺の家に一人の老人が住んでいました。" * 5
    for prose in (finnish, japanese):
        page = f"<nav>Home</nav><div><h1>A</h1><p>{prose}</p><p>B</p><p>{prose}</p></div><div><a href='/'>{prose}</a></div><footer>X</footer>"
        assert main_text.main_text(page) == f"A {prose} B {prose}"


def test_near_copy_groups(docs, corpus):
    def fingerprint(text):
        own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.copy_groups(docs).collect()
    prints = sorted({fingerprint(t) for t in corpus})
    assert {r.simhash % (1 << 64) for r in got} == set(prints) and len(got) == docs.count()
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {p: new if g == old else g for p, g in group.items()}
    ids = {}
    for r in got:
        ids.setdefault(group[r.simhash % (1 << 64)], set()).add(r.doc_id)
    for r in got:
        assert r.component_id == min((i for i in ids[group[r.simhash % (1 << 64)]] if i is not None), default=None)
    assert simhash.one_of_each_group(docs).count() == len(ids)


def test_a_full_shard_is_split_without_losing_links(spark, monkeypatch):
    rnd = random.Random(8)
    points = sorted({(1 << 40) ^ sum(1 << rnd.randrange(62) for _ in range(2)) for _ in range(300)})
    frame = spark.createDataFrame([(p,) for p in points], "simhash bigint")
    whole = {frozenset((r.a, r.b)) for r in simhash.fingerprint_links(frame, 4).collect()}
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    parts = simhash.component_labels(simhash.fingerprint_links(frame, 4))
    assert whole and parts.select("label").distinct().count() == 1 and parts.count() == len(points)


def test_empty_tables(spark, ranks):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    results = [
        byte_bpe.encode_column(none, ranks), decontamination.find_passages(none, items), personal_data.personal_spans(none),
        hash_ring.place(none), quality_rules.judge(none), line_dedup.drop_repeated_lines(none), simhash.copy_groups(none),
        token_tree.add_trees(none, ranks), main_text.extract(none, "text" if "html" in none.columns else "source"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    rnd = random.Random(9)
    clean = [". ".join(" ".join(words(rnd, 12, 10**6)) for _ in range(6)) for _ in range(120)]
    junk = [" ".join(w + "$$$" for w in words(rnd, 60, 10**6)) for _ in range(60)]
    leak = " ".join(words(rnd, 20, 10**6))
    texts = [*clean, *junk, clean[5], f"{clean[6]} {leak} end"]
    rows = [(i, t, "en", "s", len(t), *["mine"] * 5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(180)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.where("simhash <> 'mine' or score <> 'mine'").count() == 0, name
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == set(range(120)) and all(r.intact for r in out)


def test_tokens_are_decoded_in_a_step_of_their_own_without_the_texts(spark, docs):
    out = corpus_pipeline.as_tokens(spark, docs, "")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "text#" not in plan
    assert out.count() == docs.count() and out.where("not intact or intact is null").isEmpty()


def test_tokenizer_folder_is_a_parameter(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert len(vocabulary(spark, path)) == 50_256 and vocabulary(spark, f"file://{path}") == vocabulary(spark, path)
