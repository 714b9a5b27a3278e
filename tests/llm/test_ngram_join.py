"""Classes of documents with similar n-gram sets against comparing every pair. All texts are made up."""

import random

import pytest

from panelrisk.llm import ngram_join


def ngrams(text, size):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes(rows, size, similarity):
    sets = [ngrams(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        least[g] = min([k for k in (key, least.get(g)) if k is not None], default=None)
    return [(key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("size, similarity", [(4, 85), (2, 60)])
def test_equals_comparing_every_pair(spark, size, similarity):
    rnd = random.Random(size)
    word = lambda: f"w{int(rnd.random() ** 2 * 300)}"
    texts = [None, None, "", " \n", "one", "One", "one two", "a b c", "a b c", "x" * 100_000, " ".join(word() for _ in range(20_000))]
    shared = [word() for _ in range(30)]
    for _ in range(25):
        texts.append(" ".join([word() for _ in range(rnd.randint(1, 60))] + shared))
    for group, changes in ((60, 12), (60, 30), (20, 3)):
        base = [word() for _ in range(120)]
        for _ in range(group):
            copy = list(base)
            for _ in range(rnd.randint(0, changes)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy[rnd.randint(0, 9):]))
    long = [f"u{rnd.randrange(10 ** 6)}" for _ in range(2100)]
    texts += [" ".join(long), " ".join(long[:2030]), " ".join(long[:1000] + long[1200:]), " ".join(long[:1000] + ["new"] * 9 + long[1200:]), " ".join(long[::-1])]
    rows = [(i if i % 29 else None, t) for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (999, texts[12])]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(*r, "mine", "mine") for r in rows], "doc_id bigint, text string, num string, n string")
    got = [tuple(r) for r in ngram_join.similar_classes(docs, size=size, similarity=similarity).collect()]
    assert sorted(got, key=repr) == sorted(classes(rows, size, similarity), key=repr)


def test_empty_table(spark):
    assert ngram_join.similar_classes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
