"""Runs of repeated words against direct comparison at every period. All texts are made up."""

import random

import pytest

from panelrisk.llm import periodic_runs


def direct(words, least):
    """(start, length, period) of every run, by comparing all words at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items() if length >= least)


def without(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def samples(rnd):
    """Words over few letters with nested, neighbouring and long repeats."""
    fibonacci, thue = ["a", "ab"], "a"
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    while len(thue) < 300:
        thue += thue.translate(str.maketrans("ab", "ba"))
    yield from (list(fibonacci[-1]), list(thue))
    for _ in range(60):
        yield [rnd.choice("ab") for _ in range(rnd.randint(0, 200))]
        unit = [rnd.choice("ab") for _ in range(rnd.randint(1, 3))]
        part = (unit * 30)[:rnd.randint(1, 60)]
        yield part * rnd.randint(2, 4) + [rnd.choice("abc")] + part
        yield [w for _ in range(6) for w in [rnd.choice("abc") for _ in range(rnd.randint(1, 30))] * rnd.randint(1, 5)]
        nested = ["a"]
        for _ in range(4):
            nested = nested * rnd.randint(2, 3) + [rnd.choice("ab")]
        yield nested


@pytest.mark.parametrize("least", [2, 12])
def test_equals_direct_comparison(least):
    texts = [*samples(random.Random(least))]
    runs, collapsed = periodic_runs.runs_of_texts([" ".join(t).encode() for t in texts], least)
    for words, found, left in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        want = direct(words, least)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want
        assert left == without(words, want)


def test_table_with_odd_rows(spark):
    long = "same words again " * 40_000
    texts = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "x y z\n" * 4 + "é", long]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(5, texts[5], "mine")]
    found = periodic_runs.add_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string"), "text")
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect())
    a = (5, [(0, 12, 1)], "a")
    assert got == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one"), (4, [], " ".join("a" * 11)), a, a,
        (6, [(0, 12, 3)], "x y z é"), (7, [(0, 120_000, 3)], "same words again"),
    ]
    assert tuple(found.where("doc_id = 6").select(periodic_runs.longest_run()).first()[0]) == (-12, 0, 3)
    assert periodic_runs.add_runs(spark.createDataFrame([], "text string")).collect() == []
