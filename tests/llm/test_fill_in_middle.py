"""Rearranged texts against a plain version over Python strings, and exact round trips. All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from panelrisk.llm import fill_in_middle
from panelrisk.llm.fill_in_middle import MiddleRules

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "a\nb\nc\n", "é\n漢字\n\U0001f600 x\nlast", "has <P> mark\nb", "<M>", "<P\n><S\n>M>\n<", "x\r\ny\n",
    "line of text\n" * 3000, "\U0001f600é漢" * 9000, *[f"ä{i}\n" * (i % 9) + "\U0001f600" * (i % 4) for i in range(120)],
]


def plain(key, text, rules):
    """form, units, prefix and middle length, and new text of one document."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if rules.lines else list(text)
    digest = hashlib.sha256(f"{rules.seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rules.rate:
        return "plain", len(units), None, None, text
    a, b = sorted(h[i] % (len(units) + 1) for i in range(2))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < rules.suffix_first
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return "spm" if spm else "psm", len(units), len(prefix), len(middle), new


@pytest.mark.parametrize("rules", [MiddleRules(), MiddleRules(lines=False, rate=70, suffix_first=20, seed=3)])
def test_equals_plain_version_and_restores(spark, rules):
    rows = [(i if i % 13 else None, t, "mine", "mine") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, form string, units string")
    made = fill_in_middle.move_middle(docs, rules=rules)
    assert made.columns == ["doc_id", "fim_text", "form", "units", "prefix_chars", "middle_chars"]
    back = fill_in_middle.restored(F.col("fim_text"), F.col("form"), rules)
    got = [tuple(r) for r in made.select("doc_id", "form", "units", "prefix_chars", "middle_chars", "fim_text", back).collect()]
    want = [(key, *plain(key, text, rules), text or "") for key, text, *_ in [*rows, rows[5]]]
    order = lambda rows: sorted(rows, key=repr)
    assert order(got) == order(want)
    assert {r[1] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle.move_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
