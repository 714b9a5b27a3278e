"""Personal data in texts: fixed patterns, and looser finds that several weak labelers vote on.

Labelers look at a find's form, at lists of known prefixes and endings, at the words before it and at
its edges. How reliable each one is, is estimated from their votes alone by expectation maximisation,
and a classifier trained on the resulting probabilities decides which of the loose finds are kept.
Votes form a small fixed set of patterns, so only their counts leave the executors.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns
from panelrisk.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms: an address spelt out, four groups of four digits, a number without a country code.
SPELT = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,64}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]{2,24}){1,4}")
GROUPED = re.compile(r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
LOCAL_NUMBER = re.compile(r"(?<![0-9+.])(?:00[1-9][0-9]{0,2}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
#: Words shortly before a find that speak for each kind, and words that speak against all kinds.
CUES = {
    "email": ("mail", "contact", "write", "address", "kontakt", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "login", "client"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "cell", "whatsapp", "telefon", "llama"),
}
COUNTER_CUES = ("version", "isbn", "order", "invoice", "serial", "model", "part", "ticket", "page")
#: Endings of domains, first digits of card numbers, and first parts of addresses that name no host.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "example")
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36")
NO_HOST = ("0", "127", "255")
NO, YES, SILENT = "n", "y", "-"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find, each kind leftmost and without overlaps."""
    found, at, upto = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > upto and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, upto := domain.end(), "email"))
        at = text.find("@", max(at + 1, upto))
    if any(c in text for c in "0123456789"):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p) < 4 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
        found += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_spans(text: str, fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Further finds of looser forms that overlap none of the fixed ones."""
    found = []
    if "at)" in text or "at]" in text or "at )" in text or "at ]" in text:
        found += [(*m.span(), "email") for m in SPELT.finditer(text)]
    if any(c in text for c in "0123456789"):
        found += [(*m.span(), "card") for m in GROUPED.finditer(text)]
        found += [(*m.span(), "phone") for m in LOCAL_NUMBER.finditer(text)]
    taken = np.array([s[:2] for s in fixed]).reshape(-1, 2)
    return [s for s in found if not ((taken[:, 0] < s[1]) & (taken[:, 1] > s[0])).any()]


def votes(text: str, start: int, end: int, kind: str, fixed: bool) -> str:
    """The labelers' votes on one find: form, known parts, words before it, edges."""
    span, digits = text[start:end], digits_of(text[start:end][:64])
    known = {
        "email": lambda: re.split(r"[^a-z]+", span.lower().rstrip(")] "))[-1] in ENDINGS,
        "ip": lambda: span.split(".")[0] not in NO_HOST,
        "card": lambda: digits.startswith(ISSUERS) and luhn(digits),
        "phone": lambda: not re.search(r"(\d)\1{6}", digits) and digits[0] != "0",
    }[kind]()
    before = text[max(0, start - 30):start].lower()
    context = YES if any(c in before for c in CUES[kind]) else NO if any(c in before for c in COUNTER_CUES) else SILENT
    joined = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    return (YES if fixed else SILENT) + (YES if known else NO) + context + (NO if joined else YES)


def estimate(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that finds of each vote pattern are personal data, by expectation maximisation.

    Starts from the share of yes votes; then each labeler's rates of yes votes on real and on other
    finds, and the share of real ones, follow from the probabilities, and these from the rates.
    """
    vote = np.array([[{YES: 1.0, NO: 0.0, SILENT: np.nan}[v] for v in p] for p in patterns])
    cast = ~np.isnan(vote)
    yes = np.where(cast, vote, 0)
    p = np.clip((yes.sum(1) + 0.5) / (cast.sum(1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip((p * counts).sum() / counts.sum(), 0.01, 0.99)
        # two made-up observations for either side keep a labeler better than chance on little data
        rate = lambda w, good: ((w * counts) @ yes + 2 * good) / ((w * counts) @ cast + 2)
        real, other = rate(p, 0.8), rate(1 - p, 0.2)
        odds = np.log(share / (1 - share)) + np.where(cast, np.where(yes > 0, np.log(real / other), np.log((1 - real) / (1 - other))), 0).sum(1)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train(patterns: list[tuple[str, str]], counts: np.ndarray) -> dict[tuple[str, str], float]:
    """The classifier's probability for each kind and vote pattern: logistic regression on the estimates."""
    kinds = np.array([k for k, _ in patterns])
    target = np.zeros(len(patterns))
    for kind in set(kinds):
        own = kinds == kind
        target[own] = estimate([v for k, v in patterns if k == kind], counts[own])
    x = np.array([[1.0, *(k == kind for kind in KINDS), *((v == YES) - (v == NO) for v in p)] for k, p in patterns], dtype=float)
    weight, beta = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (target - p)) - 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return dict(zip(patterns, 1 / (1 + np.exp(-x @ beta))))


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_()), ("votes", pa.string())]))


def add_finds(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `finds`: kind, start, end (code points), whether a fixed pattern made it, and the votes."""

    def make():
        def compute(texts):
            out = []
            for text in (t.decode("utf-8", "replace") for t in texts):
                fixed = fixed_spans(text)
                both = [(s, True) for s in fixed] + [(s, False) for s in loose_spans(text, fixed)]
                out.append([
                    {"kind": k, "start": a, "end": b, "fixed": is_fixed, "votes": votes(text, a, b, k, is_fixed)}
                    for (a, b, k), is_fixed in sorted(both, key=lambda s: (s[0][0], KINDS.index(s[0][2])))
                ])
            return [pa.array(out, SPAN_TYPE)]

        return compute

    return add_text_columns(docs, text_col, "finds array<struct<kind:string,start:int,end:int,fixed:boolean,votes:string>>", make)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Id and `finds` of each document: all fixed finds, and the loose ones rated `least` or more.

    Null and empty texts have no finds; repeated rows each get a row.
    """
    found = stored(add_finds(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text").drop("text"))
    patterns = found.select(F.explode("finds").alias("f")).groupBy("f.kind", "f.votes").count().orderBy("kind", "votes").collect()
    rated = train([(r.kind, r.votes) for r in patterns], np.array([r["count"] for r in patterns], dtype=float)) if patterns else {}
    kept = [k + v for (k, v), p in rated.items() if p >= least]
    return found.withColumn("finds", F.filter("finds", lambda f: f["fixed"] | F.concat(f["kind"], f["votes"]).isin(kept)))
