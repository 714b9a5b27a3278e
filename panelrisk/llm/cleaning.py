"""Edits that clean one text: masked personal data and lines that repeat an earlier one."""

from __future__ import annotations

from panelrisk.llm.personal_data import fixed_spans


def cleaning_edits(text: str) -> list[tuple[int, int, str]]:
    """Start, end and new text of each edit, in order and without overlaps.

    A line equal to an earlier one goes with its line break; other personal data becomes `<kind>`.
    """
    edits, seen, at = [], set(), 0
    for line in text.split("\n") if "\n" in text else ():
        if line in seen:
            edits.append((at - 1, at + len(line), ""))
        elif line.strip():
            seen.add(line)
        at += len(line) + 1
    edits += [(start, end, f"<{kind}>") for start, end, kind in fixed_spans(text)]
    out, upto = [], 0
    for edit in sorted(edits):
        if edit[0] >= upto:
            out.append(edit)
            upto = edit[1]
    return out
