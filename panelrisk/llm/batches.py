"""Running a text function over Arrow batches of a DataFrame, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

#: Text bytes handled at once inside a task; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def column_name(df: DataFrame, name: str) -> str:
    """The column of `df` called `name`, whatever its case."""
    return next(c for c in df.columns if c.lower() == name.lower())


def map_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """`df.mapInArrow(run, schema)`, with workers that find this package where the calling process has it."""
    root = str(Path(__file__).resolve().parents[2])
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", root)
    return df.mapInArrow(run, schema)


def add_text_columns(
    df: DataFrame,
    text_col: str,
    fields: str,
    make: Callable[[], Callable[[list[bytes]], list]],
    keep_text: bool = True,
) -> DataFrame:
    """`df` with the columns `fields` (DDL) computed from whole texts, and without the text if it isn't kept.

    `make` runs once per task and returns the function that maps a list of
    UTF-8 texts to one list or array per new column. A null text counts as
    empty. Input columns named like a new column are replaced, except the text.
    """
    added: StructType = _parse_datatype_string(fields)
    names = {f.name.lower() for f in added.fields}
    text = column_name(df, text_col)
    if text.lower() in names:
        raise ValueError(f"a new column can't replace the text column {text}")
    base = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    at = base.columns.index(text)
    kept = [i for i in range(len(base.columns)) if keep_text or i != at]
    schema = StructType([base.schema.fields[i] for i in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in bounded(batch, at):
                texts = part.column(at).cast(pa.binary()).fill_null(b"").to_pylist()
                new = [v if isinstance(v, pa.Array) else pa.array(v) for v in compute(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in kept], *new], names=[f.name for f in schema.fields]
                )

    return map_batches(base, run, schema)


def bounded(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """`batch` in slices of about `SLICE_BYTES` of text in column `at`."""
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
