"""Adding computed columns to a table batch by batch, and the words of a text as bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of a word: digits, lower-case letters and every byte of a non-ASCII
# character. A-Z are lowered, all other bytes separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def lower_words(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text``, in order; none for a null."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def append_columns(
    df: DataFrame,
    ddl: str,
    start: Callable[[], Callable[[pa.RecordBatch], list]],
    drop: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns ``ddl`` that a Python function computes from each Arrow batch.

    ``start`` runs once in each task and returns the function, which gets a batch
    and returns one list per new column. A column that ``df`` already has under a
    new column's name is visible to the function and replaced in the result;
    columns named in ``drop`` are read and not returned. Nothing is shuffled.
    """
    fields = StructType.fromDDL(ddl)
    gone = {n.lower() for n in [*fields.fieldNames(), *(drop or [])]}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in gone]
    schema = StructType([df.schema.fields[i] for i in kept] + fields.fields)
    types = [f.type for f in to_arrow_schema(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if batch.num_rows:
                new = [pa.array(values, type=t) for values, t in zip(compute(batch), types)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new], names=schema.fieldNames())

    return df.mapInArrow(run, schema)
