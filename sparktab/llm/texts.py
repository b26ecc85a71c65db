"""Whole texts as Arrow columns: adding derived columns, and cutting texts into words.

Operators that read texts share two things.  ``add_columns`` hands a task's
texts to a function in portions of bounded size and puts the columns that it
returns beside the rows they came from; nothing is shuffled.  ``cut`` finds
the words of a portion with a few passes over its bytes, so that the work per
word stays far below that of a loop in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that a function gets at once; a longer text comes alone.
PORTION = 4 << 20

#: A-Z become a-z, every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, ASCII letters and all other alphabets.
WORD_BYTES = np.array([chr(b).isalnum() and b < 128 or b > 127 for b in range(256)])

#: Bytes of words parted by white space alone.
INK_BYTES = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def position(df: DataFrame, name: str) -> int:
    """Index of a column: the exact name, else the first that differs only in case."""
    if name in df.columns:
        return df.columns.index(name)
    lowered = [c.lower() for c in df.columns]
    if name.lower() not in lowered:
        raise ValueError(f"no column {name} among {df.columns}")
    return lowered.index(name.lower())


def portions(batch: pa.RecordBatch, at: int, most: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts (column ``at``) have at most ``most`` bytes, or one row."""
    sizes = pc.binary_length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, row = np.cumsum(sizes, dtype=np.int64), 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(row, end - row)
        row = end


def add_columns(df: DataFrame, text: str, fields: str,
                start: Callable[[], Callable[[pa.Array], list]],
                keep: list[str] | None = None, portion: int = PORTION) -> DataFrame:
    """Put columns derived from whole texts beside each row.

    ``start`` runs once per task and returns the function from a string array
    to one array per field of ``fields`` (a DDL string).  ``keep`` names the
    columns to return, all by default.  ``portion`` bounds the bytes of text
    that the function gets at once.  An earlier column that has the name of a
    new one, in any case, is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [position(df, c) for c in keep] if keep is not None else list(range(len(df.columns)))
    kept = [i for i in kept if df.columns[i].lower() not in taken]
    source = position(df, text)
    sent = kept if source in kept else [*kept, source]
    at, width = sent.index(source), len(kept)
    names = [f"c{i}" for i in range(len(df.columns))]
    plain = df.toDF(*names).select(*(names[i] for i in sent))
    schema = StructType([plain.schema[i] for i in range(width)] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for part in portions(batch, at, portion):
                yield pa.RecordBatch.from_arrays(part.columns[:width] + make(part.column(at)),
                                                 names=schema.names)
            # Workers outlive their tasks, so they give memory back between batches.
            pa.default_memory_pool().release_unused()

    return plain.mapInArrow(run, schema).toDF(*(df.columns[i] for i in kept), *new.names)


class Words(NamedTuple):
    """The words of several texts.

    ``text`` holds the lower-cased words, each followed by one space; word i
    spans ``starts[i]`` to ``starts[i + 1]``, that space included.  The words
    of row r are ``first[r]`` to ``first[r + 1]``.
    """

    text: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def array(self) -> pa.Array:
        """The words, with the space after each, as strings."""
        return pa.LargeStringArray.from_buffers(
            len(self.starts) - 1, pa.py_buffer(self.starts), pa.py_buffer(self.text))

    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def cut(texts: pa.Array, kept: np.ndarray) -> Words:
    """Lower-case A-Z and cut texts into the longest spans of ``kept`` bytes; NULL has no words."""
    whole = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""),
                                        pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(whole.buffers()[1], np.int64, len(whole) + 1)
    low = LOWER[np.frombuffer(whole.buffers()[2], np.uint8, offsets[-1])]
    inside = kept[low]
    after = np.concatenate(([False], inside[:-1]))
    begins, ends = np.flatnonzero(inside & ~after), np.flatnonzero(after & ~inside)
    low[~inside] = 32
    starts = np.concatenate(([0], np.cumsum(ends - begins + 1)))
    return Words(low[inside | after], starts, np.searchsorted(begins, offsets))
