"""Arrow helpers: compute columns from a text column inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text handled at once in a task, in bytes; a longer text is handled alone.
SLICE_BYTES = 4 << 20


def sliced(batches: Iterator[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that ``column`` holds about ``most`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a column; null becomes the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def with_text_columns(rows: DataFrame, column: str, fields: list[T.StructField],
                      start: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``rows`` with ``fields`` computed from the texts of ``column``.

    ``start`` runs once in each task and returns the function that turns a list
    of texts into one Arrow array per field.  A column of ``rows`` with the name
    of a new field, in any case of letters, is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in rows.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in sliced(batches, column):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *compute(texts_of(batch, column))],
                names=[*names, *(f.name for f in fields)])

    return rows.mapInArrow(run, T.StructType([*kept, *fields]))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices of several runs, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values))


class WordCodes:
    """Code sequences of words, kept so that each distinct word is encoded once.

    ``encode`` takes distinct words and returns their flat codes and how many
    each has.  The store is emptied when it holds over ``most`` words.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 most: int = 400_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {}
        self.codes, self.starts, self.counts = np.empty(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat codes of ``words`` in order, and the number of codes of each word."""
        if len(self.at) > self.most:
            self._clear()
        if missing := list(filterfalse(self.at.__contains__, set(words))):
            codes, counts = self.encode(missing)
            self.at.update(zip(missing, range(len(self.at), len(self.at) + len(missing))))
            self.starts = np.concatenate((self.starts, len(self.codes) + np.cumsum(counts) - counts))
            self.codes, self.counts = np.concatenate((self.codes, codes)), np.concatenate((self.counts, counts))
        at = np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
        return self.codes[ranges(self.starts[at], self.counts[at])], self.counts[at]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder`` (by default the one that the
    environment variable TOKENIZER_DIR names), to be sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
