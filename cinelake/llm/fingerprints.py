"""Compact document fingerprints by one-permutation MinHash.

Every shingle is hashed once.  The hash picks a bin and competes for that bin's
minimum.  Bins that stay empty borrow the minimum of the first full bin in an order
fixed for each bin, so two texts with the same shingles borrow alike.  Only the low
bits of each minimum are stored; the estimated likeness corrects for the bins whose
low bits agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import sliced, texts_of

SHINGLE_WORDS = 5
BINS = 256
#: Bits stored for each bin.
BITS = 4
NONE = np.iinfo(np.uint64).max


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: For each bin, all bins in the order in which it borrows.
BORROW = np.argsort(_mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
SALTS = _mix(np.arange(1, BINS + 1, dtype=np.uint64) << np.uint64(32))


class _WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _shingles(texts: list[str], hashes: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts, and the text of each."""
    words = [t.split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    word = np.fromiter((hashes[w] for ws in words for w in ws), np.uint64, int(counts.sum()))
    owner, ends = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts)
    shingle = np.zeros(len(word), np.uint64)
    at = np.arange(len(word))
    for k in range(SHINGLE_WORDS):
        # A text shorter than a shingle has one shingle of all its words.
        follows = at + k < ends[owner]
        shingle[follows] = shingle[follows] * np.uint64(0x9E3779B97F4A7C15) + word[at[follows] + k]
    starts = at - (ends - counts)[owner]
    whole = starts <= np.maximum(counts - SHINGLE_WORDS, 0)[owner]
    return _mix(shingle[whole]), owner[whole]


def minhash_codes(texts: list[str], hashes: _WordHashes | None = None) -> list[bytes]:
    """The packed fingerprint of each text; no bytes for a text without words."""
    shingle, owner = _shingles(texts, _WordHashes() if hashes is None else hashes)
    least = np.full((len(texts), BINS), NONE, np.uint64)
    bins = (shingle >> np.uint64(56)).astype(np.int64)
    np.minimum.at(least.reshape(-1), owner * BINS + bins, shingle & np.uint64((1 << 56) - 1))
    full = least != NONE
    text, empty = np.nonzero(~full & full.any(axis=1)[:, None])
    for part in range(0, len(text), 1 << 15):
        rows, slots = text[part:part + (1 << 15)], empty[part:part + (1 << 15)]
        order = BORROW[slots]
        source = order[np.arange(len(rows)), full[rows[:, None], order].argmax(axis=1)]
        least[rows, slots] = least[rows, source]
    # Mixed with the bin's number, one borrowed minimum gives each bin other low bits.
    low = (_mix(least ^ SALTS) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    packed = low[:, 0::2] << 4 | low[:, 1::2]
    return [row.tobytes() if any_ else b"" for row, any_ in zip(packed, full.any(axis=1))]


def with_fingerprints(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """``docs`` with binary fingerprints; ``names`` maps each text column to its new column.

    Whole texts are hashed, in shingles of five words split at white space.  Null texts
    and texts without words have an empty fingerprint.  Equal texts have equal
    fingerprints.  Columns that already have a new name are replaced.
    """
    new = {n.lower() for n in names.values()}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in sliced(batches, next(iter(names)), 1 << 20):
            if len(hashes) > 200_000:
                hashes.clear()
            codes = [pa.array(minhash_codes(texts_of(batch, c), hashes), pa.binary()) for c in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *codes],
                                             names=[*(f.name for f in kept), *names.values()])

    return docs.mapInArrow(run, T.StructType(
        [*kept, *(T.StructField(n, T.BinaryType()) for n in names.values())]))


def likenesses(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind pairs of fingerprints.

    Two empty fingerprints are alike (1); an empty or missing and a full one are not (0).
    """
    result = np.array([float((x or b"") == (y or b"")) for x, y in zip(a, b)])
    if not (both := [i for i, (x, y) in enumerate(zip(a, b)) if x and y]):
        return result
    first, second = (np.frombuffer(b"".join(c[i] for i in both), np.uint8).reshape(len(both), -1)
                     for c in (a, b))
    differ = first ^ second
    same = ((differ & 15 == 0).sum(axis=1) + (differ >> 4 == 0).sum(axis=1)) / BINS
    chance = 2.0 ** -BITS
    result[both] = np.clip((same - chance) / (1 - chance), 0, 1)
    return result


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likenesses` of two fingerprint columns."""
    return pd.Series(likenesses(a.tolist(), b.tolist()))
