"""Line de-duplication by aligning overlapping documents.

Documents overlap if both hold the same run of lines with enough words.  Every such run
leads to the first document that holds it, so a run shared by a third of all documents
still makes one pair for each holder, not one for each two of them.  The full line lists of
both are then aligned by patience diff: lines that occur once on both sides are the
anchors, the longest series of anchors in the same order holds, and the gaps between anchors
are aligned the same way.  Blocks of aligned lines are deleted from the later document, and
so are blocks that were moved or repeated.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import sliced, texts_of
from cinelake.session import ensure_checkpointing
from cinelake.sources.tables import read_table

#: A run of lines with fewer words is too slight to be a copy and stays.
MIN_WORDS = 5
#: Bits that the alignment of a gap may keep; a larger gap is halved first.
GAP_BITS = 1 << 28


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each document: the hashes of its lines with text, and their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                split = [words for line in text.split("\n") if (words := line.split())]
                rows.append((doc_id, xxhash.xxh64_intdigest(text) >> 1,
                             [xxhash.xxh3_64_intdigest(" ".join(words)) >> 1 for words in split],
                             [len(words) for words in split]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "version", "lines", "words"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return (docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, version long, lines array<long>, words array<long>")
            .filter(F.size("lines") > 0).dropDuplicates(["doc_id", "version"]))


def shortest_runs(lines: list[int], words: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """First line, end and hash of the shortest runs with ``min_words`` words, from each line
    on and up to each line.

    Together they cover every line of any longer run.
    """
    total = np.cumsum([0, *words])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    runs = {(i, j) for i, j in enumerate(ends.tolist()) if j <= len(lines)}
    runs |= {(i, j) for j, i in enumerate(starts.tolist(), 1) if i >= 0}
    joined = np.array(lines, np.int64).tobytes()
    return [(i, j, lines[i] if j == i + 1 else xxhash.xxh3_64_intdigest(joined[8 * i:8 * j]) >> 1)
            for i, j in sorted(runs)]


def rising_pairs(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that rises on both sides; ``pairs`` are sorted by the first."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        tops[k:k + 1], ends[k:k + 1] = [b], [i]
        before.append(ends[k - 1] if k else -1)
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """After each line of ``a``, the places of ``b`` where the longest common series grows, as 0 bits."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for line in a:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & full
        yield row


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """The length of the longest common series of ``a`` and each start of ``b``."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8),
                         count=len(b), bitorder="little")
    return np.concatenate(([0], np.cumsum(1 - bits.astype(np.int64))))


def common_series(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest series of lines that ``b`` holds in the same order."""
    found, parts = [], [(0, a, b)]
    while parts:
        start, a, b = parts.pop()
        if len(a) > 1 and len(a) * len(b) > GAP_BITS:
            half = len(a) // 2
            cut = int((_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
            parts += [(start, a[:half], b[:cut]), (start + half, a[half:], b[cut:])]
            continue
        rows = list(_rows(a, b))
        i, j = len(a), len(b)
        while i and j:
            if rows[i - 1] >> j - 1 & 1:
                j -= 1
                continue
            i -= 1
            if not i or rows[i - 1] >> j - 1 & 1:
                found.append(start + i)
                j -= 1
    return sorted(found)


def patience(a: list[int], b: list[int]) -> list[int]:
    """Places of the lines of ``a`` that align with lines of ``b``."""
    aligned, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        lo, hi, blo, bhi = gaps.pop()
        while lo < hi and blo < bhi and a[lo] == b[blo]:
            aligned.append(lo)
            lo, blo = lo + 1, blo + 1
        while lo < hi and blo < bhi and a[hi - 1] == b[bhi - 1]:
            hi, bhi = hi - 1, bhi - 1
            aligned.append(hi)
        here, there = Counter(a[lo:hi]), Counter(b[blo:bhi])
        once = {b[j]: j for j in range(blo, bhi) if there[b[j]] == here[b[j]] == 1}
        anchors = rising_pairs([(i, once[a[i]]) for i in range(lo, hi) if a[i] in once])
        if anchors:
            aligned += [i for i, _ in anchors]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m)
                     in zip([(lo - 1, blo - 1), *anchors], [*anchors, (hi, bhi)])]
        elif shared := [i for i in range(lo, hi) if a[i] in there]:
            series = common_series([a[i] for i in shared], [x for x in b[blo:bhi] if x in here])
            aligned += [shared[i] for i in series]
    return sorted(aligned)


def copied_lines(lines: list[int], runs: list[tuple[int, int, int]], earlier: list[int],
                 earlier_runs: set[int]) -> set[int]:
    """Places of the lines that one document shares in blocks with an earlier one.

    ``runs`` are the document's :func:`shortest_runs`, ``earlier_runs`` the hashes of the other's.
    A block holds such a run of both; aligned lines next to it belong to it.
    """
    held = {at for i, j, run in runs if run in earlier_runs for at in range(i, j)}
    if len(held) == len(lines):
        return held
    cut, block = set(held), []
    for at in [*patience(lines, earlier), None]:
        if block and at != block[-1] + 1:
            if not held.isdisjoint(block):
                cut.update(block)
            block = []
        block.append(at)
    return cut


def _without(text: str, cut: set[int]) -> str:
    kept, at = [], -1
    for line in text.split("\n"):
        has_text = bool(line.split())
        at += has_text
        if not (has_text and at in cut):
            kept.append(line)
    return "\n".join(kept)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, version, cut``: the lines that each document shares in aligned blocks
    with documents of smaller ``doc_id``, as numbers from 0 among its lines with text.

    Lines are equal if their words are.  At least ``min_words`` words of a block follow one
    another in one earlier document, too.  ``version`` is a hash of the text: rows that
    repeat a ``doc_id`` with other texts are told apart by it, and not compared with one
    another.  Documents without such a block have no row.
    """
    ensure_checkpointing(docs.sparkSession)
    lines = _lines(docs).checkpoint()

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [{run for _, _, run in shortest_runs(*row, min_words)} for row in
                    zip(batch.column("lines").to_pylist(), batch.column("words").to_pylist())]
            owner = pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), batch.column("version").take(owner),
                 pa.array([run for found in runs for run in found], pa.int64())],
                names=["doc_id", "version", "run"])

    runs = lines.mapInArrow(runs_of, "doc_id long, version long, run long")
    # Stored, so that the join below is free to split a run that very many documents hold.
    first = (runs.groupBy("run").agg(
        F.min(F.struct("doc_id", "version")).alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("last") > F.col("first.doc_id"))
        .select("run", F.col("first.doc_id").alias("first_id"),
                F.col("first.version").alias("first_version")).checkpoint())
    pairs = (runs.join(first, "run").filter(F.col("doc_id") > F.col("first_id"))
             .select("doc_id", "version", "first_id", "first_version").distinct())
    earlier = lines.select(F.col("doc_id").alias("first_id"), F.col("version").alias("first_version"),
                           "lines", "words")
    # Each document's own lines, then those of one earlier document after the other.
    sides = (lines.withColumn("first_id", F.lit(None).cast("long")).unionByName(
        pairs.join(earlier, ["first_id", "first_version"]).drop("first_version"))
        .repartition("doc_id", "version").sortWithinPartitions("doc_id", "version", "first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cuts() -> Iterator[tuple[int, int, list[int]]]:
            key, own, own_words, own_runs, cut = (None, None), [], [], None, set()
            for batch in batches:
                for doc_id, version, found, words, first_id in zip(*(batch.column(n).to_pylist() for n in (
                        "doc_id", "version", "lines", "words", "first_id"))):
                    if first_id is None:
                        if cut:
                            yield *key, sorted(cut)
                        key, own, own_words, own_runs, cut = (doc_id, version), found, words, None, set()
                    elif len(cut) < len(own):
                        own_runs = own_runs or shortest_runs(own, own_words, min_words)
                        cut |= copied_lines(own, own_runs, found,
                                            {r for _, _, r in shortest_runs(found, words, min_words)})
            if cut:
                yield *key, sorted(cut)

        for rows in batched(cuts(), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                names=["doc_id", "version", "cut"])

    return sides.mapInArrow(run, "doc_id long, version long, cut array<long>")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines found by :func:`repeated_lines`, with ``lines_cut``.

    The other lines stay as they are, in order.  Null texts and rows without ``doc_id`` are
    unchanged.  All columns stay; one named ``lines_cut`` is replaced.
    """
    docs = docs.drop("lines_cut")
    cuts = repeated_lines(docs, min_words).select(
        F.col("doc_id").alias("_cut_id"), F.col("version").alias("_cut_version"),
        F.col("cut").alias("_cut"))
    schema = T.StructType([*docs.schema.fields, T.StructField("lines_cut", T.LongType())])
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts, counts = batch.column("text").to_pylist(), [0] * batch.num_rows
            for i, found in enumerate(batch.column("_cuts").to_pylist()):
                version = xxhash.xxh64_intdigest(texts[i]) >> 1 if found else None
                for cut in (set(f["_cut"]) for f in found or () if f["_cut_version"] == version):
                    counts[i] = len(cut)
                    texts[i] = _without(texts[i], cut)
            new = {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(
                [*(new.get(n, batch.column(n)) for n in names), pa.array(counts, pa.int64())],
                names=[*names, "lines_cut"])

    by_doc = cuts.groupBy("_cut_id").agg(F.collect_list(F.struct("_cut_version", "_cut")).alias("_cuts"))
    return (docs.join(by_doc, F.col("doc_id") == F.col("_cut_id"), "left").drop("_cut_id")
            .mapInArrow(run, schema))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines it shares with earlier documents."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
