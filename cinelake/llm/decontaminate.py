"""Benchmark decontamination by q-gram filtering and banded alignment.

Two texts that align with few edits share many q-grams, all near one diagonal: a region
of n characters with k edits keeps at least ``n + 1 - q * (k + 1)`` of its q-grams, and q is
chosen so that this is never below one.  So shared q-grams are counted in overlapping bands
of diagonals, and where that many lie close together, an alignment to both sides decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import ranges, sliced, texts_of
from cinelake.sources.tables import read_table

#: Benchmark texts with fewer letters cannot be told from chance.
MIN_LETTERS = 12
#: Characters a region needs, and edits allowed for each character of it.
MIN_CHARS = 60
EDIT_RATE = 0.1
#: Cells of one alignment; a longer passage with very many edits is found in several regions.
MOST_CELLS = 1 << 24
#: Pairs of equal q-grams that a task looks at together, and seeds of a pair of texts that are
#: aligned together: texts that repeat themselves have very many, most of them in one region.
MOST_HITS = 1 << 20
SEEDS = 64
#: Benchmark text that a task holds at once; a larger benchmark is matched in several passes.
BLOCK_CHARS = 4_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Maps a code point to its lower-case letter or digit, and others to 0."""
    def fold(c: str) -> int:
        low = c.lower()
        return ord(low) if c.isalnum() and len(low) == 1 else ord(c) * c.isalnum()

    return np.fromiter((fold(chr(c)) for c in range(0x110000)), np.uint32, 0x110000)


def _plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of all texts, with 0 between words: the characters, the text of
    each, and its place in the joined texts."""
    chars = _folding()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32),
                      np.fromiter(map(len, texts), np.int64, len(texts)))
    kept = chars > 0
    kept[1:] |= (chars[:-1] > 0) & (owner[1:] == owner[:-1])
    place = np.flatnonzero(kept)
    return chars[place], owner[place], place


def _qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each place on."""
    size = len(chars) - q + 1
    grams = chars[:size].astype(np.uint64)
    for k in range(1, q):
        grams *= BASE
        grams += chars[k:k + size]
    return grams * BASE


def _short_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    return (_qgrams(chars, q) >> np.uint64(32)).astype(np.uint32)


def shared_qgrams(needed: int, edit_rate: float, q: int) -> int:
    """The fewest q-grams that a region keeps.

    A region of twice ``needed`` characters or more holds a shorter one within the same rate.
    """
    return min(n + 1 - q * (int(edit_rate * n) + 1) for n in range(needed, 2 * needed))


def gram_size(needed: int, edit_rate: float) -> int:
    """The largest q, up to 12, of which every region within the edit budget keeps a q-gram."""
    return next((q for q in range(12, 1, -1) if shared_qgrams(needed, edit_rate, q) > 0), 1)


def reach(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many first characters of each row of ``a`` align with a start of the same row of
    ``b``, with 0 to ``most`` edits.

    ``b`` is wider by ``most``; rows that end early are filled up with -1 and -2.
    """
    (rows, n), width = a.shape, 2 * most + 1
    padded = np.full((rows, n + 2 * most), -2, a.dtype)
    padded[:, most:] = b
    # Diagonal d compares each character of a with the one of b that lies d - most places further.
    stop = np.full((rows, width, n + 1), n, np.int16 if n < 1 << 15 else np.int32)
    step = np.arange(n, dtype=stop.dtype)
    for d in range(width):
        stop[:, d, :n] = np.where(padded[:, d:d + n] == a, stop.dtype.type(n), step)
    stop = np.minimum.accumulate(stop[:, :, ::-1], axis=2)[:, :, ::-1]
    last = np.minimum((a >= 0).sum(axis=1)[:, None],
                      (b >= 0).sum(axis=1)[:, None] + most - np.arange(width))
    at = np.full((rows, width + 2), -2 * width - 2)
    at[:, most + 1] = stop[:, most, 0]
    found = [at[:, most + 1].copy()]
    for _ in range(most):
        new = np.minimum(np.maximum(np.maximum(at[:, 1:-1], at[:, 2:]) + 1, at[:, :-2]), last)
        slid = np.take_along_axis(stop, np.maximum(new, 0)[:, :, None], axis=2)[:, :, 0]
        at[:, 1:-1] = np.where(new >= 0, slid, new)
        found.append(at.max(axis=1))
    return np.maximum.accumulate(np.stack(found, axis=1), axis=1)


def _windows(chars: np.ndarray, start: np.ndarray, step: int, size: int, low: np.ndarray,
             high: np.ndarray, fill: int) -> np.ndarray:
    """``size`` characters from each start on, forwards or backwards, within its text."""
    at = start[:, None] + step * np.arange(size)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, chars[np.clip(at, 0, len(chars) - 1)].astype(np.int32), np.int32(fill))


class PassageIndex:
    """The q-grams of some benchmark texts, and the search for regions close to them."""

    def __init__(self, texts: list[str], min_chars: int, edit_rate: float):
        self.chars, self.owner, _ = _plain(texts)
        self.edit_rate = edit_rate
        sizes = np.bincount(self.owner, minlength=len(texts)) if len(texts) else np.zeros(0, int)
        # A whole short text may have lost letters.
        whole = np.floor((1 - edit_rate) * sizes).astype(np.int64)
        self.needed = np.minimum(min_chars, np.maximum(whole, MIN_LETTERS))
        self.edits = np.floor(edit_rate * (2 * self.needed - 1)).astype(np.int64)
        size_of = {n: gram_size(n, edit_rate) for n in set(self.needed.tolist())}
        self.shared = np.array([shared_qgrams(n, edit_rate, size_of[n]) for n in self.needed.tolist()], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.ends = self.starts + sizes
        # Short texts need shorter q-grams.
        q_of = np.array([size_of[n] for n in self.needed.tolist()], np.int64)
        self.tables, self.short = [], {}
        for q in sorted(set(q_of[sizes >= MIN_LETTERS].tolist())):
            grams = _qgrams(self.chars, q)
            owner = self.owner[:len(grams)]
            inside = np.flatnonzero((owner == self.owner[q - 1:]) & (q_of[owner] == q)
                                    & (sizes[owner] >= MIN_LETTERS))
            order = np.argsort(grams[inside], kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[grams[inside] >> np.uint64(42)] = True
            self.tables.append((q, grams[inside][order], inside[order], seen))

    def _hits(self, chars: np.ndarray, owner: np.ndarray, q: int, known: np.ndarray, at: np.ndarray,
              seen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Places in the documents and in the benchmark that share a q-gram, some at a time.

        Each part goes on for as far as a region that starts in it can need; the last value is
        where the next part starts.
        """
        if len(chars) < q:
            return
        grams = _qgrams(chars, q)
        near = np.flatnonzero(seen[grams >> np.uint64(42)])
        near = near[owner[near] == owner[near + q - 1]]
        first = np.searchsorted(known, grams[near], side="left")
        count = np.searchsorted(known, grams[near], side="right") - first
        near, first, count = (x[count > 0] for x in (near, first, count))
        total, start = np.cumsum(count), 0
        while start < len(near):
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + MOST_HITS, side="right")))
            border = int(near[stop]) if stop < len(near) else len(chars)
            part = slice(start, int(np.searchsorted(near, border + 2 * self.needed.max())))
            yield np.repeat(near[part], count[part]), at[ranges(first[part], count[part])], border
            start = stop

    def _seeds(self, owner: np.ndarray, here: np.ndarray, there: np.ndarray, q: int) -> np.ndarray:
        """Shared q-grams that start a stretch with as many of them as a region keeps."""
        item = self.owner[there]
        width = 2 * (int(self.edits[item].max()) + 1)
        seeds = np.zeros(len(here), bool)
        for shift in (0, width // 2):
            band = (here - there + len(self.chars) + shift) // width
            # Hits come in order of their place, which a stable sort keeps.
            key = (owner[here].astype(np.int64) * len(self.needed) + item) * (int(band.max()) + 1) + band
            order = np.argsort(key, kind="stable")
            key, place = key[order], here[order]
            more = self.shared[item[order]] - 1
            last = np.minimum(np.arange(len(key)) + more, len(key) - 1)
            seeds[order] |= ((key[last] == key) & (last - np.arange(len(key)) == more)
                             & (place[last] - place < 2 * self.needed[item[order]] - q))
        return np.flatnonzero(seeds)

    def _likely(self, ours: np.ndarray, theirs: np.ndarray, here: np.ndarray, there: np.ndarray, q: int,
                short: int) -> np.ndarray:
        """Whether the surroundings of each seed share as many shorter q-grams as a region
        keeps, on the diagonals that its edits can reach.

        ``ours`` and ``theirs`` are the q-grams of length ``short`` of both sides.
        """
        likely = np.zeros(len(here), bool)
        sizes = self.needed[self.owner[there]]
        for needed in set(sizes.tolist()):
            # Regions by their edits: the shortest and the longest with so many.
            levels: dict[int, list[int]] = {}
            for n in range(needed, 2 * needed):
                levels.setdefault(int(self.edit_rate * n), []).append(n)
            most, far = max(levels), 2 * needed
            near, wide = np.arange(-far, far), np.arange(-far - most, far + most)
            members = np.flatnonzero(sizes == needed)
            for part in np.split(members, range(1024, len(members), 1024)):
                a = ours[np.clip(here[part, None] + near, 0, len(ours) - 1)]
                b = theirs[np.clip(there[part, None] + wide, 0, len(theirs) - 1)]
                met, done = a == b[:, most:most + 2 * far], 0
                for edits, lengths in levels.items():
                    for k in range(done + 1, edits + 1):
                        met |= a == b[:, most - k:most - k + 2 * far]
                        met |= a == b[:, most + k:most + k + 2 * far]
                    done = edits
                    total = np.cumsum(met, axis=1, dtype=np.int16 if far < 8000 else np.int32)
                    first, span = far - lengths[-1] + q, lengths[-1] - short + 1
                    shared = total[:, first + span - 1:far + span] - total[:, first - 1:far]
                    likely[part] |= shared.max(axis=1) >= lengths[0] + 1 - short * (edits + 1)
        return likely

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Regions as text, benchmark text, first and last character, and edits."""
        chars, owner, place = _plain(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        ends = np.cumsum(sizes)
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        grams: dict[int, np.ndarray] = {}
        for q, *table in self.tables:
            for here, there, border in self._hits(chars, owner, q, *table):
                seeds = self._seeds(owner, here, there, q)
                here, there = here[seeds], there[seeds]
                # Seeds that follow one another on a diagonal lie in one equal stretch: one will do.
                order = np.lexsort((here, here - there))
                here, there = here[order], there[order]
                new = here < border
                new[1:] &= (np.diff(here) != 1) | (np.diff(there) != 1)
                self._add_regions(found, chars, grams, owner, ends - sizes, ends, here[new], there[new], q)
        offsets = np.cumsum([0, *map(len, texts)])
        rows = []
        for (i, j), regions in sorted(found.items()):
            end = -1
            for lo, hi, edits in sorted(regions, key=lambda r: (r[0], -r[1])):
                if hi > end:
                    rows.append((i, j, int(place[lo] - offsets[i]), int(place[hi - 1] - offsets[i]), edits))
                    end = hi
        return rows

    def _add_regions(self, found: dict[tuple[int, int], list[tuple[int, int, int]]], chars: np.ndarray,
                     grams: dict[int, np.ndarray], owner: np.ndarray, starts: np.ndarray, ends: np.ndarray, here: np.ndarray,
                     there: np.ndarray, q: int) -> None:
        """Add the regions around the seeds to ``found``, by text and benchmark text.

        The first seeds of each pair of texts are aligned, and all seeds inside the regions
        found are done with.  ``grams`` keeps the shorter q-grams of the texts by length.
        """
        pair = owner[here].astype(np.int64) * len(self.needed) + self.owner[there]
        order = np.lexsort((here, pair))
        here, there, pair = here[order], there[order], pair[order]

        def drop_covered(here: np.ndarray, there: np.ndarray, pair: np.ndarray):
            known = np.unique(pair)
            last = np.array([reached.get(k, 0) for k in known.tolist()], np.int64)
            left = here >= last[np.searchsorted(known, pair)]
            return here[left], there[left], pair[left]

        reached = {i * len(self.needed) + j: max(end for _, end, _ in regions[-SEEDS:])
                   for (i, j), regions in found.items()}
        here, there, pair = drop_covered(here, there, pair)
        while len(here):
            turn = np.arange(len(here)) - np.searchsorted(pair, pair) < SEEDS
            h, t = here[turn], there[turn]
            for short in (max(1, q - 2), max(1, q - 4)):
                if not len(h):
                    break
                if short not in grams:
                    grams[short] = _short_qgrams(chars, short)
                if short not in self.short:
                    self.short[short] = _short_qgrams(self.chars, short)
                likely = self._likely(grams[short], self.short[short], h, t, q, short)
                h, t = h[likely], t[likely]
            low, high = starts[owner[h]], ends[owner[h]]
            good = self._confirmed(chars, h, t, low, high, q)
            for a, b, lo, hi in zip(*(x[good].tolist() for x in (h, t, low, high))):
                i, j = int(owner[a]), int(self.owner[b])
                regions = found.setdefault((i, j), [])
                if not any(start <= a < end for start, end, _ in regions[-SEEDS:]):
                    regions.append(self._region(chars, a, b, lo, hi, q))
                    key = i * len(self.needed) + j
                    reached[key] = max(reached.get(key, 0), regions[-1][1])
            here, there, pair = drop_covered(here[~turn], there[~turn], pair[~turn])

    def _gains(self, chars: np.ndarray, here: np.ndarray, there: np.ndarray, low: np.ndarray,
               high: np.ndarray, q: int, length: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each seed reaches to both sides, and how far below the edit budget every
        pair of edits before and after it stays; negative where no region results."""
        item = self.owner[there]
        first, end = self.starts[item], self.ends[item]
        before = reach(_windows(chars, here - 1, -1, length, low, high, -1),
                       _windows(self.chars, there - 1, -1, length + most, first, end, -2), most)
        after = reach(_windows(chars, here + q, 1, length, low, high, -1),
                      _windows(self.chars, there + q, 1, length + most, first, end, -2), most)
        size = before[:, :, None] + after[:, None, :] + q
        budget = self.edit_rate * size - np.add.outer(np.arange(most + 1), np.arange(most + 1))
        return before, after, np.where((size >= self.needed[item][:, None, None]) & (budget > -1e-9),
                                       np.maximum(budget, 0), -1.0)

    def _confirmed(self, chars: np.ndarray, here: np.ndarray, there: np.ndarray, low: np.ndarray,
                   high: np.ndarray, q: int) -> np.ndarray:
        """Whether a region within the edit budget lies around each seed."""
        good, sizes = np.zeros(len(here), bool), self.needed[self.owner[there]]
        for needed in set(sizes.tolist()):
            members, most = np.flatnonzero(sizes == needed), int(self.edit_rate * (2 * needed - 1))
            for part in np.split(members, range(256, len(members), 256)):
                _, _, gain = self._gains(chars, here[part], there[part], low[part], high[part], q,
                                         2 * needed, most)
                good[part] = gain.max(axis=(1, 2)) >= 0
        return good

    def _region(self, chars: np.ndarray, here: int, there: int, low: int, high: int,
                q: int) -> tuple[int, int, int]:
        """The best region around a confirmed seed: first character, end and edits."""
        item, best = self.owner[there], None
        length, most = 2 * int(self.needed[item]), int(self.edits[item])
        while True:
            before, after, gain = self._gains(chars, *(np.array([x]) for x in (here, there, low, high)),
                                              q, length, most)
            i, j = np.unravel_index(gain[0].argmax(), gain[0].shape)
            region = here - int(before[0, i]), here + q + int(after[0, j]), int(i + j)
            # A region that grew may go on: look further, with more edits.
            if region == best or 4 * length * (4 * most + 1) > MOST_CELLS:
                return region
            best, length, most = region, 2 * length, 2 * most


@lru_cache(maxsize=1)
def _index(texts: tuple[str, ...], min_chars: int, edit_rate: float) -> PassageIndex:
    return PassageIndex(list(texts), min_chars, edit_rate)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if row.text:
            block.append((row.item_id, row.text))
            held += len(row.text)
            if held >= BLOCK_CHARS:
                yield block
                block, held = [], 0
    if block:
        yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_chars: int = MIN_CHARS,
                       edit_rate: float = EDIT_RATE) -> DataFrame:
    """Regions of documents that repeat a benchmark text, exactly or with few edits.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  Only letters and
    digits count, in any case, with one space between words.  A region has at least
    ``min_chars`` of them, or nearly the whole benchmark text if that is shorter, and at
    most ``edit_rate`` edits for each.  Returns ``doc_id, item_id``, the region's first and
    last character in the text (``first_char, last_char``, from 0) and its ``edits``.

    Clean documents and null texts have no row; rows that repeat a ``doc_id`` are
    searched one by one.  Benchmark texts of fewer than 12 letters cannot be told from
    chance and match nothing.
    """
    schema = "doc_id long, item_id long, first_char long, last_char long, edits long"

    def passages(block: list[tuple[int, str]]) -> DataFrame:
        items, known = [i for i, _ in block], tuple(t for _, t in block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _index(known, min_chars, edit_rate)
            for batch in sliced(batches, "text", 1 << 20):
                if rows := index.find(texts_of(batch)):
                    text, item, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)),
                         pa.array([items[i] for i in item], pa.int64()),
                         *(pa.array(c, pa.int64()) for c in rest)],
                        names=["doc_id", "item_id", "first_char", "last_char", "edits"])

        return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(run, schema))

    found = docs.sparkSession.createDataFrame([], schema)
    for n, block in enumerate(_blocks(benchmark)):
        found = found.unionByName(passages(block)) if n else passages(block)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark text, all columns kept.

    Texts decide, not ids: a leaking row without ``doc_id`` goes, and a clean one stays though
    it shares its id with a leaking one.
    """
    text = F.xxhash64("text", F.lit(1)).alias("_leak")
    leaks = benchmark_passages(docs.select(text.alias("doc_id"), "text"), benchmark).select(
        F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"], F.lit(1)) == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of the benchmark in the documents."""
    return benchmark_passages(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "benchmark"))
