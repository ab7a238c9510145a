"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton holds all substrings of a sample of labelled
text.  A text is cut greedily into the longest phrases that occur in that sample.
The fewer phrases a text needs, counted in bits by the sample's length, the closer
it is to the language; the language with the fewest bits wins.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cinelake.llm.batches import with_text_columns
from cinelake.sources.tables import read_table

UNKNOWN = "und"
#: Bounds of the labelled sample: texts for each language, characters of each text.
SAMPLE_TEXTS = 80
SAMPLE_CHARS = 500
#: Width of the automata's tables: 0 for any run of other characters, a language's commonest
#: letters, and the last for letters that its sample lacks.  Its other letters, as scripts with
#: thousands of them have, are numbered from here on and looked up in a sorted list.
SYMBOLS = 64
OTHER = SYMBOLS - 1
#: Parsing starts anew after so many symbols, so that long texts are parsed in parallel.
WINDOW = 512


def language_samples(labelled: DataFrame, texts: int = SAMPLE_TEXTS,
                     chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A sample of the text of each language of ``labelled`` (columns ``text, lang``).

    At most ``texts`` texts of a language are taken, by the hash of their start, with
    at most ``chars`` characters of each.  Null texts and languages are passed over.
    """
    start = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", F.substring("text", 1, chars).alias("start"))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("start"), "start")
    rows = (start.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= texts)
            .orderBy("lang", "n").collect())
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row.lang, []).append(row.start)
    return {lang: "\n".join(parts) for lang, parts in found.items()}


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the suffix automaton of a symbol sequence; state 0 is the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(moves[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Parses many texts at once against the samples of all languages."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        # 0 for other characters, 1 for marks that belong to a letter, 2 for letters.
        self.kinds = np.fromiter(
            (2 * c.isalpha() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000))),
            np.uint8, 0x110000)
        tables, self.bits, base = [], [], 0
        self.roots, self.codes, rare = [], [], [(np.empty(0, np.int64),) * 2]
        for lang in self.languages:
            points, _, _ = self._letters([samples[lang]])
            letters, seen = np.unique(points[points > 0], return_counts=True)
            codes = np.where(self.kinds > 0, OTHER, 0).astype(np.int32)
            numbers = np.arange(1, len(letters) + 1)
            codes[letters[np.argsort(-seen, kind="stable")]] = numbers + 2 * (numbers >= OTHER)
            self.codes.append(codes)
            moves = _automaton(codes[points].tolist())
            self.roots.append(base)
            # A phrase names a place in the sample or a letter of its own, so that a language
            # with hardly any sample gets no cheap phrases.
            self.bits.append(np.log2(len(points) + SYMBOLS))
            # Each entry: the next state's row, and how many phrases end on the way.
            places = np.array([(state, c, to) for state, found in enumerate(moves) for c, to in found.items()],
                              np.int64).reshape(-1, 3)
            entries = (base + places[:, 2] * SYMBOLS) << 2
            common = places[:, 1] < SYMBOLS
            root = np.full(SYMBOLS, base << 2 | 1, np.int32)
            first = common & (places[:, 0] == 0)
            root[places[first, 1]] = entries[first]
            table = np.tile(root + 1, (len(moves), 1))
            table[0] = root
            table[places[common, 0], places[common, 1]] = entries[common]
            rare.append((((base + places[~common, 0] * SYMBOLS) << 21) + places[~common, 1], entries[~common]))
            tables.append(table.ravel())
            base += table.size
        self.table = np.concatenate(tables) if tables else np.empty(0, np.int32)
        keys, entries = map(np.concatenate, zip(*rare))
        order = np.argsort(keys)
        self.rare_keys, self.rare_entries = keys[order], entries[order]

    def _letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters of all texts with one 0 for each run of other characters, and how many
        of both each text has, and of letters alone."""
        texts = [t.lower() for t in texts]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        kinds = self.kinds[points]
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
        kept = kinds > 0
        kept[1:] |= (kinds[:-1] > 0) & (owner[1:] == owner[:-1])
        return (np.where(kinds, points, 0)[kept], np.bincount(owner[kept], minlength=len(texts)),
                np.bincount(owner[kinds == 2], minlength=len(texts)))

    def _move(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The table's entries for the next letters; ``codes`` has those of each language."""
        move = self.table[state + np.minimum(codes, OTHER)]
        rows, at = np.nonzero(codes >= SYMBOLS)
        if len(rows):
            roots, code = np.array(self.roots)[rows], codes[rows, at]
            here, there = ((s.astype(np.int64) << 21) + code for s in (state[rows, at], roots))
            found = np.minimum(np.searchsorted(self.rare_keys, here), len(self.rare_keys) - 1)
            # Every letter of a sample starts a phrase, so the second search always finds one.
            anew = self.rare_entries[np.searchsorted(self.rare_keys, there)] + 1
            move[rows, at] = np.where(self.rare_keys[found] == here, self.rare_entries[found], anew)
        return move

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, its number of symbols, and of letters."""
        points, counts, letters = self._letters(texts)
        symbols = np.stack([codes[points] for codes in self.codes])
        parts = -(-counts // WINDOW)
        owner = np.repeat(np.arange(len(texts)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = (np.cumsum(counts) - counts)[owner] + nth * WINDOW
        sizes = np.minimum(WINDOW, counts[owner] - nth * WINDOW)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[order], sizes[order], owner[order]
        roots = np.array(self.roots, np.int32)[:, None]
        state = np.repeat(roots, len(owner), axis=1)
        found = np.zeros(state.shape, np.int64)
        live = len(sizes)
        for t in range(int(sizes[0]) if live else 0):
            live = int(np.searchsorted(-sizes[:live], -t, side="left"))
            move = self._move(state[:, :live], symbols[:, starts[:live] + t])
            found[:, :live] += move & 3
            state[:, :live] = move >> 2
        found += state != roots
        total = np.zeros((len(self.languages), len(texts)))
        for row, add in zip(total, found):
            row += np.bincount(owner, add, minlength=len(texts))
        return total, counts, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and phrases per symbol of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts))
        phrases, counts, letters = self.phrases(texts)
        bits = phrases * np.array(self.bits)[:, None]
        best = bits.argmin(axis=0)
        least = bits.min(axis=0)
        empty = letters == 0
        score = np.where(empty, 0.0, 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=0))
        rate = np.where(empty, 1.0, phrases[best, np.arange(len(texts))] / np.maximum(counts, 1))
        return [UNKNOWN if e else self.languages[b] for b, e in zip(best, empty)], score, rate


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def identify_languages(docs: DataFrame, samples: dict[str, str], column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``lang_score`` (0 to 1) and ``phrase_rate``.

    ``lang_score`` is the winner's share when each language weighs two to the power of
    minus its bits.  ``phrase_rate`` is the winner's phrases per letter: low for text
    of a known language, near one for text that none of the samples resembles.  Texts
    that are null or hold no letter get ``und``, score 0 and rate 1.  Ties go to the
    language first in order of name.  Whole texts are parsed.
    """
    known = tuple(sorted(samples.items()))

    def start():
        parser = _parser(known)

        def compute(texts: list[str]) -> list[pa.Array]:
            lang, score, rate = parser.predict(texts)
            return [pa.array(lang, pa.string()), pa.array(score), pa.array(rate)]
        return compute

    return with_text_columns(docs, column, [
        T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
        T.StructField("phrase_rate", T.DoubleType())], start)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from labelled ones not held out."""
    docs = read_table(spark, folder, "documents")
    samples = language_samples(docs.filter(~is_held_out()))
    found = identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), "phrase_rate")
