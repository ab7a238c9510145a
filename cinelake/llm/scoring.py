"""Document scores from a masked language model.

A small network predicts every word from the two words on either side of it.  The sum of
the log-probabilities of all words is the document's pseudo-likelihood.  The network learns
from the whole corpus: each task trains on its own documents from common weights, and the
mean of all tasks' weights starts the next round.

The vocabulary grows with the corpus.  Words outside it are predicted as a rare word and then
spelled, byte by byte, with chances that are counted over all rare words of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import list_array, sliced, texts_of, with_text_columns
from cinelake.session import ensure_checkpointing
from cinelake.sources.tables import read_table

#: A word is in the vocabulary if the corpus holds it so often, and at least once in so many
#: words; so the vocabulary, which every task holds, never has more than that many words.
LEAST_SEEN = 20
WORDS_PER_SIGHTING = 500_000
#: Numbers with a meaning of their own: around texts, and for words outside the vocabulary.
EDGE, RARE, FIRST = 0, 1, 2
#: A word is predicted digit by digit of its number to this base.
BASE = 16
WIDTH = 16
SIDES = (-1, -2, 1, 2)
BLOCK = 8192
LEARNING_RATE = 0.1
#: No digit counts as less likely than this log-probability.
LEAST_LOG = np.float32(np.log(1e-30))
#: Weights travel in rows of so many; tasks send those that they have changed.
ROW = len(SIDES) * WIDTH
#: Documents fall into rounds by hash: a first few for a common start, then ever more.
ROUNDS = ((0, 1), (1, 4), (4, 16))


@dataclass(frozen=True)
class Vocabulary:
    """The words with numbers of their own, commonest first, and how rare words are spelled."""

    words: list[str]
    #: Log-probability of each byte after each other one; byte 0 stands at both ends.
    spelling: np.ndarray

    @property
    def size(self) -> int:
        return FIRST + len(self.words)


class WordNumbers:
    """Numbers of lower-case words, and the chances of how rare ones are spelled."""

    def __init__(self, vocabulary: Vocabulary):
        self.known = {w: i for i, w in enumerate(vocabulary.words, FIRST)}
        self.spelling = vocabulary.spelling

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Numbers of all words, each text between two edges on either side, word counts, and
        all words."""
        words = [t.lower().split() for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = list(chain.from_iterable(words))
        found = np.fromiter(map(self.known.get, flat, repeat(RARE)), np.int32, len(flat))
        numbers = np.zeros(len(flat) + 2 * len(texts) + 2, np.int32)
        numbers[np.arange(len(flat)) + 2 * np.repeat(np.arange(len(texts)), counts) + 2] = found
        return numbers, counts, flat

    def spelled(self, words: list[str]) -> np.ndarray:
        """Log-probability of how each word is spelled."""
        if not words:
            return np.zeros(0)
        before, after = byte_pairs(words)
        return np.add.reduceat(self.spelling[before, after], np.flatnonzero(before == 0))


def byte_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of neighbouring bytes in the words, with byte 0 at both ends of each."""
    letters = np.frombuffer(("\0" + "\0".join(w.replace("\0", " ") for w in words) + "\0").encode(), np.uint8)
    return letters[:-1], letters[1:]


class WindowNetwork:
    """The network's weights, its predictions and its training steps."""

    def __init__(self, words: int, weights: np.ndarray | None = None):
        self.levels = next(n for n in range(1, 9) if BASE ** n >= words)
        shapes = {"words": (words, ROW)}
        for k in range(self.levels):
            shapes[f"digit{k}"] = WIDTH, BASE
            shapes[f"bias{k}"] = words // BASE ** (self.levels - k) + 1, BASE
        size = -(-sum(a * b for a, b in shapes.values()) // ROW) * ROW
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, size)
        self.flat = np.array(weights, np.float32)
        self.parts, self.slopes, at = {}, {}, 0
        self.squares = np.full(size, 1e-6, np.float32)
        for name, (rows, columns) in shapes.items():
            self.parts[name] = self.flat[at:at + rows * columns].reshape(rows, columns)
            self.slopes[name] = self.squares[at:at + rows * columns].reshape(rows, columns)
            at += rows * columns

    def _forward(self, numbers: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
        """Hidden values for all numbers but two at either end; and for each digit the ones
        before it, itself, its own score, and the exponentials of all scores with their sums.

        Numbers lie along the last axis, where sums and maxima over few values are quick.
        Scores are taken less the largest of their number.
        """
        p, n = self.parts, len(numbers) - 4
        seen = p["words"].take(numbers, axis=0)
        hidden = seen[2 + SIDES[0]:2 + SIDES[0] + n, :WIDTH].copy()
        for k, s in enumerate(SIDES[1:], 1):
            hidden += seen[2 + s:2 + s + n, k * WIDTH:(k + 1) * WIDTH]
        hidden = np.tanh(hidden.T, order="C")

        def digits() -> Iterator[tuple[np.ndarray, ...]]:
            at = np.arange(n)
            for k in range(self.levels):
                upto = numbers[2:-2] // BASE ** (self.levels - k - 1)
                before = upto // BASE
                digit = upto - before * BASE
                scores = p[f"digit{k}"].T @ hidden
                scores += p[f"bias{k}"].take(before, axis=0).T
                scores -= scores.max(axis=0)
                own = scores[digit, at]
                np.exp(scores, out=scores)
                yield before, digit, own, scores, scores.sum(axis=0)

        return hidden, digits()

    def log_chances(self, numbers: np.ndarray) -> np.ndarray:
        """Log-probability of each number given its neighbours; the outer two are left out."""
        _, digits = self._forward(numbers)
        return sum(np.maximum(own - np.log(total), LEAST_LOG) for _, _, own, _, total in digits)

    def _step(self, name: str, slope: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Change the weights, or some of their ``rows``, which differ, against the slope."""
        part, squares = self.parts[name], self.slopes[name]
        held = squares if rows is None else squares.take(rows, axis=0)
        held += slope * slope
        change = LEARNING_RATE * slope
        change /= np.sqrt(held)
        if rows is None:
            part -= change
        else:
            squares[rows] = held
            part[rows] = part.take(rows, axis=0) - change

    def learn(self, numbers: np.ndarray) -> None:
        """One step towards the words in ``numbers``."""
        hidden, digits = self._forward(numbers)
        n, p = hidden.shape[1], self.parts
        at, real = np.arange(n), (numbers[2:-2] != EDGE).astype(np.float32) / max(1, n)
        back, errors = np.zeros_like(hidden), np.empty((n, self.levels * BASE), np.float32)
        for k, (_, digit, _, error, total) in enumerate(digits):
            error *= real / total
            error[digit, at] -= real
            back += p[f"digit{k}"] @ error
            self._step(f"digit{k}", hidden @ error.T)
            errors[:, k * BASE:(k + 1) * BASE] = error.T
        # Errors are added up by word, and then by the first digits of the words.
        sums, found = sums_of_equal(numbers[2:-2], errors)
        for k in range(self.levels):
            before = found // BASE ** (self.levels - k)
            starts = np.flatnonzero(np.diff(before, prepend=-1))
            self._step(f"bias{k}", np.add.reduceat(sums[:, k * BASE:(k + 1) * BASE], starts), before[starts])
        back *= 1 - hidden ** 2
        back = np.ascontiguousarray(back.T)
        spread = np.zeros((len(numbers), ROW), np.float32)
        for k, s in enumerate(SIDES):
            spread[2 + s:2 + s + n, k * WIDTH:(k + 1) * WIDTH] = back
        self._step("words", *sums_of_equal(numbers, spread))


def sums_of_equal(numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the ``rows`` with equal numbers, and these numbers in ascending order.

    Most words stand once in a block, so single rows are copied, and only the others are added up.
    """
    order = np.argsort(numbers, kind="stable")
    found = numbers[order]
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    counts = np.diff(starts, append=len(found))
    sums, several = rows.take(order[starts], axis=0), counts > 1
    if several.any():
        shared, counts = order[np.repeat(several, counts)], counts[several]
        sums[several] = np.add.reduceat(rows.take(shared, axis=0), np.cumsum(counts) - counts)
    return sums, found[starts]


def learn_vocabulary(docs: DataFrame, least_seen: int = LEAST_SEEN,
                     words_per_sighting: int = WORDS_PER_SIGHTING) -> Vocabulary:
    """The vocabulary of all texts of ``docs``, and the spelling of all other words.

    Spark counts the words.  Its driver gets the vocabulary, at most ``words_per_sighting``
    words, and a table of 256 times 256 counts.
    """
    ensure_checkpointing(docs.sparkSession)
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter("word != ''")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("seen")).checkpoint()
    total = counts.agg(F.sum("seen")).first()[0] or 0
    common = F.col("seen") >= max(least_seen, total / words_per_sighting)
    known = [r.word for r in counts.filter(common).orderBy(F.desc("seen"), "word").collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 16)
        for batch in batches:
            found = batch.column("word").to_pylist()
            if found:
                before, after = byte_pairs(found)
                # The byte 0 between two words belongs to both, and each pair to one word.
                word = np.cumsum(before == 0) - 1
                pairs += np.bincount(before.astype(np.int64) << 8 | after,
                                     batch.column("seen").to_numpy()[word], minlength=1 << 16)
        held = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(pairs[held])], names=["pair", "seen"])

    pairs = np.full((256, 256), 0.01)
    for row in (counts.filter(~common).mapInArrow(run, "pair long, seen double")
                .groupBy("pair").agg(F.sum("seen").alias("seen")).collect()):
        pairs[row.pair >> 8, row.pair & 255] += row.seen
    return Vocabulary(known, np.log(pairs / pairs.sum(axis=1, keepdims=True)))


def train_network(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights learnt from every text of ``docs``, each seen once.

    Tasks send the rows of weights that they have changed, and Spark's tasks average them,
    weighted by words.  Only the means, a few numbers for each word of the vocabulary, reach
    the driver.
    """
    share = F.pmod(F.xxhash64("text"), F.lit(ROUNDS[-1][1]))
    context = docs.sparkSession.sparkContext
    words, known = vocabulary.size, context.broadcast(vocabulary)
    weights = WindowNetwork(words).flat
    for low, high in ROUNDS:
        start = context.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, numbers_of, seen = WindowNetwork(words, start.value), WordNumbers(known.value), 0
            for batch in sliced(batches, "text"):
                numbers, counts, _ = numbers_of.of(texts_of(batch))
                seen += int(counts.sum())
                for at in range(0, len(numbers) - 4, BLOCK):
                    network.learn(numbers[at:at + BLOCK + 4])
            rows = network.flat.reshape(-1, ROW)
            changed = np.flatnonzero((rows != start.value.reshape(-1, ROW)).any(axis=1))
            for part in np.split(changed, range(8192, len(changed), 8192)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array(np.full(len(part), seen, np.int64)),
                     list_array(rows[part].ravel(), np.full(len(part), ROW))], names=["row", "words", "weights"])

        def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, totals = np.zeros((len(start.value) // ROW, ROW)), np.zeros(len(start.value) // ROW)
            for batch in batches:
                # The rows of one task differ; those of several may share a batch.
                row, n = (batch.column(c).to_numpy() for c in ("row", "words"))
                order = np.argsort(row, kind="stable")
                starts = np.flatnonzero(np.diff(row[order], prepend=-1))
                found = batch.column("weights").flatten().to_numpy().reshape(-1, ROW) * n[:, None]
                sums[row[order][starts]] += np.add.reduceat(found[order], starts) if len(row) else 0
                totals[row[order][starts]] += np.add.reduceat(n[order], starts) if len(row) else 0
            held = np.flatnonzero(totals)
            means = (sums[held] / totals[held, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), list_array(means.ravel(), np.full(len(held), ROW))],
                names=["row", "weights"])

        part = docs.filter((share >= low) & (share < high)).select("text")
        means = (part.mapInArrow(run, "row int, words long, weights array<float>").repartition("row")
                 .mapInArrow(mean, "row int, weights array<float>").toArrow())
        weights = weights.copy()
        if means.num_rows:
            new = means.column("weights").combine_chunks().flatten().to_numpy().reshape(-1, ROW)
            weights.reshape(-1, ROW)[means.column("row").to_numpy()] = new
    return weights


def score_documents(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray,
                    column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (the sum over all words of the
    log-probability of each given its neighbours) and ``mean_log_likelihood``.

    Texts that are null or have no words get 0 words, 0 and no mean.  Whole texts are
    scored.  Columns with the new names are replaced.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast((vocabulary, weights))

    def start():
        vocabulary, weights = model.value
        network, known = WindowNetwork(vocabulary.size, weights), WordNumbers(vocabulary)

        def compute(texts: list[str]) -> list[pa.Array]:
            numbers, counts, words = known.of(texts)
            chances = np.concatenate([network.log_chances(numbers[at:at + BLOCK + 4])
                                      for at in range(0, max(1, len(numbers) - 4), BLOCK)]
                                     if len(numbers) > 4 else [np.zeros(0)])
            owner = np.repeat(np.arange(len(texts)), counts)
            found, chances = numbers[2:-2][numbers[2:-2] != EDGE], chances[numbers[2:-2] != EDGE]
            rare = np.flatnonzero(found == RARE)
            chances[rare] += known.spelled([words[i] for i in rare.tolist()])
            sums = np.bincount(owner, chances, minlength=len(texts))
            means = np.divide(sums, counts, out=np.full(len(texts), np.nan), where=counts > 0)
            return [pa.array(counts, pa.int64()), pa.array(sums, pa.float64()),
                    pa.array(means, pa.float64(), from_pandas=True)]
        return compute

    return with_text_columns(docs, column, [
        T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("mean_log_likelihood", T.DoubleType())], start)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = learn_vocabulary(docs)
    return score_documents(docs, vocabulary, train_network(docs, vocabulary)).drop("text")
