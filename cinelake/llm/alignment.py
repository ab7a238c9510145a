"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two are
linked, and such ends cut a text into groups of tokens that cover the same bytes.  Inside a
task everything stays in Arrow: flat token lists with the index of their text, running sums
of token lengths in each text, and a hash join of both sides on text and end.  Spark adds up
the counts of linked pairs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import list_array, sliced, texts_of, tokenizer_file
from cinelake.session import ensure_checkpointing
from cinelake.sources.tables import read_table

#: Tokenizer files: a byte-level one of the tokenizers library, and one of sentencepiece.
BYTE_TOKENS = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that is encoded and aligned at once in a task, in bytes.
SLICE_BYTES = 2 << 20
#: A linked pair is one number: the first token's id times this, plus the second's.
SECOND_IDS = 1 << 32


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteTokens:
    """A byte-level tokenizer file of the tokenizers library, and the bytes of its tokens.

    Ids follow the order of merges, so that they serve as ranks for tiktoken, which encodes
    several times faster.  The strings of special tokens are plain text inside a text.
    """

    def __init__(self, file: bytes):
        import tiktoken

        letters, described = _byte_letters(), json.loads(file)
        special = {t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i
                 for entry, i in described["model"]["vocab"].items() if i not in special}
        self.model = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            entries[i] = entry
        self.entries = pa.array(entries, pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentencepiece tokenizer, and the bytes of its pieces."""

    def __init__(self, file: bytes):
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.entries = pa.array(
            [bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i)
             else m.id_to_piece(i).replace("▁", " ").encode() for i in range(len(m))], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(first: bytes, second: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(first), PieceTokens(second)


def _bytes(entries: pa.Array) -> memoryview:
    """The joined bytes of new string or binary entries."""
    # Arrow's buffers have signed bytes, which equal no bytes object.
    return memoryview(entries.buffers()[2] or b"").cast("B")


def _joined(entries: pa.Array, ids: pa.ListArray) -> tuple[memoryview, np.ndarray]:
    """The bytes of all tokens, and where those of each text start, with the end."""
    found = entries.take(ids.flatten())
    ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)
    return _bytes(found), ends[ids.offsets.to_numpy()]


def _spells(entries: pa.Array, ids: pa.ListArray, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text have exactly its bytes."""
    data, at = _joined(entries, ids)
    bounds = at.tolist()
    return np.fromiter((data[a:b] == t for a, b, t in zip(bounds, bounds[1:], texts)), bool, len(texts))


def _ends(entries: pa.Array, ids: pa.ListArray, name: str) -> pa.Table:
    """One row for each token: its text, the byte where it ends in the text, and its place."""
    parent = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.cast(pc.binary_length(entries.take(pc.list_flatten(ids))), pa.int64()))
    before = pa.array(np.concatenate(([0], total.to_numpy()))[ids.offsets.to_numpy()[:-1]])
    return pa.table({"text": parent, "end": pc.subtract(total, before.take(parent)),
                     name: pa.array(np.arange(len(parent)))})


def _separated(size: int, marks: str) -> list[str]:
    return [f"{i}{mark}" for mark in marks for i in range(size)]


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.first, self.second = first, second
        # Every id with every mark that may follow it in a description of groups.
        self.written = pa.array(_separated(len(first.entries), ",|") + _separated(len(second.entries), ",;"))

    def __call__(self, texts: list[str]) -> dict[str, pa.Array]:
        """For each text: the number of tokens of both, the linked pairs, and the groups' hash."""
        a, b = (pa.array(side.encode(texts), pa.list_(pa.int32())) for side in (self.first, self.second))
        raw = [b" " + t.encode() if t else b"" for t in texts]
        good = pa.array(_spells(self.first.entries, a, raw) & _spells(self.second.entries, b, raw)
                        & np.fromiter(map(bool, texts), bool, len(texts)))
        none = pa.scalar([], pa.list_(pa.int32()))
        a, b = (pc.if_else(good, ids, none) for ids in (a, b))
        links = (_ends(self.first.entries, a, "a").join(
            _ends(self.second.entries, b, "b"), ["text", "end"], join_type="inner", use_threads=False)
            .sort_by("a"))
        text, at_a, at_b = (links.column(n).to_numpy() for n in ("text", "a", "b"))
        flat_a, flat_b = a.flatten().to_numpy(), b.flatten().to_numpy()
        counts = np.bincount(text, minlength=len(texts))
        return {
            "n_a": pc.cast(pc.list_value_length(a), pa.int64()),
            "n_b": pc.cast(pc.list_value_length(b), pa.int64()),
            "pairs": list_array(flat_a[at_a].astype(np.int64) * SECOND_IDS + flat_b[at_b], counts),
            "groups_sha256": pa.array(self._digests(flat_a, flat_b, at_a, at_b, counts), pa.string())}

    def _digests(self, flat_a: np.ndarray, flat_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray,
                 counts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without groups."""
        size_a, size_b = len(self.first.entries), len(self.second.entries)
        codes_a, codes_b = flat_a.astype(np.int64), flat_b.astype(np.int64) + 2 * size_a
        codes_a[at_a] += size_a
        codes_b[at_b] += size_b
        # A token stands after all earlier ones of its side and the other side's earlier groups.
        merged = np.empty(len(codes_a) + len(codes_b), np.int64)
        group_a = np.searchsorted(at_a, np.arange(len(codes_a)))
        group_b = np.searchsorted(at_b, np.arange(len(codes_b)))
        merged[np.arange(len(codes_a)) + np.concatenate(([0], at_b + 1))[group_a]] = codes_a
        merged[np.arange(len(codes_b)) + np.concatenate((at_a + 1, [0]))[group_b]] = codes_b
        written = self.written.take(pa.array(merged))
        places = np.frombuffer(written.buffers()[1], np.int32, len(merged) + 1)
        last = np.cumsum(counts) - 1
        tokens = np.where(last < 0, 0, np.concatenate((at_a + at_b + 2, [0]))[last])
        ends = places[tokens].tolist()
        data = _bytes(written)
        return [hashlib.sha256(data[start:end - 1]).hexdigest() if end > start else ""
                for start, end in zip([0, *ends], ends)]


def aligned_tokens(docs: DataFrame, folder: str | None = None, first: str = BYTE_TOKENS,
                   second: str = PIECES) -> DataFrame:
    """``doc_id, n_a, n_b, pairs, groups_sha256`` of every row of ``docs`` (``doc_id, text``).

    ``pairs`` has a number for each link, in the order of the text: the id of the first
    tokenizer's token times 2**32, plus that of the second's.  ``folder`` holds the tokenizer
    files ``first`` and ``second``.  Null and empty texts have no tokens, nor have those whose
    bytes one of the tokenizers changes.
    """
    files = tokenizer_file(first, folder), tokenizer_file(second, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*_tokenizers(*files))
        for batch in sliced(batches, "text", SLICE_BYTES):
            found = align(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.values()], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, pairs array<long>, groups_sha256 string")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, links, best``: how many links of the corpus hold each pair, and whether no other
    token of the first side has more with the same token of the second.

    There are never more pairs than the vocabularies allow, however large the corpus is: of
    two tokens that end together, one ends in all bytes of the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"pair": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        for batch in batches:
            new = pa.table({"pair": batch.column("pairs").flatten()}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]).rename_columns({"count_all": "links"}).select(["pair", "links"])
            held = (pa.concat_tables([held, new]).group_by("pair", use_threads=False)
                    .aggregate([("links", "sum")]).rename_columns({"links_sum": "links"}).select(["pair", "links"]))
        yield from held.to_batches(max_chunksize=1 << 16)

    counts = (aligned.select("pairs").mapInArrow(run, "pair long, links long")
              .groupBy("pair").agg(F.sum("links").alias("links")))
    second = F.col("pair") % SECOND_IDS
    most = counts.groupBy(second.alias("second")).agg(F.max("links").alias("most"))
    return counts.join(most, second == F.col("second")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def token_links(docs: DataFrame, folder: str | None = None, first: str = BYTE_TOKENS,
                second: str = PIECES) -> DataFrame:
    """How the tokens of each row of ``docs`` align, judged by the links of the whole corpus.

    Returns ``doc_id``, the tokens of both sides ``n_a, n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the second token's commonest partner, ties included), ``count_sum``
    (how many links of the corpus hold the same pair, summed over the links) and
    ``groups_sha256``.  Rows without tokens have zeros and an empty hash.  Rows that repeat a
    ``doc_id`` are counted each; other columns of ``docs`` are left out.
    """
    ensure_checkpointing(docs.sparkSession)
    aligned = aligned_tokens(docs, folder, first, second).checkpoint()
    # Bounded by the vocabularies, see pair_counts; a few MB for tokenizers of 50,000 tokens.
    counts = pair_counts(aligned).toArrow().sort_by("pair").combine_chunks()
    known = docs.sparkSession.sparkContext.broadcast(
        tuple(counts.column(n).to_numpy() for n in ("pair", "links", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        for batch in batches:
            found = batch.column("pairs")
            at = np.searchsorted(pairs, found.flatten().to_numpy())
            sizes = pc.list_value_length(found).to_numpy()
            ends = np.cumsum(sizes)
            def summed(x):
                total = np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))
                return pa.array(total[ends] - total[ends - sizes])
            n = pa.array(sizes.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b")), n, n, summed(best), summed(links),
                 batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    return token_links(read_table(spark, folder, "documents"))
