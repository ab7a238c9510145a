"""SentencePiece encoding and decoding with vectorised merge rounds.

Texts are cut into words, each distinct word once.  All words of a slice of rows
lie one after the other in a flat array of symbols.  In each round every word
finds its best pair, the leftmost pairs with that rank merge in all words at
once, and words without a pair left drop out.  The ids equal those of the
``sentencepiece`` library for BPE models with byte fallback.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import WordCodes, list_array, tokenizer_file, with_text_columns
from cinelake.sources.tables import read_table

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """The merge tables of a SentencePiece BPE model and the rounds that apply them."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if len(set(self.bytes.tolist())) < 256:
            raise ValueError("the model needs byte fallback")
        plain = [i for i in range(size)
                 if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        ids = {lib.id_to_piece(i): i for i in plain}
        symbols = ids | {c: size + k for k, c in enumerate(
            sorted({c for p in ids for c in p} - ids.keys()))}
        scores = np.array([-lib.get_score(i) for i in plain])
        self.rank = np.full(size, NO_PAIR, np.int32)
        self.rank[plain] = np.unique(scores, return_inverse=True)[1]
        self.width = size + len(symbols)
        #: True where merging all leftmost pairs of a word at once equals merging
        #: one after the other: no longer piece that holds this one comes before it.
        self.at_once = np.ones(size, bool)
        pairs = {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                left, right = symbols.get(piece[:k]), symbols.get(piece[k:])
                for part in (left, right):
                    if part is not None and part < size and self.rank[i] <= self.rank[part]:
                        self.at_once[part] = False
                if left is not None and right is not None:
                    pairs[left * self.width + right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.symbol = np.full(0x110000, -1, np.int32)
        for c, i in symbols.items():
            if len(c) == 1:
                self.symbol[ord(c)] = i
        inner = any(SPACE in p.lstrip(SPACE) for p in ids)
        known = {c for p in ids for c in p}
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in known)
        #: Pieces hold a space only at their start, and no piece holds the characters
        #: in ``alone``, so no merge crosses the ends of these words.
        self.word = re.compile(r"(?s).+" if inner else
                               f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.codes = WordCodes(self.encode_words)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or -1."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Start symbols of all words and the word of each; unknown characters as bytes."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.symbol[points]
        if not (odd := np.flatnonzero(symbol < 0)).size:
            return symbol, word
        raw = [chr(c).encode() for c in points[odd].tolist()]
        counts = np.ones(len(points), np.int64)
        counts[odd] = [len(b) for b in raw]
        symbol, unknown = np.repeat(symbol, counts), np.repeat(symbol < 0, counts)
        symbol[unknown] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return symbol, np.repeat(word, counts)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words, and the number of ids of each."""
        symbol, word = self._symbols(words)
        result, at = np.full(len(symbol), -1, np.int32), np.arange(len(symbol))
        owner = word
        pair = np.full(len(symbol), -1, np.int32)
        if len(symbol) > 1:
            pair[:-1] = np.where(word[1:] == word[:-1], self._pair(symbol[:-1], symbol[1:]), -1)
        while len(symbol):
            rank = np.where(pair >= 0, self.rank[pair], NO_PAIR)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            if (least == NO_PAIR).any():
                done = np.repeat(least == NO_PAIR, lengths)
                result[at[done]] = symbol[done]
                live = ~done
                symbol, word, at, pair = symbol[live], word[live], at[live], pair[live]
                continue
            best = np.flatnonzero(rank == np.repeat(least, lengths))
            # Of a run of overlapping pairs every other one merges, from the left.
            first = np.concatenate(([True], np.diff(best) > 1))
            best = best[(np.arange(len(best)) - np.flatnonzero(first)[np.cumsum(first) - 1]) % 2 == 0]
            leading = np.concatenate(([True], np.diff(word[best]) > 0))
            best = best[leading | np.repeat(
                np.logical_and.reduceat(self.at_once[pair[best]], np.flatnonzero(leading)),
                np.diff(np.append(np.flatnonzero(leading), len(best))))]
            symbol[best] = pair[best]
            live = np.ones(len(symbol), bool)
            live[best + 1] = False
            merged = best - np.arange(len(best))
            symbol, word, at, pair = symbol[live], word[live], at[live], pair[live]
            near = np.zeros(len(symbol), bool)
            near[merged] = near[np.maximum(merged - 1, 0)] = True
            changed = np.flatnonzero(near)
            after = np.minimum(changed + 1, len(symbol) - 1)
            pair[changed] = np.where((after > changed) & (word[after] == word[changed]),
                                     self._pair(symbol[changed], symbol[after]), -1)
        kept = result >= 0
        return result[kept], np.bincount(owner[kept], minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and the number of ids of each."""
        words = [self.word.findall(t) for t in self.library.normalize(texts)] if texts else []
        ids, counts = self.codes([w for ws in words for w in ws])
        ends = np.concatenate(([0], np.cumsum(counts)))
        upto = np.concatenate(([0], np.cumsum([len(ws) for ws in words], dtype=np.int64)))
        return ids, np.diff(ends[upto])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        ends = np.cumsum(counts).tolist()
        return [self.library.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded``, the text that the ids decode to.

    ``model`` is the content of a SentencePiece BPE model file.  Ids carry no begin
    or end mark.  A null text counts as empty: it has no ids.  Every text is
    encoded whole.  Other columns stay; columns with the two new names are replaced.
    """
    def start():
        encoder = _encoder(model)

        def compute(texts: list[str]) -> list[pa.Array]:
            ids, counts = encoder.encode(texts)
            return [list_array(ids, counts), pa.array(encoder.decode(ids, counts), pa.string())]
        return compute

    return with_text_columns(docs, column, [
        T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType())], start)


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, digests of ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", tokenizers))
    return coded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
