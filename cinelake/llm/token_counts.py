"""Token counts that follow edits without encoding the whole text again.

A document's text is cut into stretches of whole pre-tokens.  A segment tree holds the
characters and tokens of each stretch in its leaves and their sums above.  An edit finds
the touched leaves by descending the tree; only their text is encoded again, with a
neighbour where the edit spoils the boundary, and the sums on the way up are corrected.
A leaf that outgrows its size is split, and the tree is laid out anew where it is full.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cinelake.llm.batches import sliced, with_text_columns

#: The pre-token pattern that belongs to the rank file.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space between two other characters always starts a pre-token.
BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
#: Characters of a leaf, about.
LEAF_CHARS = 256

TREE = T.StructType([T.StructField("chars", T.ArrayType(T.IntegerType())),
                     T.StructField("tokens", T.ArrayType(T.IntegerType()))])


class TokenCounter(dict):
    """The number of tokens of stretches of whole pre-tokens, each counted once."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})

    def __missing__(self, text: str) -> int:
        n = len(self.encoding.encode_ordinary(text))
        if len(text) < 40:
            if len(self) > 500_000:
                self.clear()
            self[text] = n
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, BOUNDARY.split(text)))

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of the leaves of a text."""
        parts = BOUNDARY.split(text)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        counts = np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))
        leaf = (np.cumsum(sizes) - sizes) // LEAF_CHARS
        starts = np.flatnonzero(np.diff(leaf, prepend=-1))
        return np.add.reduceat(sizes, starts).tolist(), np.add.reduceat(counts, starts).tolist()


class TokenTree:
    """A segment tree over the leaves of one text; node 1 is the root, 2n and 2n+1 its children."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first_leaf = len(chars) // 2

    @classmethod
    def of_leaves(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for leaves in (chars, tokens):
            level = np.zeros(size, np.int64)
            level[:len(leaves)] = leaves
            levels = [level]
            while len(levels[-1]) > 1:
                levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
            sums.append(np.concatenate([[0], *levels[::-1]]).tolist())
        return cls(*sums)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the end), and where it starts."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def set(self, node: int, chars: int, tokens: int) -> None:
        more, count = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += count
            node //= 2

    def edit(self, text: str, at: int, length: int, new: str, counter: TokenCounter) -> tuple[str, int]:
        """Replace ``length`` characters from ``at`` on by ``new``.

        Returns the new text and how many of its characters were encoded again.  Places
        beyond the text count as its end.
        """
        at = min(max(at, 0), len(text))
        length = min(max(length, 0), len(text) - at)
        after = text[:at] + new + text[at + length:]
        low, start = self.find(at)
        end = start
        nodes = []
        node = low
        while node < 2 * self.first_leaf and (not nodes or end < at + length):
            nodes.append(node)
            end += self.chars[node]
            node += 1
        grown = len(new) - length
        while start > 0 and not BOUNDARY.match(after, start):
            nodes.insert(0, nodes[0] - 1)
            start -= self.chars[nodes[0]]
        while end < len(text) and not BOUNDARY.match(after, end + grown):
            end += self.chars[nodes[-1] + 1]
            nodes.append(nodes[-1] + 1)
        touched = after[start:end + grown]
        chars, tokens = counter.leaves(touched) if len(touched) > 2 * LEAF_CHARS else (
            [len(touched)], [counter.count(touched) if touched else 0])
        while len(nodes) < len(chars) and nodes[-1] + 1 < len(self.chars) and not self.chars[nodes[-1] + 1]:
            nodes.append(nodes[-1] + 1)
        if len(nodes) < len(chars):
            self._lay_out(nodes, chars, tokens)
        else:
            for i, node in enumerate(nodes):
                self.set(node, *((chars[i], tokens[i]) if i < len(chars) else (0, 0)))
        return after, len(touched)

    def _lay_out(self, nodes: list[int], chars: list[int], tokens: list[int]) -> None:
        """Put new leaves in the place of ``nodes``, with free places between all leaves."""
        leaves = [*zip(self.chars[self.first_leaf:nodes[0]], self.tokens[self.first_leaf:nodes[0]]),
                  *zip(chars, tokens), *zip(self.chars[nodes[-1] + 1:], self.tokens[nodes[-1] + 1:])]
        spaced = [place for leaf in leaves if leaf[0] for place in (leaf, (0, 0), (0, 0), (0, 0))]
        tree = TokenTree.of_leaves(*map(list, zip(*spaced)))
        self.chars, self.tokens, self.first_leaf = tree.chars, tree.tokens, tree.first_leaf


@lru_cache(maxsize=1)
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def with_token_trees(docs: DataFrame, ranks: bytes, column: str = "text") -> DataFrame:
    """``docs`` with ``token_tree``, the segment tree of each text.

    ``ranks`` is the content of a tiktoken rank file.  The whole text's tokens are in the
    root, ``token_tree.tokens[1]``.  A null text counts as empty.  An existing column
    ``token_tree`` is replaced.
    """
    def start():
        counter = _counter(ranks)

        def compute(texts: list[str]) -> list[pa.Array]:
            trees = [TokenTree.of_leaves(*(counter.leaves(t) if t else ([0], [0]))) for t in texts]
            return [pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], kind)]
        return compute

    kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
    return with_text_columns(docs, column, [T.StructField("token_tree", TREE)], start)


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` after their edits: new ``text`` and ``token_tree``, and ``encoded_chars``,
    the characters that had to be encoded again.

    ``docs`` has ``text``, its ``token_tree`` from :func:`with_token_trees`, and ``edits``, an
    array of ``(at, length, text)`` to apply in order; each place refers to the text that
    the edits before it left.  Null edits, or nulls in an edit, change nothing.  The other
    columns stay.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "token_tree", "encoded_chars")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("token_tree", TREE),
                           T.StructField("encoded_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks)
        for batch in sliced(batches, "text"):
            texts, trees, encoded = [], [], []
            for text, kept_tree, edits in zip(*(batch.column(c).to_pylist()
                                                for c in ("text", "token_tree", "edits"))):
                tree, total = TokenTree(kept_tree["chars"], kept_tree["tokens"]), 0
                for e in edits or ():
                    if e and None not in e.values():
                        text, n = tree.edit(text or "", e["at"], e["length"], e["text"], counter)
                        total += n
                texts.append(text)
                trees.append({"chars": tree.chars, "tokens": tree.tokens})
                encoded.append(total)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(texts, pa.string()),
                 pa.array(trees, batch.column("token_tree").type), pa.array(encoded, pa.int64())],
                names=schema.names)

    return docs.mapInArrow(run, schema)
