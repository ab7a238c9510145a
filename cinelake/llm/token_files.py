"""Token ids in seekable binary files.

A file is a row of independent zstandard frames, each with the ids of some documents
as little-endian unsigned 32-bit integers.  The last of them is an index of the
documents.  A seek table follows in a skippable frame, laid out as in the public
zstandard seekable format: for each frame its compressed size, its plain size and the
low 32 bits of its XXH64, then the number of frames.  Any zstandard tool can unpack the
whole file; a reader that wants some documents unpacks only the index and their frames.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.batches import WordCodes, ranges, sliced, texts_of, tokenizer_file
from cinelake.session import checkpoint_root
from cinelake.sources.tables import read_table

END_ID = 2
#: Plain bytes after which a frame ends; a longer document has a frame of its own.
FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
#: ``has_id`` is 0 for a document without an id; ``frame`` and ``first`` say where its ids are.
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frame", "<u4"), ("first", "<u4"),
                  ("n_tokens", "<u4")])
#: Words that lower-casing and splitting cannot change in any other way than shown here.
PLAIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file whose tokens never span a space."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(content)
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        probe = "Thé, (x) Ab.*"
        whole = self.library.encode(probe, add_special_tokens=False).ids
        if whole != self._parts(["thé", ",", "(x)", "ab", ".*"])[0].tolist():
            raise ValueError("the tokenizer does not split words and punctuation by itself")
        self.pieces = WordCodes(self._parts, most=600_000)
        self.words = WordCodes(self._words, most=600_000)

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct parts; plain letters need no splitting and go to the model directly."""
        plain = [p for p in parts if p.isascii() and p.isalpha()]
        rest = [p for p in parts if not (p.isascii() and p.isalpha())]
        found = {p: [t.id for t in self.library.model.tokenize(p)] for p in plain}
        found |= {p: e.ids for p, e in zip(rest, self.library.encode_batch_fast(
            rest, add_special_tokens=False))}
        return (np.fromiter((i for p in parts for i in found[p]), np.uint32),
                np.fromiter((len(found[p]) for p in parts), np.int64, len(parts)))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words; case and punctuation variants share the ids of their parts."""
        parts, counts = [], []
        for word in words:
            match = PLAIN.fullmatch(word)
            if match and not self.special.search(word):
                own = [p for p in (match[1].lower(), match[2]) if p]
            else:
                own = [word]
            parts += own
            counts.append(len(own))
        ids, sizes = self.pieces(parts)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return ids, np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and the number of ids of each."""
        lines = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        words = pc.split_pattern(lines, " ")
        # Most words repeat: only the distinct ones become Python strings.
        coded = words.flatten().dictionary_encode()
        ids, sizes = self.words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        at = coded.indices.to_numpy()
        own = sizes[at]
        ends = np.concatenate(([0], np.cumsum(own)))
        per_text = np.diff(ends[words.offsets.to_numpy()])
        return ids[ranges((np.cumsum(sizes) - sizes)[at], own)], per_text


@lru_cache(maxsize=1)
def _tokenizer(content: bytes) -> WordTokenizer:
    return WordTokenizer(content)


class TokenFileWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=1)
        self.frames: list[tuple[int, int, int]] = []
        self.entries: list[tuple[int, int, int, int, int]] = []
        self.pending: list[np.ndarray] = []
        self.held = self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if self.held and 4 * (self.held + len(ids)) > self.frame_bytes:
            self._end_frame()
        self.entries.append((doc_id or 0, doc_id is not None, len(self.frames), self.held, len(ids)))
        self.pending.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)

    def _frame(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.sink.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def _end_frame(self) -> None:
        self._frame(np.concatenate(self.pending).astype("<u4").tobytes())
        self.pending, self.held = [], 0

    def finish(self) -> None:
        if self.pending:
            self._end_frame()
        self._frame(np.array(self.entries, ENTRY).tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE))


class TokenFileReader:
    """Reads the documents of one file; unpacks only the frames it needs."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, os.SEEK_END)
        source.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3)
        self.starts = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        self.entries = np.frombuffer(self._plain(frames - 1), ENTRY)

    def _plain(self, frame: int) -> bytes:
        self.source.seek(int(self.starts[frame]))
        packed, size, check = self.table[frame].tolist()
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(packed), size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {frame} is damaged")
        return plain

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Position and ids of each document, or of those at the ``wanted`` positions."""
        at, ids = -1, np.empty(0, np.uint32)
        for i in range(len(self.entries)) if wanted is None else sorted(wanted):
            entry = self.entries[i]
            if entry["frame"] != at:
                at, ids = int(entry["frame"]), np.frombuffer(self._plain(int(entry["frame"])), "<u4")
            yield i, ids[entry["first"]:entry["first"] + entry["n_tokens"]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes,
                      end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to new files in ``folder``, in order of ``doc_id``.

    Returns one row for each file, in order: ``path``, ``n_docs``, ``n_tokens`` and
    ``start``, the ids in all files before it.  ``folder`` must be reachable from all
    machines.  A task that runs again writes files with new names, and only files that
    are returned count.  Each text is encoded whole, followed by ``end_id``; null texts
    have that id alone.  Rows without ``doc_id`` come first; rows that repeat one stay,
    in order of their texts.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _tokenizer(tokenizer), None
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in sliced(batches, "text"):
            if writer is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(path, compression=None)
                writer = TokenFileWriter(sink)
            ids, counts = encoder.encode(texts_of(batch))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(),
                                   np.split(ids, np.cumsum(counts)[:-1])):
                writer.add(doc_id, np.append(own, np.uint32(end_id)))
        if writer is not None:
            writer.finish()
            sink.close()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "path": f"{folder}/{path.rsplit('/', 1)[1]}",
                "n_docs": len(writer.entries), "n_tokens": writer.tokens}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long")
    # One small row for each file: their order fixes where each file's ids start.
    rows, start = [], 0
    for row in sorted(files.collect()):
        rows.append((row.path, row.n_docs, row.n_tokens, start))
        start += row.n_tokens
    return spark.createDataFrame(rows, "path string, n_docs long, n_tokens long, start long")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, token_ids`` of every document in the files of :func:`write_token_files`.

    ``start`` counts the ids of all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(file["path"])
            with store.open_input_file(path) as source:
                reader = TokenFileReader(source)
                start, rows, held = file["start"], [], 0
                for i, ids in reader.documents():
                    entry = reader.entries[i]
                    rows.append((int(entry["doc_id"]) if entry["has_id"] else None, start, ids))
                    start, held = start + len(ids), held + len(ids)
                    if held > FRAME_BYTES or i + 1 == len(reader.entries):
                        doc_ids, starts, own = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                             pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())],
                            names=["doc_id", "start", "token_ids"])
                        rows, held = [], 0

    parts = max(1, files.count())
    return (files.select("path", "start").repartition(parts, "path")
            .mapInArrow(read, "doc_id long, start long, token_ids binary"))


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document to token files and return where and what each one is, as read back.

    ``ids_crc32`` is the checksum of the document's ids as they lie in the file.
    """
    out = f"{checkpoint_root(spark)}/cinelake/token_files/{uuid.uuid4().hex}"
    files = write_token_files(read_table(spark, folder, "documents"),
                              out if "://" in out or out.startswith("file:") else f"file://{out}",
                              tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_token_files(files).select(
        "doc_id", "start", F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
