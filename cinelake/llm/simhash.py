"""SimHash near-duplicates, with pivot distances to discard pairs early.

A fingerprint bit tells whether more than half of a document's shingle hashes
have it set.  Fingerprints that differ in few bits agree exactly on some of the
blocks they are cut into, so equal blocks bring pairs together.  The distances of
every fingerprint to a fixed set of reference fingerprints are computed once;
a pair whose distances to any reference differ by more than the allowed bits
cannot be close (triangle inequality) and is discarded before its own distance
is taken.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import with_text_columns
from cinelake.operators.components import component_links
from cinelake.session import ensure_checkpointing
from cinelake.sources.tables import read_table

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints whose distances to all others are precomputed.
PIVOTS = tuple(xxhash.xxh64_intdigest(f"pivot {i}") - (1 << 63) for i in range(12))


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are separated by ASCII white space; A-Z count as lower case.  A text with
    fewer words than a shingle has one shingle of all its words; without words
    the fingerprint is zero.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined, ends, at = b" ".join(tokens), [], -1
    for token in tokens:
        at += len(token) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[min(words, len(ends)) - 1:])], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, column: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint's 64 bits as a signed long."""
    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))]

    return with_text_columns(docs, column, [T.StructField("simhash", T.LongType())],
                             lambda: compute)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two close fingerprints.

    The bits are cut into ``max_bits + 2`` blocks; differing bits touch ``max_bits`` of
    them at most, so two blocks agree.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ball(code: Column) -> Column:
    """All fingerprints at most one bit away."""
    return F.concat(F.array(code), F.array(*(code.bitwiseXOR(F.lit(_signed(1 << b)))
                                             for b in range(BITS))))


def close_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, crowd: int = 32) -> DataFrame:
    """Links ``a, b`` that join the fingerprints of ``codes`` (distinct longs in column
    ``simhash``) into the groups that pairs of ``max_bits`` or fewer differing bits make.

    Blocks shared by up to ``crowd`` fingerprints yield every close pair.  In a fuller
    block, pairs would grow with the square of its size.  There, fingerprints are
    linked through the values halfway between them: two fingerprints are close
    exactly if some value is at most one bit away from both.  That holds for
    distances up to two bits; with another ``max_bits``, all blocks are compared in pairs.
    """
    ensure_checkpointing(codes.sparkSession)
    masks = F.array(*(F.col("simhash").bitwiseAND(F.lit(_signed(m))) for m in _block_masks(max_bits)))
    blocks = codes.select("simhash", F.posexplode(masks).alias("mask", "block"))
    sizes = (blocks.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n"))
             .filter("n > 1").checkpoint())
    halfway = max_bits == 2
    paired = sizes.filter(F.col("n") <= crowd) if halfway else sizes
    distances = [F.bit_count(F.col("simhash").bitwiseXOR(F.lit(p))).alias(f"d{i}")
                 for i, p in enumerate(PIVOTS)]
    table = blocks.join(paired.select("mask", "block"), ["mask", "block"]).select(
        "mask", "block", "simhash", *distances)
    left, right = table.alias("l"), table.alias("r")
    apart = F.greatest(*(F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) for i in range(len(PIVOTS))))
    pairs = (left.join(right, (F.col("l.mask") == F.col("r.mask"))
                       & (F.col("l.block") == F.col("r.block"))
                       & (F.col("l.simhash") < F.col("r.simhash")) & (apart <= max_bits))
             .select(F.col("l.simhash").alias("a"), F.col("r.simhash").alias("b"))
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    if not halfway:
        return pairs.distinct()
    crowded = (blocks.join(sizes.filter(F.col("n") > crowd).select("mask", "block"),
                           ["mask", "block"]).select("simhash").distinct())
    reach = crowded.select("simhash", F.explode(_ball(F.col("simhash"))).alias("value"))
    meet = reach.groupBy("value").agg(F.min("simhash").alias("a"), F.count(F.lit(1)).alias("n"))
    through = (reach.join(meet.filter("n > 1"), "value").filter(F.col("simhash") != F.col("a"))
               .select("a", F.col("simhash").alias("b")))
    return pairs.union(through).distinct()


def _fingerprint_groups(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id`` and ``simhash``, and of each fingerprint its ``component``."""
    ensure_checkpointing(docs.sparkSession)
    marked = with_simhash(docs.select("doc_id", "text"), "text", words).select(
        "doc_id", "simhash").checkpoint()
    firsts = marked.groupBy("simhash").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = component_links(close_fingerprints(firsts.select("simhash"), max_bits))
    return marked, (firsts.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left")
                    .withColumn("component", F.coalesce("component", "simhash")))


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, its ``simhash`` and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``max_bits`` differing bits.

    Documents with equal fingerprints, those without words included, are one node
    of the graph, so thousands of copies cost no pairs.  A null text counts as empty.
    Rows that repeat a ``doc_id`` stay; a row with a null ``doc_id`` gets the
    component of its fingerprint.  Other columns are left out.
    """
    marked, grouped = _fingerprint_groups(docs, words, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "component").select("simhash", "component_id")
    return marked.join(labels, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays; rows without one stay only if no row of their
    group has one.  The texts decide: rows that share a ``doc_id`` and differ in their texts
    are different documents.
    """
    _, grouped = _fingerprint_groups(docs, SHINGLE_WORDS, MAX_BITS)
    first = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "simhash")).alias("kept"))
    keep = first.select(F.col("kept.first").alias("kept_id"), F.col("kept.simhash").alias("kept_hash"))
    # The other columns wait in a struct, so that none of them can clash.
    rows = with_simhash(docs.select("doc_id", "text", F.struct(
        *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")), "text", SHINGLE_WORDS)
    kept = rows.join(keep, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                     & (F.col("simhash") == F.col("kept_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "simhash"]).select(
        *(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")
