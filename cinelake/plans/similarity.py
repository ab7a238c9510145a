"""Near-duplicate overviews: MinHash banding for candidates, exact Jaccard to decide.

A film's shingles are its distinct runs of three consecutive overview words.
Films with the same words in the same order are grouped first, so only different
texts enter the MinHash stage.  Texts travel as their words; shingles, several times
as long, are made where they are hashed or compared.
MinHash signatures are banded; two sets that agree on a whole band become a
candidate pair, and every candidate's exact Jaccard similarity decides
whether it is reported.  With ``bands`` x ``rows`` = 16 x 4, a pair with
similarity 0.9 is missed with probability about 4e-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import shingles, words
from cinelake.session import ensure_checkpointing


def overview_texts(silver: DataFrame, min_words: int = 5) -> DataFrame:
    """The words of each film's overview, joined by single spaces."""
    w = words("overview")
    return (silver.filter(F.col("overview").isNotNull())
            .select("id", w.alias("w"))
            .filter(F.size("w") >= min_words)
            .select("id", F.array_join("w", " ").alias("text")))


def _shingles_of(text: str) -> F.Column:
    return shingles(F.split(text, " "), 3)


def _min_hash(hashed: F.Column, seed: int) -> F.Column:
    """Smallest value of any shingle under the hash function numbered ``seed``."""
    return F.array_min(F.transform(hashed, lambda h: F.xxhash64(F.lit(seed), h)))


def _signature(hashed: F.Column, hashes: int) -> F.Column:
    """MinHash signature from the shingles' 64-bit hashes (each text hashed once)."""
    return F.array(*[_min_hash(hashed, h) for h in range(hashes)])


def near_duplicate_pairs(silver: DataFrame, threshold: float = 0.9, bands: int = 16,
                         rows: int = 4) -> DataFrame:
    """Pairs ``id_a < id_b`` of different films whose overview shingles have
    Jaccard similarity of at least ``threshold``, with that similarity."""
    # The texts, the different ones among them and their members are each read several
    # times below; checkpointing them (to the shared checkpoint folder) keeps
    # the catalogue from being read and de-duplicated once per use, and cuts
    # the lineage a lost executor would otherwise replay.
    ensure_checkpointing(silver.sparkSession)
    films = overview_texts(silver).checkpoint()
    # Equal texts share one representative (the smallest id).
    reps = films.groupBy("text").agg(F.min("id").alias("rep")).checkpoint()
    digest = F.sha2("text", 256).alias("_digest")
    members = (films.select("id", digest).join(reps.select("rep", digest), "_digest")
               .select("rep", "id")).checkpoint()
    # The per-shingle hashes get their own projection, so each text is hashed
    # once rather than once per hash function.
    hashed = reps.select("rep", F.transform(_shingles_of("text"), lambda t: F.xxhash64(t)).alias("hs"))
    sig = hashed.select("rep", _signature(F.col("hs"), bands * rows).alias("sig"))
    banded = sig.select("rep", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, F.lit(rows))))).alias("band", "bucket"))
    left = banded.select(F.col("rep").alias("a"), "band", "bucket")
    right = banded.select(F.col("rep").alias("b"), "band", "bucket")
    candidates = (left.join(right, ["band", "bucket"])
                  .filter(F.col("a") < F.col("b")).select("a", "b").distinct())
    pairs = (candidates.join(reps.select(F.col("rep").alias("a"), F.col("text").alias("ta")), "a")
             .join(reps.select(F.col("rep").alias("b"), F.col("text").alias("tb")), "b")
             .select("a", "b", _shingles_of("ta").alias("sa"), _shingles_of("tb").alias("sb")))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size(F.array_union("sa", "sb"))
    similar = (pairs.select("a", "b", (inter / union).alias("jaccard"))
               .filter(F.col("jaccard") >= threshold))
    across = (similar.join(members.select(F.col("rep").alias("a"), F.col("id").alias("x")), "a")
              .join(members.select(F.col("rep").alias("b"), F.col("id").alias("y")), "b")
              .select("x", "y", "jaccard"))
    within = (members.select("rep", F.col("id").alias("x"))
              .join(members.select("rep", F.col("id").alias("y")), "rep")
              .filter(F.col("x") < F.col("y"))
              .select("x", "y", F.lit(1.0).alias("jaccard")))
    both = across.unionByName(within)
    return both.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                       "jaccard")
