"""Models meet their quality bars on held-out films."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import models


def test_revenue_regression_beats_budget_only_line(spark, sf001):
    silver = jobs.silver_of(spark, sf001)
    films = silver.filter((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "id", F.log("budget").alias("x"), F.log("revenue").alias("y")).collect()
    train = [(r.x, r.y) for r in films if r.id % 5 != 0]
    x, y = np.array([t[0] for t in train]), np.array([t[1] for t in train])
    slope, intercept = np.polyfit(x, y, 1)
    got = jobs.revenue_regression(spark, sf001).collect()
    test_ids = {r.id for r in films if r.id % 5 == 0}
    assert {r.id for r in got} == test_ids
    actual = np.array([r.actual for r in got])
    pred = np.array([r.predicted for r in got])
    xs = {r.id: r.x for r in films}
    base = np.array([intercept + slope * xs[r.id] for r in got])

    def r2(p):
        return 1 - ((actual - p) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()

    assert r2(pred) >= r2(base) - 0.02


def test_genre_tagger_beats_majority_guess(spark, sf001):
    silver = jobs.silver_of(spark, sf001).filter(F.size("genres") > 0)
    train, test = silver.filter(F.col("id") % 4 != 0), silver.filter(F.col("id") % 4 == 0)
    model, labels = models.genre_tagger(train)
    scored = models.suggest_genres(model, labels, test, top=1).join(
        test.select("id", "genres"), "id").collect()
    hits = sum(1 for r in scored if r.suggested_genres[0] in r.genres)
    counts = {}
    for r in train.select(F.explode(F.array_distinct("genres")).alias("g")).collect():
        counts[r.g] = counts.get(r.g, 0) + 1
    majority = max(counts, key=counts.get)
    base = sum(1 for r in scored if majority in r.genres)
    assert hits >= base


def test_tagger_tags_only_untagged_films(spark, sf001):
    got = jobs.genre_tagger_from_overview(spark, sf001).collect()
    silver = jobs.silver_of(spark, sf001)
    untagged = {r.id for r in silver.filter(
        F.coalesce(F.size(F.filter("genres", lambda g: g.isNotNull() & (g != ""))),
                   F.lit(0)) == 0).collect()}
    assert {r.id for r in got} == untagged
    assert all(1 <= len(r.suggested_genres) <= 3 for r in got)


def test_clusters_are_stable_lloyd_partitions(spark, sf001):
    silver = jobs.silver_of(spark, sf001)
    feats = models.cluster_features(silver).collect()
    got = {r.id: r.cluster for r in jobs.film_feature_clusters(spark, sf001).collect()}
    ids = [r.id for r in feats]
    assert set(got) == set(ids)
    x = np.array([[r[c] for c in models.CLUSTER_FEATURES] for r in feats], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = np.array([got[i] for i in ids])
    used = sorted(set(labels))
    distinct = len({tuple(row) for row in z.round(12)})
    assert len(used) == min(8, distinct)
    means = {k: z[labels == k].mean(axis=0) for k in used}
    for row, k in zip(z, labels):
        own = ((row - means[k]) ** 2).sum()
        assert all(own <= ((row - means[o]) ** 2).sum() + 1e-9 for o in used)
