"""Models over the Silver table, trained and scored with Spark ML.

* :func:`revenue_regression` - linear model of log revenue.
* :func:`genre_tagger` - multinomial naive Bayes over overview words that
  suggests genres for films whose genre list is empty.
* :func:`feature_clusters` - k-means on standardised film features, refined
  until every film is nearest to its own cluster's mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import words
from cinelake.operators.lists import usable_elements
from cinelake.session import ensure_checkpointing


# --- revenue regression --------------------------------------------------------

def _revenue_features(films: DataFrame) -> tuple[DataFrame, list[str]]:
    def filled(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    cols = {
        "log_budget": F.log(F.col("budget").cast("double")),
        "log_votes": F.log1p(filled(F.greatest(F.col("total_votes"), F.lit(0)))),
        "vote": filled(F.col("average_vote")),
        "log_popularity": F.log1p(filled(F.greatest(F.col("popularity"), F.lit(0.0)))),
    }
    return films.withColumns(cols), list(cols)


def revenue_regression(silver: DataFrame, test_modulus: int = 5,
                       ridge: float = 0.05) -> DataFrame:
    """Fit log revenue on training films; score held-out films (``id % test_modulus == 0``).

    Films need a positive budget and revenue (zero means unknown).  The model
    is a ridge-penalised linear fit on log budget, log vote count, rating and
    log popularity; the penalty keeps the weak audience features from
    over-fitting small catalogues.
    """
    films = silver.filter((F.col("budget") > 0) & (F.col("revenue") > 0)) \
        .withColumn("label", F.log(F.col("revenue").cast("double")))
    is_test = (F.col("id") % test_modulus) == 0
    train_f, names = _revenue_features(films.filter(~is_test))
    test_f, _ = _revenue_features(films.filter(is_test))
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler,
                             LinearRegression(regParam=ridge, elasticNetParam=0.0)]).fit(train_f)
    return model.transform(test_f).select("id", F.col("label").alias("actual"),
                                          F.col("prediction").alias("predicted"))


# --- genre tagging -------------------------------------------------------------

def genre_tagger(silver: DataFrame, features: int = 1 << 18) -> tuple:
    """Train a genre model on overviews; return (fitted pipeline, genre names by label).

    Each (film, genre) pair is one training row, so a film with three genres
    teaches all three.
    """
    known = (silver.filter(F.col("overview").isNotNull())
             .select("id", "overview", F.explode(usable_elements("genres", True)).alias("genre"))
             .withColumn("tokens", words("overview")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=1.0),
    ])
    model = pipeline.fit(known)
    return model, model.stages[0].labels


def suggest_genres(model, labels: list[str], films: DataFrame, top: int = 3) -> DataFrame:
    """Top ``top`` genres by posterior for each film, with the best posterior."""
    scored = model.stages[3].transform(
        model.stages[2].transform(model.stages[1].transform(
            films.withColumn("tokens", words(F.coalesce("overview", F.lit("")))))))
    probs = vector_to_array("probability")
    ranked = F.slice(F.array_sort(
        F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("i")))), 1, top)
    names = F.array(*[F.lit(n) for n in labels])
    return scored.select(
        "id", "title",
        F.transform(ranked, lambda s: F.element_at(names, s["i"] + 1)).alias("suggested_genres"),
        F.array_max(probs).alias("confidence"))


def genre_tags_for_untagged(silver: DataFrame, top: int = 3) -> DataFrame:
    """Suggested genres for every film whose genre list is empty or missing."""
    model, labels = genre_tagger(silver)
    untagged = silver.filter(F.coalesce(F.size(usable_elements("genres")), F.lit(0)) == 0) \
        .withColumn("overview", F.coalesce("overview", F.lit("")))
    return suggest_genres(model, labels, untagged, top)


# --- clustering ------------------------------------------------------------------

CLUSTER_FEATURES = ["f_budget", "f_revenue", "f_runtime", "f_year", "f_vote", "f_votes"]


def cluster_features(silver: DataFrame) -> DataFrame:
    films = silver.select(
        "id",
        F.log1p(F.col("budget").cast("double")).alias("f_budget"),
        F.log1p(F.col("revenue").cast("double")).alias("f_revenue"),
        F.col("runtime").cast("double").alias("f_runtime"),
        F.col("year").cast("double").alias("f_year"),
        F.col("average_vote").cast("double").alias("f_vote"),
        F.log1p(F.col("total_votes").cast("double")).alias("f_votes"))
    return films.dropna()


def _sq_dist(cols: list[str], center: list[float]) -> Column:
    return reduce(lambda a, b: a + b,
                  [(F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(cols, center)])


def _assign(df: DataFrame, cols: list[str], centers: list[list[float]]) -> DataFrame:
    dists = F.array(*[F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("k"))
                      for i, c in enumerate(centers)])
    return df.withColumn("cluster", F.array_min(dists)["k"])


def feature_clusters(silver: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster films into ``k`` groups of similar standardised features.

    Spark ML's k-means gives the start; Lloyd rounds (assign to the nearest
    mean, recompute means) then run until no film moves, so every film is at
    least as close to its own cluster's mean as to any other.  A cluster that
    empties is re-seeded at the film farthest from its mean, while fewer
    clusters than ``min(k, distinct films)`` are in use.
    """
    ensure_checkpointing(silver.sparkSession)
    films = cluster_features(silver)
    assembled = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw").transform(films)
    scaled = StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    zcols = [f"z{i}" for i in range(len(CLUSTER_FEATURES))]
    arr = vector_to_array("z")
    points = scaled.select("id", *[arr[i].alias(c) for i, c in enumerate(zcols)]).checkpoint()
    distinct = points.select(*zcols).distinct().limit(k).count()
    target = min(k, distinct)
    if target == 0:
        return points.select("id", F.lit(0).alias("cluster"))
    km = KMeans(k=target, seed=seed, maxIter=100, tol=0.0, featuresCol="v",
                predictionCol="cluster")
    model = km.fit(VectorAssembler(inputCols=zcols, outputCol="v").transform(points))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(points, zcols, centers).checkpoint()
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]) \
            .orderBy("cluster").collect()
        centers = [[float(m[c]) for c in zcols] for m in means]
        if len(centers) < target:
            far = (assigned.withColumn("_d", _sq_dist_to_own(zcols, means))
                   .orderBy(F.col("_d").desc(), "id").select(*zcols).first())
            centers.append([float(far[c]) for c in zcols])
        new = _assign(points, zcols, centers).checkpoint()
        moved = (new.join(assigned.select("id", F.col("cluster").alias("_old")), "id")
                 .filter(F.col("cluster") != F.col("_old")).limit(1).count())
        assigned = new
        if moved == 0 and len(centers) == target:
            break
    return assigned.select("id", F.col("cluster").cast("int").alias("cluster"))


def _sq_dist_to_own(cols: list[str], means) -> Column:
    expr = None
    for m in means:
        d = _sq_dist(cols, [float(m[c]) for c in cols])
        expr = (F.when(F.col("cluster") == m["cluster"], d) if expr is None
                else expr.when(F.col("cluster") == m["cluster"], d))
    return expr
