"""Properties of the layers and operators, over generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.functions.columns import parse_list_text
from cinelake.operators.dedup import latest_per_key
from cinelake.plans import profiling, reports

names = st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                       blacklist_characters="\\"), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.lists(names, max_size=4), min_size=1, max_size=6))
def test_list_text_round_trips(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "a array<string>")
    back = df.select(parse_list_text(F.to_json("a")).alias("b")).collect()
    assert [r.b for r in back] == lists


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(0, 50)),
                min_size=1, max_size=30))
def test_latest_per_key_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, u int")
    once = latest_per_key(df, ["k"], ["t", "u"])
    twice = latest_per_key(once, ["k"], ["t", "u"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len({r[0] for r in rows})


def test_layer_laws(spark, sf001):
    bronze = jobs.bronze_of(spark, sf001)
    silver = jobs.silver_of(spark, sf001)
    n = bronze.count()
    nn = profiling.non_null_counts(bronze).first().asDict()
    nu = profiling.null_counts(bronze).first().asDict()
    assert all(nn[c] + nu[c] == n for c in bronze.columns)
    assert silver.count() == silver.select("id").distinct().count()
    by_month = reports.releases_by_month(silver).agg(F.sum("count")).first()[0]
    assert by_month == silver.count()
    by_ym = reports.releases_by_year_month(silver).groupBy("month_name").agg(
        F.sum("count").alias("c")).orderBy("month_name").collect()
    months = reports.releases_by_month(silver).orderBy("month_name").collect()
    assert [(r.month_name, r.c) for r in by_ym] == [(r.month_name, r["count"]) for r in months]
    shares = reports.top_genre_share(silver).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100) < 0.05


def test_repartitioning_changes_no_result(spark, sf001):
    from cinelake.plans import silver as silver_plan
    from cinelake.sources import tables

    extracts = tables.film_extracts(spark, sf001)
    a = reports.country_profitability(silver_plan.silver_films(extracts, jobs.AS_OF))
    b = reports.country_profitability(
        silver_plan.silver_films(extracts.repartition(13, "line_no"), jobs.AS_OF))
    assert a.collect() == b.collect()


def test_empty_input_profiles(spark):
    from cinelake.plans import bronze as bronze_plan
    from cinelake.schemas import EXTRACT_ROW_SCHEMA

    empty = spark.createDataFrame([], EXTRACT_ROW_SCHEMA)
    b = bronze_plan.bronze_snapshot(empty, jobs.AS_OF)
    assert set(profiling.null_counts(b).first().asDict().values()) == {0}
    shapes = {r.layer: r.total_rows for r in profiling.table_shapes({"bronze": b}).collect()}
    assert shapes == {"bronze": 0}


def test_repeated_upsert_changes_nothing(spark, sf001):
    import tempfile

    from cinelake.plans import audits, landing, merge
    from cinelake.plans import silver as silver_plan
    from cinelake.sources import tables

    table = tempfile.mkdtemp(prefix="silver-")
    base = silver_plan.silver_films_with_time(tables.film_extracts(spark, sf001), jobs.AS_OF)
    merge.write_base(spark, table, base)
    updates = audits.detail_as_silver(landing.latest_detail_per_film(
        landing.parse_detail_bodies(tables.detail_responses(spark, sf001))))
    first = spark.read.parquet(merge.merge_into_silver(spark, table, updates))
    second = spark.read.parquet(merge.merge_into_silver(spark, table, updates))
    assert sorted(first.collect(), key=lambda r: r.id) == sorted(second.collect(),
                                                                 key=lambda r: r.id)


def test_both_newest_copy_strategies_agree(spark, odd):
    from cinelake.plans import silver as silver_plan
    from cinelake.sources import tables

    extracts = tables.film_extracts(spark, odd)
    a = silver_plan.silver_films(extracts, jobs.AS_OF)
    b = silver_plan.silver_films(extracts, jobs.AS_OF, whole_rows=True)
    assert sorted(a.collect(), key=lambda r: r.id) == sorted(b.collect(), key=lambda r: r.id)


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        a = sorted(jobs.silver_of(spark, odd).collect(), key=lambda r: r.id)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        b = sorted(jobs.silver_of(spark, odd).collect(), key=lambda r: r.id)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert a == b
