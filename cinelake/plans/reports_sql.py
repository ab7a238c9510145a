"""DuckDB SQL stating what each Silver report returns (see :mod:`cinelake.plans.reports`)."""

from __future__ import annotations

from cinelake.plans.silver_sql import round_half_up, with_silver

_COUNTRIES = """countries AS (
  SELECT country, id, year, budget, revenue
  FROM (SELECT unnest(production_countries) AS country, id, year, budget, revenue FROM silver)
  WHERE country IS NOT NULL AND country <> ''
)"""
_GENRES = """genre_rows AS (
  SELECT genre, id, year, budget, revenue
  FROM (SELECT unnest(genres) AS genre, id, year, budget, revenue FROM silver)
  WHERE genre IS NOT NULL AND genre <> ''
)"""
_DISTINCT_GENRES = """film_genres AS (
  SELECT DISTINCT genre, id FROM genre_rows
)"""

TOP_COUNTRIES_BY_COUNT_SQL = with_silver(f"""WITH {_COUNTRIES}
SELECT country, count(*) AS count FROM countries GROUP BY country
ORDER BY count DESC, country LIMIT 10""")

TOP_FILMS_BY_BUDGET_SQL = with_silver("""SELECT title, budget, revenue, profit_percentage
FROM silver ORDER BY budget DESC NULLS LAST, id LIMIT 10""")

TOP_FILMS_BY_REVENUE_SQL = with_silver("""SELECT title, budget, revenue, profit_percentage
FROM silver ORDER BY revenue DESC NULLS LAST, id LIMIT 10""")

RELEASES_BY_MONTH_SQL = with_silver("""SELECT month_name, count(*) AS count FROM silver
GROUP BY month_name ORDER BY count DESC, month_name""")

TOP_GENRE_SHARE_SQL = with_silver(f"""WITH {_GENRES},
top AS (SELECT genre, count(*) AS count FROM genre_rows GROUP BY genre
        ORDER BY count DESC, genre LIMIT 5)
SELECT genre, count, {round_half_up('count / sum(count) OVER () * 100')} AS share_pct
FROM top ORDER BY count DESC, genre""")

GENRE_COUNT_BY_YEAR_SQL = with_silver(f"""WITH {_GENRES}
SELECT year, count(*) AS count FROM genre_rows WHERE genre = 'Drama'
GROUP BY year ORDER BY year""")

_TOTALS = """CAST(sum(budget) AS BIGINT) AS total_budget,
       CAST(sum(revenue) AS BIGINT) AS total_revenue"""
_RETURN = ("total_revenue - total_budget AS profit, "
           "(total_revenue - total_budget) / nullif(total_budget, 0) * 100 AS profit_percentage")

COUNTRY_TOTALS_SQL = f"""country_totals AS (
  SELECT country, total_budget, total_revenue, {_RETURN}, total_movies
  FROM (SELECT country, {_TOTALS}, count(id) AS total_movies FROM countries GROUP BY country)
)"""

COUNTRY_PROFITABILITY_SQL = with_silver(f"""WITH {_COUNTRIES}, {COUNTRY_TOTALS_SQL}
SELECT * FROM country_totals ORDER BY profit_percentage DESC NULLS LAST, country LIMIT 10""")

COUNTRY_FILMS_BY_YEAR_SQL = with_silver(f"""WITH {_COUNTRIES}
SELECT country, year, count(*) AS films FROM countries GROUP BY country, year""")

GENRE_PROFITABILITY_SQL = with_silver(f"""WITH {_GENRES}
SELECT genre, total_budget, total_revenue, {_RETURN}, total_movies
FROM (SELECT genre, {_TOTALS}, count(*) AS total_movies FROM genre_rows GROUP BY genre)""")

YEARLY_FINANCIAL_TOTALS_SQL = with_silver(f"""SELECT year, films, total_budget, total_revenue,
       {_RETURN}
FROM (SELECT year, count(*) AS films, {_TOTALS} FROM silver GROUP BY year) ORDER BY year""")

RELEASES_BY_YEAR_MONTH_SQL = with_silver("""SELECT year, month, month_name, count(*) AS count
FROM (SELECT year, CAST(month(release_date) AS INTEGER) AS month, month_name FROM silver)
GROUP BY year, month, month_name ORDER BY year, month""")

TOP_FILMS_PER_GENRE_BY_REVENUE_SQL = with_silver(f"""WITH {_GENRES}, {_DISTINCT_GENRES}
SELECT genre, CAST(rank AS INTEGER) AS rank, id, title, revenue FROM (
  SELECT g.genre, s.id, s.title, s.revenue,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.revenue DESC NULLS LAST, s.id) AS rank
  FROM film_genres g JOIN silver s USING (id))
WHERE rank <= 3""")

COPRODUCTION_COUNTRY_PAIRS_SQL = with_silver(f"""WITH {_COUNTRIES},
d AS (SELECT DISTINCT id, country FROM countries)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS films
FROM d a JOIN d b ON a.id = b.id AND a.country < b.country
GROUP BY a.country, b.country""")

GENRE_PAIR_COUNTS_SQL = with_silver(f"""WITH {_GENRES}, {_DISTINCT_GENRES}
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS films
FROM film_genres a JOIN film_genres b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre""")

TOP_SPOKEN_LANGUAGES_SQL = with_silver("""SELECT language, count(*) AS count
FROM (SELECT unnest(spoken_languages) AS language FROM silver)
WHERE language IS NOT NULL AND language <> ''
GROUP BY language ORDER BY count DESC, language LIMIT 10""")

RUNTIME_DISTRIBUTION_SQL = with_silver("""SELECT CAST(floor(runtime / 30) * 30 AS INTEGER) AS band_start,
       count(*) AS films
FROM silver GROUP BY band_start ORDER BY band_start NULLS FIRST""")

GENRE_RATING_SUMMARY_SQL = with_silver(f"""WITH {_GENRES}, {_DISTINCT_GENRES},
r AS (SELECT g.genre, s.average_vote, s.total_votes,
             s.total_votes > 0 AND s.average_vote IS NOT NULL AS rated
      FROM film_genres g JOIN silver s USING (id))
SELECT genre, count(*) AS films, count(*) FILTER (WHERE rated) AS rated_films,
       avg(CAST(average_vote AS DOUBLE)) FILTER (WHERE rated) AS mean_vote,
       sum(CAST(average_vote AS DOUBLE) * CAST(total_votes AS DOUBLE)) FILTER (WHERE rated)
         / sum(CAST(total_votes AS DOUBLE)) FILTER (WHERE rated) AS weighted_vote
FROM r GROUP BY genre""")

TOP_COUNTRY_SHARE_SQL = with_silver(f"""WITH {_COUNTRIES},
top AS (SELECT country, count(*) AS count FROM countries GROUP BY country
        ORDER BY count DESC, country LIMIT 10)
SELECT country, count, {round_half_up('count / sum(count) OVER () * 100')} AS share_pct
FROM top ORDER BY count DESC, country""")

COUNTRY_PROFITABILITY_WITH_CODES_SQL = with_silver(f"""WITH {_COUNTRIES}, {COUNTRY_TOTALS_SQL}
SELECT t.country, l.iso_3166_1, t.total_budget, t.total_revenue, t.profit,
       t.profit_percentage, t.total_movies
FROM country_totals t LEFT JOIN country_list l ON l.english_name = t.country""")

BUDGET_COVERAGE_BY_YEAR_SQL = with_silver(f"""SELECT year, films, with_budget, with_revenue,
       with_both, {round_half_up('with_budget / films * 100')} AS budget_coverage_pct
FROM (SELECT year, count(*) AS films, count(*) FILTER (WHERE budget > 0) AS with_budget,
             count(*) FILTER (WHERE revenue > 0) AS with_revenue,
             count(*) FILTER (WHERE budget > 0 AND revenue > 0) AS with_both
      FROM silver GROUP BY year)
ORDER BY year""")

GENRE_BY_DECADE_MATRIX_SQL = with_silver(f"""WITH {_GENRES}
SELECT genre,
  count(*) FILTER (WHERE year BETWEEN 1970 AND 1979) AS d1970,
  count(*) FILTER (WHERE year BETWEEN 1980 AND 1989) AS d1980,
  count(*) FILTER (WHERE year BETWEEN 1990 AND 1999) AS d1990,
  count(*) FILTER (WHERE year BETWEEN 2000 AND 2009) AS d2000,
  count(*) FILTER (WHERE year BETWEEN 2010 AND 2019) AS d2010,
  count(*) FILTER (WHERE year BETWEEN 2020 AND 2029) AS d2020
FROM genre_rows GROUP BY genre""")

COUNTRY_YEAR_BUDGET_ROLLUP_SQL = with_silver(f"""WITH {_COUNTRIES}
SELECT CASE WHEN grouping(country) = 1 THEN 'all'
            WHEN grouping(year) = 1 THEN 'country' ELSE 'country_year' END AS level,
       country, year, CAST(sum(budget) AS BIGINT) AS total_budget, count(*) AS films
FROM countries GROUP BY ROLLUP (country, year)""")

GENRE_COUNT_YOY_CHANGE_SQL = with_silver(f"""WITH {_GENRES},
c AS (SELECT year, count(*) AS count FROM genre_rows WHERE genre = 'Drama' GROUP BY year),
span AS (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year FROM c),
f AS (SELECT s.year, coalesce(c.count, 0) AS count FROM span s LEFT JOIN c USING (year)),
l AS (SELECT year, count, lag(count) OVER (ORDER BY year) AS prev FROM f)
SELECT year, count, count - prev AS change,
       {round_half_up('(count - prev) / nullif(prev, 0) * 100')} AS change_pct
FROM l ORDER BY year""")

GENRE_ROLLING_THREE_YEAR_SQL = with_silver(f"""WITH {_GENRES},
c AS (SELECT genre, year, count(*) AS count FROM genre_rows GROUP BY genre, year),
span AS (SELECT genre, CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year
         FROM c GROUP BY genre),
f AS (SELECT s.genre, s.year, coalesce(c.count, 0) AS count
      FROM span s LEFT JOIN c USING (genre, year))
SELECT genre, year, count,
       CAST(sum(count) OVER (PARTITION BY genre ORDER BY year
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3
FROM f""")

TOP_FILMS_BY_VOTES_SQL = with_silver("""SELECT id, title, total_votes, average_vote FROM silver
ORDER BY total_votes DESC NULLS LAST, id LIMIT 10""")

TOP_FILMS_BY_PROFIT_PERCENTAGE_SQL = with_silver("""SELECT id, title, budget, revenue,
       profit_percentage
FROM silver WHERE budget > 0 AND revenue > 0
ORDER BY profit_percentage DESC, id LIMIT 10""")

FILMS_BY_STATUS_SQL = with_silver("""SELECT status, count(*) AS films FROM silver
GROUP BY status ORDER BY films DESC, status NULLS FIRST""")

OVERVIEW_TOP_WORDS_SQL = with_silver("""WITH w AS (
  SELECT id, lower(word) AS word
  FROM (SELECT id, unnest(regexp_extract_all(overview, '\\p{L}+')) AS word
        FROM silver WHERE overview IS NOT NULL)
)
SELECT word, count(*) AS count, count(DISTINCT id) AS films
FROM w GROUP BY word ORDER BY count DESC, word LIMIT 100""")

COPRODUCTION_COMPONENTS_SQL = with_silver(f"""WITH RECURSIVE {_COUNTRIES},
d AS (SELECT DISTINCT id, country FROM countries),
edges AS (SELECT a.country AS a, b.country AS b FROM d a JOIN d b
          ON a.id = b.id AND a.country <> b.country),
nodes AS (SELECT DISTINCT country FROM d),
reach(node, other) AS (
  SELECT country, country FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS country, component, count(*) OVER (PARTITION BY component) AS size
FROM comp""")
