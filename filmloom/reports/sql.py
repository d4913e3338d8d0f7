"""DuckDB reference SQL that the tests use to verify the report queries."""

from itertools import combinations

from filmloom.functions.sql import (
    CATALOG_SQL,
    LATEST_CREDITS_SQL,
    distinct_names,
    stripped_names,
    round_two_decimals,
)

_FILMS_CTE = f"""
WITH films AS (
    SELECT *, revenue_musd - budget_musd AS profit_musd,
        if(budget_musd > 0, profit_musd / budget_musd * 100, NULL) AS roi_percent,
        if(belongs_to_collection IS NULL, 'Standalone', 'Franchise') AS type, year(release_date)::INT AS year
    FROM ({CATALOG_SQL})
),
money_points AS (SELECT * FROM films WHERE profit_musd IS NOT NULL),
rating_points AS (SELECT * FROM films WHERE popularity + vote_average + vote_count IS NOT NULL),
genre_films AS (SELECT *, unnest({distinct_names("genres")}) AS genre FROM films),
director_films AS (SELECT * EXCLUDE (director), unnest({distinct_names("director")}) AS director FROM films)
"""

SUMMARY_STATISTICS_SQL = f"""{_FILMS_CTE}
SELECT count(*) AS total_movies,
    coalesce(min(release_date)::TIMESTAMP || ' to ' || max(release_date)::TIMESTAMP, 'NaT to NaT') AS date_range,
    coalesce(sum(revenue_musd), 0) AS total_revenue_musd, coalesce(sum(budget_musd), 0) AS total_budget_musd,
    avg(revenue_musd) AS avg_revenue_musd, avg(budget_musd) AS avg_budget_musd,
    avg(vote_average) AS avg_rating, avg(popularity) AS avg_popularity,
    (SELECT count(DISTINCT g) FROM (SELECT unnest(string_split(genres, '|')) AS g FROM films)) AS unique_genres,
    count(*) FILTER (type = 'Franchise') AS franchise_movies, count(*) FILTER (type = 'Standalone') AS standalone_movies
FROM films
"""

NAME_INDEX_SQL = f"""
SELECT id, list_name, generate_subscripts(names, 1)::INT AS place, unnest(names) AS name FROM (
    SELECT id, list_name, {stripped_names("cell")} AS names FROM film_catalog
    UNPIVOT (cell FOR list_name IN (
        genres, production_companies, production_countries, spoken_languages, cast_names, director))
)
"""

PROFIT_AND_ROI_SQL = f"""{_FILMS_CTE}
SELECT id, title, budget_musd, revenue_musd, profit_musd, roi_percent, type FROM films
"""

_RANKINGS = (
    ("highest_revenue", "revenue_musd", "DESC", "true"),
    ("lowest_revenue", "revenue_musd", "ASC", "revenue_musd > 0"),
    ("highest_budget", "budget_musd", "DESC", "true"),
    ("lowest_budget", "budget_musd", "ASC", "budget_musd > 0"),
    ("highest_profit", "profit_musd", "DESC", "true"),
    ("lowest_profit", "profit_musd", "ASC", "true"),
    ("highest_roi", "roi_percent", "DESC", "budget_musd >= 10"),
    ("lowest_roi", "roi_percent", "ASC", "budget_musd >= 10"),
    ("most_voted", "vote_count", "DESC", "true"),
    ("highest_rated", "vote_average", "DESC", "vote_count >= 10"),
    ("lowest_rated", "vote_average", "ASC", "vote_count >= 10"),
    ("most_popular", "popularity", "DESC", "true"),
)

BEST_AND_WORST_SQL = _FILMS_CTE + "UNION ALL".join(f"""
    SELECT '{category}' AS category, (row_number() OVER (ORDER BY {measure} {direction}, id))::INT AS place, id, title,
        release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
    FROM films WHERE {measure} IS NOT NULL AND {condition} QUALIFY place <= 10
    """ for category, measure, direction, condition in _RANKINGS)

LONGEST_FILMS_SQL = f"""{_FILMS_CTE}
SELECT (row_number() OVER (ORDER BY runtime DESC, id))::INT AS place, id, title, runtime, vote_count
FROM films WHERE vote_count >= 100 AND runtime IS NOT NULL QUALIFY place <= 10
"""

BEST_RATED_PER_DECADE_SQL = f"""{_FILMS_CTE},
rated AS (
    SELECT *, (vote_count * vote_average + 100 * avg(vote_average) OVER ()) / (vote_count + 100) AS weighted_rating
    FROM films WHERE vote_count > 0 AND vote_average BETWEEN 0 AND 10
)
SELECT year // 10 * 10 AS decade,
    (row_number() OVER (PARTITION BY decade ORDER BY weighted_rating DESC, id))::INT AS place,
    id, title, vote_average, vote_count, weighted_rating
FROM rated WHERE year IS NOT NULL QUALIFY place <= 10
"""

FRANCHISE_VS_STANDALONE_SQL = f"""{_FILMS_CTE}
SELECT type, {round_two_decimals("avg(revenue_musd)")} AS revenue_musd, {round_two_decimals("median(roi_percent)")} AS roi_percent,
    {round_two_decimals("avg(budget_musd)")} AS budget_musd, {round_two_decimals("avg(popularity)")} AS popularity,
    {round_two_decimals("avg(vote_average)")} AS vote_average, count(*) AS movie_count
FROM films GROUP BY type
"""

FRANCHISE_METRICS_SQL = f"""
SELECT type, metric, value FROM ({FRANCHISE_VS_STANDALONE_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (revenue_musd, budget_musd, popularity, vote_average))
"""

_REVENUE_ORDER = "round(coalesce(sum(revenue_musd), 0), 6) DESC"

TOP_FRANCHISES_SQL = f"""{_FILMS_CTE}
SELECT (row_number() OVER (ORDER BY {_REVENUE_ORDER}, belongs_to_collection))::INT AS place,
    belongs_to_collection AS franchise, count(*) AS movie_count,
    {round_two_decimals("coalesce(sum(budget_musd), 0)")} AS total_budget_musd,
    {round_two_decimals("avg(budget_musd)")} AS mean_budget_musd,
    {round_two_decimals("coalesce(sum(revenue_musd), 0)")} AS total_revenue_musd,
    {round_two_decimals("avg(revenue_musd)")} AS mean_revenue_musd, {round_two_decimals("avg(vote_average)")} AS mean_rating
FROM films WHERE type = 'Franchise' GROUP BY belongs_to_collection QUALIFY place <= 10
"""

INSTALLMENTS_SQL = f"""{_FILMS_CTE}
SELECT id, belongs_to_collection AS franchise, (row_number() OVER series)::INT AS installment,
    (release_date - lag(release_date) OVER series)::INT AS days_since_previous,
    vote_average - lag(vote_average) OVER series AS rating_change,
    revenue_musd / lag(if(revenue_musd > 0, revenue_musd, NULL)) OVER series AS revenue_vs_previous,
    revenue_musd / first_value(if(revenue_musd > 0, revenue_musd, NULL)) OVER series AS revenue_vs_first
FROM films WHERE type = 'Franchise' AND release_date IS NOT NULL
WINDOW series AS (PARTITION BY belongs_to_collection ORDER BY release_date, id)
"""

SEQUEL_CONTINUITY_SQL = f"""{_FILMS_CTE},
teams AS (
    SELECT *, {distinct_names("cast_names")} AS actors, {distinct_names("director")} AS directors
    FROM films WHERE type = 'Franchise' AND release_date IS NOT NULL
), sequels AS (
    SELECT *, lag(teams) OVER (PARTITION BY belongs_to_collection ORDER BY release_date, id) AS previous FROM teams
)
SELECT len(list_intersect(actors, previous.actors))::INT AS returning_actors,
    list_has_any(directors, previous.directors) AS director_returned, count(*) AS sequel_count,
    avg(vote_average - previous.vote_average) AS mean_rating_change,
    avg((revenue_musd > previous.revenue_musd)::INT) AS outgrossed_share
FROM sequels WHERE previous.id IS NOT NULL GROUP BY ALL
"""

TOP_DIRECTORS_SQL = f"""{_FILMS_CTE}
SELECT (row_number() OVER (ORDER BY {_REVENUE_ORDER}, name))::INT AS place, name AS director, count(*) AS movie_count,
    {round_two_decimals("coalesce(sum(revenue_musd), 0)")} AS total_revenue_musd,
    {round_two_decimals("avg(vote_average)")} AS mean_rating
FROM (SELECT *, unnest({stripped_names("director")}) AS name FROM films) GROUP BY name QUALIFY place <= 10
"""

DIRECTOR_TRACK_RECORD_SQL = f"""{_FILMS_CTE}
SELECT film.id, film.director, count(earlier.id) AS prior_movies,
    coalesce(sum(earlier.revenue_musd), 0) AS prior_revenue_musd, avg(earlier.vote_average) AS prior_mean_rating,
    min(film.release_date - earlier.release_date)::INT AS days_since_last
FROM director_films film
LEFT JOIN director_films earlier ON earlier.director = film.director AND earlier.release_date < film.release_date
WHERE film.release_date IS NOT NULL GROUP BY ALL
"""

PARTNERSHIPS_SQL = f"""{_FILMS_CTE},
casts AS (SELECT *, {distinct_names("cast_names")} AS actors FROM director_films),
pairs AS (
    SELECT director, actor FROM (SELECT director, unnest(actors) AS actor FROM casts)
    WHERE director != actor GROUP BY ALL HAVING count(*) >= 2
)
SELECT director, actor, count(*) FILTER (together) AS movie_count,
    coalesce(sum(revenue_musd) FILTER (together), 0) AS total_revenue_musd,
    avg(vote_average) FILTER (together) AS mean_rating, avg(together::INT) AS director_share,
    avg(vote_average) FILTER (NOT together) AS mean_rating_apart
FROM (SELECT *, list_contains(actors, actor) AS together FROM pairs JOIN casts USING (director)) GROUP BY ALL
"""

ACTOR_SCORECARD_SQL = f"""{_FILMS_CTE},
roles AS (
    SELECT film_id AS id, member.id AS person_id, member.name, billing FROM (
        SELECT film_id, unnest(cast_members) AS member, generate_subscripts(cast_members, 1) AS billing
        FROM ({LATEST_CREDITS_SQL})
    ) WHERE person_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY film_id, person_id ORDER BY billing) = 1
)
SELECT person_id, first(name ORDER BY revenue_musd DESC NULLS LAST, id) AS name, count(*) AS movie_count,
    count(*) FILTER (billing <= 5) AS top_billed_count, coalesce(sum(revenue_musd), 0) AS total_revenue_musd,
    avg(vote_average) AS mean_rating, min(release_date) AS first_release, max(release_date) AS last_release,
    first(id ORDER BY revenue_musd DESC NULLS LAST, id) AS best_film_id
FROM roles JOIN films USING (id) GROUP BY person_id
"""

YEARLY_BOX_OFFICE_SQL = f"""{_FILMS_CTE}
SELECT year, avg(budget_musd) AS avg_budget, sum(budget_musd) AS total_budget,
    avg(revenue_musd) AS avg_revenue, sum(revenue_musd) AS total_revenue
FROM money_points WHERE year IS NOT NULL GROUP BY year
"""

GENRE_YEAR_LEADERS_SQL = f"""{_FILMS_CTE}
SELECT genre, year, (row_number() OVER (market ORDER BY revenue_musd DESC, id))::INT AS place, id, title, revenue_musd,
    count(*) OVER market AS movie_count, revenue_musd / sum(revenue_musd) OVER market AS revenue_share
FROM genre_films WHERE year IS NOT NULL AND revenue_musd > 0
WINDOW market AS (PARTITION BY genre, year) QUALIFY place <= 3
"""

GENRE_YEARLY_GROWTH_SQL = f"""{_FILMS_CTE},
earners AS (SELECT * FROM genre_films WHERE year IS NOT NULL AND revenue_musd > 0),
years AS (SELECT genre, unnest(generate_series(min(year), max(year)))::INT AS year FROM earners GROUP BY genre),
totals AS (
    SELECT genre, year, count(id) AS movie_count, coalesce(sum(revenue_musd), 0) AS total
    FROM years LEFT JOIN earners USING (genre, year) GROUP BY ALL
)
SELECT genre, year, movie_count, total AS total_revenue_musd,
    (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS growth_percent,
    avg(total) OVER (w ROWS 4 PRECEDING) AS moving_avg_musd, sum(total) OVER w AS cumulative_revenue_musd
FROM totals WINDOW w AS (PARTITION BY genre ORDER BY year)
"""

COMPANY_MARKET_SHARE_SQL = f"""{_FILMS_CTE},
portions AS (
    SELECT year, unnest(companies) AS company, revenue_musd / len(companies) AS portion
    FROM (SELECT *, {distinct_names("production_companies")} AS companies FROM films)
    WHERE year IS NOT NULL AND revenue_musd > 0
), shares AS (
    SELECT year, company, count(*) AS movie_count, sum(portion) AS credited_revenue_musd,
        sum(portion) / sum(sum(portion)) OVER (PARTITION BY year) AS market_share
    FROM portions GROUP BY year, company
)
SELECT shares.*, earlier.market_share AS previous_share
FROM shares LEFT JOIN shares earlier ON earlier.company = shares.company AND earlier.year = shares.year - 1
"""

RELEASE_COMPETITION_SQL = f"""{_FILMS_CTE}
SELECT film.id, film.genre, count(*) FILTER (other.id != film.id) AS rivals,
    count(*) FILTER (other.id != film.id AND other.release_date = film.release_date) AS same_day_rivals,
    max(film.revenue_musd) FILTER (film.revenue_musd > 0)
        / sum(other.revenue_musd) FILTER (other.revenue_musd > 0) AS revenue_share
FROM genre_films film JOIN genre_films other
    ON film.genre = other.genre AND other.release_date BETWEEN film.release_date - 14 AND film.release_date + 14
GROUP BY film.id, film.genre
"""

MARKET_ROLLUP_SQL = f"""{_FILMS_CTE},
listed AS (
    SELECT *, {distinct_names("genres")} AS genre_list, {distinct_names("production_countries")} AS country_list
    FROM films
)
SELECT genre, country, decade, count(*) AS movie_count, coalesce(sum(revenue_musd), 0) AS total_revenue_musd,
    avg(vote_average) AS mean_rating
FROM listed,
    unnest(list_distinct(if(genre_list = [], ['(unknown)'], genre_list) || ['(all)'])) g(genre),
    unnest(list_distinct(if(country_list = [], ['(unknown)'], country_list) || ['(all)'])) c(country),
    unnest([coalesce((year // 10 * 10)::TEXT, '(unknown)'), '(all)']) d(decade)
GROUP BY ALL
"""

ROI_BY_GENRE_SQL = f"""{_FILMS_CTE}
SELECT (row_number() OVER (ORDER BY avg(roi_percent), genre))::INT AS place, genre,
    avg(roi_percent) AS mean_roi_percent, count(*) AS movie_count, mean_roi_percent < 0 AS is_negative
FROM (SELECT unnest({stripped_names("genres")}) AS genre, roi_percent FROM films WHERE roi_percent IS NOT NULL)
GROUP BY genre
"""

ROI_BOX_PLOTS_SQL = f"""{_FILMS_CTE},
boxed AS (
    SELECT genre, roi_percent, quantile_cont(roi_percent, [0.25, 0.5, 0.75]) OVER (PARTITION BY genre) AS q,
        roi_percent BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_usual
    FROM genre_films WHERE roi_percent IS NOT NULL
)
SELECT genre, count(*) AS movie_count, q[1] AS q1, q[2] AS median_roi, q[3] AS q3,
    min(roi_percent) FILTER (is_usual) AS whisker_low, max(roi_percent) FILTER (is_usual) AS whisker_high,
    count(*) FILTER (NOT is_usual) AS outlier_count
FROM boxed GROUP BY ALL
"""

BUDGET_BAND_RETURNS_SQL = f"""{_FILMS_CTE},
banded AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY budget_musd) - 1) // count(*) OVER ())::INT AS band
    FROM films WHERE roi_percent IS NOT NULL
)
SELECT band, type, count(*) AS movie_count, min(budget_musd) AS min_budget_musd, max(budget_musd) AS max_budget_musd,
    avg((revenue_musd >= budget_musd)::INT) AS break_even_share,
    (sum(revenue_musd) - sum(budget_musd)) / sum(budget_musd) * 100 AS pooled_roi_percent
FROM banded GROUP BY ALL
"""

REVENUE_VS_BUDGET_SQL = f"""{_FILMS_CTE}
SELECT id, title, budget_musd, revenue_musd, profit_musd,
    greatest(max(budget_musd) OVER (), max(revenue_musd) OVER ()) AS line_end_musd
FROM money_points
"""

POPULARITY_VS_RATING_SQL = f"""{_FILMS_CTE}
SELECT id, title, popularity, vote_average, vote_count,
    vote_count / nullif(max(vote_count) OVER (), 0) * 300 + 50 AS marker_size
FROM rating_points
"""

TOP_LABELS_SQL = f"""{_FILMS_CTE}
SELECT chart, (row_number() OVER (PARTITION BY chart ORDER BY y DESC, id))::INT AS place, id, title[:20] AS label, x, y
FROM (
    SELECT 'revenue_vs_budget' AS chart, id, title, budget_musd AS x, revenue_musd AS y FROM money_points
    UNION ALL SELECT 'popularity_vs_rating', id, title, vote_average, popularity FROM rating_points
) QUALIFY place <= 3
"""

REVENUE_BUDGET_DENSITY_SQL = f"""{_FILMS_CTE}
SELECT floor(budget_musd / 10)::BIGINT * 10 AS budget_from, floor(revenue_musd / 10)::BIGINT * 10 AS revenue_from,
    count(*) AS movie_count, count(*) FILTER (revenue_musd > budget_musd) AS profitable_count,
    avg(profit_musd) AS mean_profit_musd, first(id ORDER BY revenue_musd DESC, id) AS top_id
FROM money_points GROUP BY ALL
"""

TREND_LINE_SQL = f"""{_FILMS_CTE},
fit AS (
    SELECT min(vote_average) AS lowest, max(vote_average) AS highest,
        if(lowest < highest, regr_slope(popularity, vote_average), NULL) AS slope,
        if(lowest < highest, regr_intercept(popularity, vote_average), NULL) AS intercept
    FROM rating_points HAVING count(*) > 0
)
SELECT point_no::INT AS point_no, lowest + (highest - lowest) * point_no / 99 AS vote_average,
    intercept + slope * vote_average AS fitted_popularity, slope, intercept
FROM (SELECT *, unnest(range(100)) AS point_no FROM fit)
"""

_MEASURES = (
    "budget_musd",
    "popularity",
    "revenue_musd",
    "runtime",
    "vote_average",
    "vote_count",
)

MEASURE_CORRELATIONS_SQL = _FILMS_CTE + "UNION ALL".join(f"""
    SELECT '{measure_a}' AS measure_a, '{measure_b}' AS measure_b, count(*) AS movie_count,
        if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
        if(pearson IS NULL, NULL, corr(rank_a, rank_b)) AS spearman
    FROM (
        SELECT *, (rank() OVER (ORDER BY a) + count(*) OVER (ORDER BY a)) / 2 AS rank_a,
            (rank() OVER (ORDER BY b) + count(*) OVER (ORDER BY b)) / 2 AS rank_b
        FROM (SELECT {measure_a} AS a, {measure_b} AS b FROM films) WHERE a + b IS NOT NULL
    )
    """ for measure_a, measure_b in combinations(_MEASURES, 2))
