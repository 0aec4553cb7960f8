"""Jobs over the clean headline table: cleaning, coverage and profile reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import clean_store, cleaning, reports
from tidings.plans.sql_parts import CLEAN_CTES, WHITESPACE_SQL
from tidings.schemas import CLEAN_COLUMNS, CLEAN_DDL
from tidings.session import new_work_dir, use_utc
from tidings.sources.files import write_clean_table
from tidings.sources.tables import read_headline_snapshots

CLEAN_STORE = "spark.tidings.cleanStore"


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean headline table that every report starts from.

    Where the session's setting ``spark.tidings.cleanStore`` names a store that
    ``extend_clean_table`` keeps, it is read from there and nothing is cleaned again.
    Otherwise it is planned lazily from the raw snapshots.
    """
    use_utc(spark)
    store = spark.conf.get(CLEAN_STORE, None)
    if not store:
        return cleaning.clean_headlines(read_headline_snapshots(spark, folder))
    if clean_store.last_run(spark, store) < 0:
        raise FileNotFoundError(f"no clean table at {store}")
    return clean_store.read_clean(spark, store).select(*CLEAN_COLUMNS)


def clean_headlines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean the whole snapshot history and write it as the clean table.

    Writes Parquet to ``target`` (a fresh folder under the shared folder when
    not given) and returns the table read back, so later steps start from
    stored data instead of re-running the cleaning.
    """
    use_utc(spark)
    target = target or new_work_dir(spark, "clean")
    write_clean_table(cleaning.clean_headlines(read_headline_snapshots(spark, folder)), target)
    return spark.read.schema(CLEAN_DDL).parquet(target)


CLEAN_HEADLINES_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean"


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean articles per topic, largest first; null topic is its own row."""
    return reports.topic_counts(clean_table(spark, folder))


TOPIC_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT topic, count(*) AS article_count
FROM clean GROUP BY topic
ORDER BY article_count DESC, topic ASC NULLS LAST"""


def title_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, shortest and longest non-empty title per topic, in code points."""
    return reports.title_length_stats(clean_table(spark, folder))


TITLE_LENGTH_STATS_SQL = f"""WITH {CLEAN_CTES},
lens AS (SELECT topic, length(nullif(title, '')) AS n FROM clean),
agg AS (
  SELECT topic, sum(n) AS total, count(n) AS cnt, CAST(min(n) AS INTEGER) AS shortest,
         CAST(max(n) AS INTEGER) AS longest
  FROM lens GROUP BY topic
)
SELECT topic,
       CASE WHEN cnt > 0 THEN ((20 * total + cnt) // (2 * cnt)) / 10.0 END AS avg_title_chars,
       shortest, longest
FROM agg
ORDER BY avg_title_chars DESC NULLS LAST, topic ASC NULLS LAST"""


def topic_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per publication date and topic, observed pairs only."""
    return reports.topic_daily_counts(clean_table(spark, folder))


TOPIC_DAILY_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT date, topic, count(*) AS article_count FROM clean
GROUP BY date, topic ORDER BY date, topic NULLS LAST"""


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per publication date, observed dates only."""
    return reports.daily_counts(clean_table(spark, folder))


DAILY_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT date, count(*) AS count FROM clean GROUP BY date ORDER BY date"""


def topic_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Topic by UTC hour of publication: one count column per hour."""
    return reports.topic_hour_matrix(clean_table(spark, folder))


TOPIC_HOUR_MATRIX_SQL = f"""WITH {CLEAN_CTES}
SELECT topic, {", ".join(f"count(*) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24))}
FROM clean WHERE topic IS NOT NULL GROUP BY topic"""


def most_active_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The non-null topic with the most clean articles."""
    return reports.most_active_topic(clean_table(spark, folder))


MOST_ACTIVE_TOPIC_SQL = f"""WITH {CLEAN_CTES}
SELECT topic FROM clean WHERE topic IS NOT NULL
GROUP BY topic ORDER BY count(*) DESC, topic ASC LIMIT 1"""


def top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten publishers with the most clean articles, names as stored."""
    return reports.top_sources(clean_table(spark, folder), n=10)


TOP_SOURCES_SQL = f"""WITH {CLEAN_CTES}
SELECT source_name, count(*) AS article_count FROM clean
GROUP BY source_name ORDER BY article_count DESC, source_name ASC NULLS LAST LIMIT 10"""


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five clean rows of title, topic and source, ordered by url."""
    return reports.preview(clean_table(spark, folder))


PREVIEW_SQL = f"""WITH {CLEAN_CTES}
SELECT title, topic, source_name FROM clean
ORDER BY url ASC NULLS LAST, title ASC NULLS LAST, topic ASC NULLS LAST,
         source_name ASC NULLS LAST LIMIT 5"""


def latest_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most recently published clean articles of each topic."""
    return reports.latest_per_topic(clean_table(spark, folder), n=100)


LATEST_PER_TOPIC_SQL = f"""WITH {CLEAN_CTES},
ranked AS (
  SELECT CAST(row_number() OVER (PARTITION BY topic ORDER BY publishedAt DESC, url ASC) AS INTEGER) AS rank, *
  FROM clean
)
SELECT * FROM ranked WHERE rank <= 100"""


def search_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean articles mentioning 'crisis' as a whole word in any text field."""
    return reports.search_articles(clean_table(spark, folder), keyword="crisis")


SEARCH_ARTICLES_SQL = f"""WITH {CLEAN_CTES}
SELECT * FROM clean
WHERE regexp_matches(lower(concat_ws(' ', title, description, content)),
                     '(^|[^\\pL\\pN_])crisis([^\\pL\\pN_]|$)')"""


def topic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's share of the day's articles."""
    return reports.topic_share_daily(clean_table(spark, folder))


TOPIC_SHARE_DAILY_SQL = f"""WITH {CLEAN_CTES},
pairs AS (SELECT date, topic, count(*) AS articles FROM clean WHERE topic IS NOT NULL GROUP BY date, topic)
SELECT date, topic, articles, articles / sum(articles) OVER (PARTITION BY date) AS share FROM pairs"""


def source_topic_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per publisher and topic, with the topic's share of the publisher."""
    return reports.source_topic_matrix(clean_table(spark, folder))


SOURCE_TOPIC_MATRIX_SQL = f"""WITH {CLEAN_CTES},
pairs AS (SELECT source_name, topic, count(*) AS article_count FROM clean GROUP BY source_name, topic)
SELECT source_name, topic, article_count,
       article_count / sum(article_count) OVER (PARTITION BY source_name) AS share
FROM pairs"""


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, publishers and active dates of each byline."""
    return reports.author_activity(clean_table(spark, folder))


AUTHOR_ACTIVITY_SQL = f"""WITH {CLEAN_CTES}
SELECT author, count(*) AS articles, count(DISTINCT source_name) AS sources,
       min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY author"""


def cross_topic_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Links returned under more than one topic."""
    return reports.cross_topic_articles(clean_table(spark, folder))


CROSS_TOPIC_ARTICLES_SQL = f"""WITH {CLEAN_CTES}
SELECT url, CAST(count(DISTINCT topic) AS INTEGER) AS n_topics,
       list_sort(list(DISTINCT topic) FILTER (WHERE topic IS NOT NULL)) AS topics,
       count(*) AS rows
FROM clean GROUP BY url HAVING count(DISTINCT topic) >= 2"""


def publisher_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One publisher name for each news site."""
    return reports.publisher_directory(clean_table(spark, folder))


PUBLISHER_DIRECTORY_SQL = f"""WITH {CLEAN_CTES},
s AS (SELECT regexp_replace(lower(regexp_extract(url, '(?s)^.*?://([^/?#:]*)', 1)), '^www\\.', '') AS host,
             nullif(trim(source_name, {WHITESPACE_SQL}), '') AS name FROM clean),
c AS (SELECT host, name, count(*) AS n FROM s WHERE host <> '' GROUP BY host, name),
k AS (SELECT host, lower(name) AS key, sum(n) AS n, arg_min(name, (-n, name)) AS name FROM c WHERE name IS NOT NULL GROUP BY host, lower(name)),
b AS (SELECT host, arg_min(name, (-n, key)) AS publisher FROM k GROUP BY host)
SELECT c.host, any_value(b.publisher) AS publisher, CAST(sum(n) AS BIGINT) AS articles,
       CAST(coalesce(sum(n) FILTER (WHERE name IS NULL), 0) AS BIGINT) AS unnamed, count(name) AS spellings
FROM c LEFT JOIN b ON b.host = c.host GROUP BY c.host"""


def repair_publishers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean table with one publisher name per site, for the publisher reports; returns it read back."""
    target = target or new_work_dir(spark, "repaired")
    clean = clean_table(spark, folder)
    write_clean_table(reports.repair_publishers(clean, reports.publisher_directory(clean)), target)
    return spark.read.schema(f"{CLEAN_DDL}, landed_source_name STRING").parquet(target)


REPAIR_PUBLISHERS_SQL = f"""WITH directory AS ({PUBLISHER_DIRECTORY_SQL}), {CLEAN_CTES},
hosts AS (SELECT *, nullif(regexp_replace(lower(regexp_extract(url, '(?s)^.*?://([^/?#:]*)', 1)), '^www\\.', ''), '') AS site FROM clean)
SELECT title, description, content, author, publishedAt, url, topic,
       CASE WHEN site IS NULL THEN nullif(trim(source_name, {WHITESPACE_SQL}), '') ELSE publisher END AS source_name,
       date, hour, month, day_of_week, source_name AS landed_source_name
FROM hosts LEFT JOIN directory ON site = host"""
