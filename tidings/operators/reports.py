"""Coverage reports over the clean headline table.

Every report is a grouped aggregation. Spark aggregates partially on each
task before the exchange, so a topic or publisher holding a large share of
rows is reduced to one row per task before it is shuffled. Sorted outputs
are small (one row per group) and are sorted last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidings.functions.text import code_points, strip_whitespace


def topic_counts(clean: DataFrame, drop_null: bool = False) -> DataFrame:
    """``topic, article_count``, largest first; ties by topic, null last."""
    df = clean.filter(F.col("topic").isNotNull()) if drop_null else clean
    return (
        df.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.desc("article_count"), F.asc_nulls_last("topic"))
    )


def add_title_length(df: DataFrame) -> DataFrame:
    """Adds ``title_length``: code points of the title, null when empty."""
    return df.withColumn("title_length", code_points(F.col("title")))


def title_length_stats(clean: DataFrame) -> DataFrame:
    """``topic, avg_title_chars, shortest, longest`` of non-empty titles.

    Lengths count code points. The mean is rounded to one decimal with
    halves away from zero, computed exactly from the integer sum and count.
    """
    agg = add_title_length(clean).select("topic", F.col("title_length").alias("n")).groupBy("topic").agg(
        F.sum("n").alias("total"),
        F.count("n").alias("cnt"),
        F.min("n").cast("int").alias("shortest"),
        F.max("n").cast("int").alias("longest"),
    )
    tenths = F.expr("(20 * total + cnt) div (2 * cnt)")
    avg = F.when(F.col("cnt") > 0, tenths / F.lit(10.0))
    return agg.select(
        "topic", avg.alias("avg_title_chars"), "shortest", "longest"
    ).orderBy(F.desc_nulls_last("avg_title_chars"), F.asc_nulls_last("topic"))


def topic_daily_counts(clean: DataFrame) -> DataFrame:
    """``date, topic, article_count`` for the observed pairs."""
    return (
        clean.groupBy("date", "topic")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.asc("date"), F.asc_nulls_last("topic"))
    )


def daily_counts(clean: DataFrame) -> DataFrame:
    """``date, count`` for the observed dates."""
    return clean.groupBy("date").agg(F.count(F.lit(1)).alias("count")).orderBy("date")


def topic_hour_matrix(clean: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """One row per non-null topic, one count column ``hNN`` per hour of day.

    One aggregation of conditional counts: no pivot pass, and empty cells
    are 0 by construction.
    """
    hours = list(range(24)) if hours is None else hours
    h = F.col("hour")
    cells = [F.count_if(h == F.lit(x)).alias(f"h{x:02d}") for x in hours]
    return clean.filter(F.col("topic").isNotNull()).groupBy("topic").agg(*cells)


def most_active_topic(clean: DataFrame) -> DataFrame:
    """The non-null topic with the most rows; ties go to the least topic."""
    return (
        clean.filter(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("topic"))
        .limit(1)
        .select("topic")
    )


def top_sources(clean: DataFrame, n: int = 10, drop_null: bool = False) -> DataFrame:
    """``source_name, article_count`` of the ``n`` busiest publishers, names as stored."""
    df = clean.filter(F.col("source_name").isNotNull()) if drop_null else clean
    return (
        df.groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.desc("article_count"), F.asc_nulls_last("source_name"))
        .limit(n)
    )


def corpus_summary(clean: DataFrame) -> DataFrame:
    """One row: ``total_articles, unique_sources, first_date, last_date``.

    The distinct publisher count is exact: rows are first reduced per
    publisher (combined map-side), then counted.
    """
    per_source = clean.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    return per_source.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_articles"),
        F.count("source_name").alias("unique_sources"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )


def preview(clean: DataFrame, columns: list[str] | None = None, n: int = 5,
            order_by: str = "url") -> DataFrame:
    """The first ``n`` rows of ``columns`` under a stated order (ascending, nulls last)."""
    columns = columns or ["title", "topic", "source_name"]
    keys = [order_by] + [c for c in columns if c != order_by]
    return clean.orderBy(*[F.asc_nulls_last(c) for c in keys]).limit(n).select(*columns)


def latest_per_topic(clean: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently published rows of each topic, with their rank.

    The filter on ``row_number`` lets Spark cut every task's rows to ``n`` per
    topic before the exchange, so a topic with most of the rows is never
    gathered whole on one task.
    """
    w = Window.partitionBy("topic").orderBy(F.desc("publishedAt"), F.asc("url"))
    ranked = clean.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("rank", *clean.columns)


def keyword_pattern(keyword: str) -> str:
    """Java regex for ``keyword`` as a whole word, any case: no letter, digit or
    underscore of any script may touch it on either side."""
    quoted = "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return f"(?iu)(?<![\\p{{L}}\\p{{N}}_]){quoted}(?![\\p{{L}}\\p{{N}}_])"


def search_articles(clean: DataFrame, keyword: str = "crisis",
                    language: str | None = None) -> DataFrame:
    """Rows whose title, description and content mention ``keyword`` as a whole word.

    A ``language`` filter applies only when the table has a language column.
    """
    text = F.concat_ws(" ", F.col("title"), F.col("description"), F.col("content"))
    df = clean
    if language is not None and "language" in df.columns:
        df = df.filter(F.col("language") == F.lit(language))
    return df.filter(text.rlike(keyword_pattern(keyword)))


def topic_share_daily(clean: DataFrame) -> DataFrame:
    """``date, topic, articles, share``: each topic's share of the day's articles.

    The window runs over the per-(date, topic) counts, a handful of rows per date.
    """
    pairs = (
        clean.filter(F.col("topic").isNotNull())
        .groupBy("date", "topic")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    day_total = F.sum("articles").over(Window.partitionBy("date"))
    return pairs.withColumn("share", F.col("articles") / day_total)


def source_topic_matrix(clean: DataFrame) -> DataFrame:
    """``source_name, topic, article_count, share`` of each publisher's rows."""
    pairs = clean.groupBy("source_name", "topic").agg(F.count(F.lit(1)).alias("article_count"))
    total = F.sum("article_count").over(Window.partitionBy("source_name"))
    return pairs.withColumn("share", F.col("article_count") / total)


def author_activity(clean: DataFrame) -> DataFrame:
    """``author, articles, sources, first_date, last_date`` per byline value.

    Two aggregation levels (author and publisher, then author) keep the
    distinct publisher count exact and skew-safe: the placeholder byline that
    holds a large share of rows is combined map-side at both levels.
    """
    per_pair = clean.groupBy("author", "source_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    return per_pair.groupBy("author").agg(
        F.sum("n").cast("bigint").alias("articles"),
        F.count("source_name").alias("sources"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )


def cross_topic_articles(clean: DataFrame) -> DataFrame:
    """Links returned under two or more distinct topics: ``url, n_topics, topics, rows``."""
    per_pair = clean.groupBy("url", "topic").agg(F.count(F.lit(1)).alias("n"))
    per_url = per_pair.groupBy("url").agg(
        F.count("topic").cast("int").alias("n_topics"),
        F.array_sort(F.collect_list("topic")).alias("topics"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_url.filter(F.col("n_topics") >= 2)


def site_host(url: Column) -> Column:
    """The host of a link, lower-cased and without ``www.``; empty if it has none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#:]*)", 1)), r"\Awww\.", "")


def publisher_directory(clean: DataFrame) -> DataFrame:
    """``host, publisher, articles, unnamed, spellings``: one publisher name for each news site.

    Names that differ only in case count together; the site takes the name with the
    most articles, in its commonest spelling. Counts are aggregated by spelling,
    then by name, then by host, so a busy site is one small group at each step.
    """
    host = site_host(F.col("url"))
    name = F.nullif(strip_whitespace(F.col("source_name")), F.lit(""))
    spelled = clean.select(host.alias("host"), name.alias("name")).filter("host <> ''").groupBy("host", "name").agg(F.count(F.lit(1)).alias("n"))
    names = spelled.groupBy("host", F.lower("name").alias("key")).agg(
        F.sum("n").alias("n"), F.count("name").alias("spellings"), F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name")
    )
    return names.groupBy("host").agg(
        F.expr("min_by(name, struct(-n, key)) FILTER (WHERE key IS NOT NULL)").alias("publisher"),
        F.sum("n").alias("articles"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
        F.sum("spellings").alias("spellings"),
    )


def repair_publishers(clean: DataFrame, directory: DataFrame) -> DataFrame:
    """Clean rows with their site's publisher as ``source_name``; the old name is ``landed_source_name``.

    ``directory`` has host and publisher, one row per host. Rows without a host keep
    their own name, stripped, or null if nothing is left.
    """
    sites = directory.select(F.col("host").alias("_host"), "publisher")
    own = F.nullif(strip_whitespace(F.col("source_name")), F.lit(""))
    rows = clean.withColumn("_site", F.nullif(site_host(F.col("url")), F.lit("")))
    named = rows.join(sites, F.col("_site") == F.col("_host"), "left")
    repaired = F.when(F.col("_site").isNull(), own).otherwise(F.col("publisher")).alias("source_name")
    return named.select(*[repaired if c == "source_name" else c for c in clean.columns], F.col("source_name").alias("landed_source_name"))
