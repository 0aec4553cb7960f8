"""End-to-end batch jobs that write tables and dashboard exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import reports, sentiment_reports as tone, terms
from tidings.operators import sentiment as scoring
from tidings.plans.headlines import clean_table
from tidings.plans.sentiment import scored_table
from tidings.plans.sql_parts import CLEAN_CTES, SCORED_CTES
from tidings.schemas import CLEAN_DDL, SCORED_COLUMNS, SCORED_DDL
from tidings.session import cut_lineage, new_work_dir, use_utc
from tidings.sources.files import read_clean_csv, read_report_csv, write_csv_table, write_report_tables, write_scored_table
from tidings.sources.tables import read_if_present, read_lexicon, read_modifiers, stop_words


def export_clean_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean table as CSV with a header (replacing any export) and read it back typed.

    Text with commas, quotes, line breaks, backslashes and edge spaces
    survives; an empty string reads back as null; instants keep
    microseconds and their UTC offset.
    """
    target = target or new_work_dir(spark, "clean-csv")
    write_csv_table(clean_table(spark, folder), target)
    return read_clean_csv(spark, target)


EXPORT_CLEAN_CSV_SQL = f"""WITH {CLEAN_CTES}
SELECT nullif(title, '') AS title, nullif(description, '') AS description, nullif(content, '') AS content,
       nullif(author, '') AS author, publishedAt, nullif(url, '') AS url, nullif(topic, '') AS topic,
       nullif(source_name, '') AS source_name, date, hour, month, day_of_week
FROM clean"""


def spark_report_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The five batch aggregations over the clean table; four exported as CSV files.

    Writes topic counts, title lengths, top sources and word frequencies
    under ``target``; topic-per-day counts are computed but not written.
    The clean table is stored once first so the five reports do not each
    repeat the cleaning. Returns the topic counts.
    """
    target = target or new_work_dir(spark, "reports")
    clean_table(spark, folder).write.mode("overwrite").parquet(f"{target}/_clean")
    clean = spark.read.schema(CLEAN_DDL).parquet(f"{target}/_clean")
    topic_counts = reports.topic_counts(clean)
    title_lengths = reports.title_length_stats(clean)
    sources = reports.top_sources(clean, n=10)
    per_day = reports.topic_daily_counts(clean)
    words = terms.top_words(clean, stop_words(spark, folder, "in_report"), n=30)
    write_report_tables({
        "spark_topic_counts": (topic_counts, [F.desc("article_count"), F.asc_nulls_last("topic")]),
        "spark_title_lengths": (title_lengths, [F.desc_nulls_last("avg_title_chars"), F.asc_nulls_last("topic")]),
        "spark_top_sources": (sources, [F.desc("article_count"), F.asc_nulls_last("source_name")]),
        "spark_word_freq": (words, [F.desc("frequency"), F.asc("word")]),
    }, target)
    per_day.write.format("noop").mode("overwrite").save()
    return topic_counts


def explore_headlines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Corpus key figures, with the tables behind the exploration charts written beside them.

    Side outputs: topic counts without null topics, the ten busiest
    non-null sources, daily counts, the topic-by-hour matrix and the
    word-cloud term weights.
    """
    target = target or new_work_dir(spark, "explore")
    clean_table(spark, folder).write.mode("overwrite").parquet(f"{target}/_clean")
    clean = spark.read.schema(CLEAN_DDL).parquet(f"{target}/_clean")
    side = {
        "topic_counts": reports.topic_counts(clean, drop_null=True),
        "top_sources": reports.top_sources(clean, n=10, drop_null=True),
        "daily_counts": reports.daily_counts(clean),
        "topic_hour_matrix": reports.topic_hour_matrix(clean),
        "term_weights": terms.term_weights(clean, stop_words(spark, folder, "in_cloud"), n=100),
    }
    for name, df in side.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    top = reports.most_active_topic(clean).collect()  # zero or one row
    most_active = F.lit(top[0].topic if top else None).cast("string")
    return reports.corpus_summary(clean).select(
        "total_articles", "unique_sources", "first_date", "last_date", most_active.alias("most_active_topic")
    )


EXPLORE_HEADLINES_SQL = f"""WITH {CLEAN_CTES}
SELECT count(*) AS total_articles, count(DISTINCT source_name) AS unique_sources,
       min(date) AS first_date, max(date) AS last_date,
       (SELECT topic FROM clean WHERE topic IS NOT NULL GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1)
         AS most_active_topic
FROM clean"""


def score_and_report_sentiment(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score every clean headline, overwrite the scored table and write the five summaries.

    Returns the scored rows read back from the stored table.
    """
    target = target or new_work_dir(spark, "sentiment")
    scored = scoring.score_headlines(
        clean_table(spark, folder), read_lexicon(spark, folder), read_modifiers(spark, folder)
    )
    write_scored_table(scored, f"{target}/scored")
    stored = spark.read.parquet(f"{target}/scored").select(*SCORED_COLUMNS)
    counts = tone.topic_sentiment_counts(stored)
    summaries = {
        "sentiment_distribution": tone.sentiment_distribution(stored),
        "topic_sentiment_counts": counts,
        "topic_sentiment_shares": tone.topic_sentiment_shares(counts),
        "topic_mean_sentiment": tone.topic_mean_sentiment(stored),
        "daily_mean_sentiment": tone.daily_mean_sentiment(stored),
    }
    for name, df in summaries.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    return stored


def dashboard_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The dataset behind a dashboard's charts, written as CSV with a header.

    Returns the rows as computed: CSV cannot tell an empty topic from a missing one.
    """
    facts = cut_lineage(tone.dashboard_facts(scored_table(spark, folder)))
    write_csv_table(facts, target or new_work_dir(spark, "dashboard"))
    return facts


DASHBOARD_FACTS_SQL = f"""WITH {SCORED_CTES}
SELECT date, topic, source_name, sentiment_label, count(*) AS articles,
       sum(CAST(round(compound * 10000) AS BIGINT)) / 10000 AS compound_sum
FROM scored GROUP BY ALL"""


def reports_from_stored_table(spark: SparkSession, folder: str, store: str, target: str | None = None) -> DataFrame:
    """Every exploration, aggregation and sentiment report, from the stored clean table.

    ``store`` is the clean table; raw rows landed since it was written do not count,
    and nothing is cleaned again. Scores are written once to ``<target>/scored`` and
    each report to ``<target>/<name>``, replacing earlier ones. Returns the reports'
    names and row counts. Raises FileNotFoundError when there is no clean table.
    """
    use_utc(spark)
    if read_if_present(spark, store) is None:
        raise FileNotFoundError(f"no clean table at {store}")
    target = target or new_work_dir(spark, "reports")
    clean = spark.read.schema(CLEAN_DDL).parquet(store)
    write_scored_table(scoring.score_headlines(clean, read_lexicon(spark, folder), read_modifiers(spark, folder)), f"{target}/scored")
    scored = spark.read.schema(SCORED_DDL).parquet(f"{target}/scored")
    counts = tone.topic_sentiment_counts(scored)
    tables = {
        "topic_counts": reports.topic_counts(clean),
        "title_length_stats": reports.title_length_stats(clean),
        "top_sources": reports.top_sources(clean, n=10),
        "topic_daily_counts": reports.topic_daily_counts(clean),
        "top_words": terms.top_words(clean, stop_words(spark, folder, "in_report"), n=30),
        "daily_counts": reports.daily_counts(clean),
        "topic_hour_matrix": reports.topic_hour_matrix(clean),
        "most_active_topic": reports.most_active_topic(clean),
        "term_weights": terms.term_weights(clean, stop_words(spark, folder, "in_cloud"), n=100),
        "sentiment_distribution": tone.sentiment_distribution(scored),
        "topic_sentiment_counts": counts,
        "topic_sentiment_shares": tone.topic_sentiment_shares(counts),
        "topic_mean_sentiment": tone.topic_mean_sentiment(scored),
        "daily_mean_sentiment": tone.daily_mean_sentiment(scored),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    written = [spark.read.schema(df.schema).parquet(f"{target}/{name}") for name, df in tables.items()]
    rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count") for name, df in zip(tables, written)]
    return reduce(DataFrame.unionByName, rows)
