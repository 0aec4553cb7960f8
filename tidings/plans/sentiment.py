"""Jobs that score clean headlines and summarise their sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import periods
from tidings.operators import phrases as rated_phrases
from tidings.operators import sentiment as scoring
from tidings.operators import sentiment_reports as tone
from tidings.operators import terms
from tidings.plans.headlines import clean_table
from tidings.plans.sql_parts import AVG_COMPOUND_SQL as AVG
from tidings.plans.sql_parts import CLEAN_CTES, SCORED_CTES, title_score_ctes
from tidings.plans.terms import report_word_ctes
from tidings.sources.tables import read_lexicon, read_modifiers, read_table, stop_words


def scored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean headlines with scores and labels, planned lazily."""
    return scoring.score_headlines(
        clean_table(spark, folder), read_lexicon(spark, folder), read_modifiers(spark, folder)
    )


def polarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compound score of each distinct non-null clean title."""
    titles = clean_table(spark, folder).select("title").filter("title IS NOT NULL").distinct()
    scored = scoring.polarity_scores(titles, read_lexicon(spark, folder), read_modifiers(spark, folder))
    return scored.selectExpr("title", "scores.compound AS compound")


POLARITY_SCORES_SQL = f"""WITH {CLEAN_CTES},{title_score_ctes()}
SELECT d.title, coalesce(t.compound, 0.0) AS compound
FROM (SELECT DISTINCT title FROM clean WHERE title IS NOT NULL) d
LEFT JOIN title_scores t ON d.title = t.title"""


def score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with neg, neu, pos, compound and its label."""
    return scored_table(spark, folder)


SCORE_HEADLINES_SQL = f"WITH {SCORED_CTES}\nSELECT * FROM scored"


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines per sentiment label and their share of all headlines."""
    return tone.sentiment_distribution(scored_table(spark, folder))


SENTIMENT_DISTRIBUTION_SQL = f"""WITH {SCORED_CTES},
c AS (SELECT sentiment_label, count(*) AS article_count FROM scored GROUP BY sentiment_label)
SELECT sentiment_label, article_count,
       ((2000 * article_count + (SELECT sum(article_count) FROM c)) // (2 * (SELECT sum(article_count) FROM c))) / 10.0 AS pct
FROM c ORDER BY article_count DESC, sentiment_label"""


def topic_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, Neutral and Negative headlines per topic."""
    return tone.topic_sentiment_counts(scored_table(spark, folder))


TOPIC_SENTIMENT_COUNTS_SQL = f"""WITH {SCORED_CTES}
SELECT topic,
  count(*) FILTER (WHERE sentiment_label = 'Positive') AS Positive,
  count(*) FILTER (WHERE sentiment_label = 'Neutral') AS Neutral,
  count(*) FILTER (WHERE sentiment_label = 'Negative') AS Negative
FROM scored WHERE topic IS NOT NULL GROUP BY topic"""


def topic_sentiment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of Positive, Neutral and Negative headlines per topic."""
    return tone.topic_sentiment_shares(topic_sentiment_counts(spark, folder))


TOPIC_SENTIMENT_SHARES_SQL = f"""WITH {SCORED_CTES},
c AS (
  SELECT topic,
    count(*) FILTER (WHERE sentiment_label = 'Positive') AS Positive,
    count(*) FILTER (WHERE sentiment_label = 'Neutral') AS Neutral,
    count(*) FILTER (WHERE sentiment_label = 'Negative') AS Negative
  FROM scored WHERE topic IS NOT NULL GROUP BY topic
)
SELECT topic,
  Positive * 100 / (Positive + Neutral + Negative) AS Positive,
  Neutral * 100 / (Positive + Neutral + Negative) AS Neutral,
  Negative * 100 / (Positive + Neutral + Negative) AS Negative
FROM c"""


def topic_mean_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compound per topic, most negative first: which topics are the most negative."""
    return tone.topic_mean_sentiment(scored_table(spark, folder))


TOPIC_MEAN_SENTIMENT_SQL = f"""WITH {SCORED_CTES},
m AS (SELECT topic, {AVG} AS avg_compound FROM scored WHERE topic IS NOT NULL GROUP BY topic)
SELECT topic, avg_compound, CASE WHEN avg_compound < 0 THEN 'Negative' ELSE 'Positive' END AS polarity
FROM m ORDER BY avg_compound, topic"""


def daily_mean_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compound per publication date: is the news getting more positive or negative."""
    return tone.daily_mean_sentiment(scored_table(spark, folder))


DAILY_MEAN_SENTIMENT_SQL = f"""WITH {SCORED_CTES},
m AS (SELECT date, {AVG} AS avg_compound FROM scored GROUP BY date)
SELECT date, avg_compound, CASE WHEN avg_compound < 0 THEN 'Negative' ELSE 'Positive' END AS polarity
FROM m ORDER BY date"""


def topic_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, mean compound and negative share per date and topic."""
    return tone.topic_daily_sentiment(scored_table(spark, folder))


NEG_SHARE = "count(*) FILTER (WHERE sentiment_label = 'Negative') / count(*)"

TOPIC_DAILY_SENTIMENT_SQL = f"""WITH {SCORED_CTES}
SELECT date, topic, count(*) AS articles, {AVG} AS avg_compound, {NEG_SHARE} AS negative_share
FROM scored WHERE topic IS NOT NULL GROUP BY date, topic"""


def weekly_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean compound per topic and its change from the previous week with articles."""
    return tone.weekly_topic_sentiment(scored_table(spark, folder))


WEEKLY_TOPIC_SENTIMENT_SQL = f"""WITH {SCORED_CTES},
w AS (
  SELECT CAST(date - CAST((isodow(date) - 1) AS INTEGER) AS DATE) AS week_start, topic,
         count(*) AS articles, {AVG} AS avg_compound
  FROM scored WHERE topic IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, topic, articles, avg_compound,
       avg_compound - lag(avg_compound) OVER (PARTITION BY topic ORDER BY week_start) AS change
FROM w"""


def source_sentiment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers ranked from most negative to most positive mean compound."""
    return tone.source_sentiment_ranking(scored_table(spark, folder))


SOURCE_SENTIMENT_RANKING_SQL = f"""WITH {SCORED_CTES},
s AS (
  SELECT source_name, count(*) AS articles, {AVG} AS avg_compound, {NEG_SHARE} AS negative_share
  FROM scored WHERE source_name IS NOT NULL GROUP BY source_name
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_compound, source_name) AS INTEGER) AS rank FROM s"""


def most_negative_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most negative distinct headlines of each topic."""
    return tone.most_negative_headlines(scored_table(spark, folder), n=10)


MOST_NEGATIVE_HEADLINES_SQL = f"""WITH {SCORED_CTES},
d AS (SELECT DISTINCT topic, title, compound FROM scored WHERE topic IS NOT NULL),
r AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY compound, title) AS INTEGER) AS rank,
             title, compound FROM d)
SELECT * FROM r WHERE rank <= 10"""


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, mean compound and label counts per UTC hour of publication."""
    return tone.sentiment_by_hour(scored_table(spark, folder))


LABEL_COUNTS = """count(*) FILTER (WHERE sentiment_label = 'Positive') AS positive,
  count(*) FILTER (WHERE sentiment_label = 'Neutral') AS neutral,
  count(*) FILTER (WHERE sentiment_label = 'Negative') AS negative"""

SENTIMENT_BY_HOUR_SQL = f"""WITH {SCORED_CTES}
SELECT hour, count(*) AS articles, {AVG} AS avg_compound, {LABEL_COUNTS}
FROM scored GROUP BY hour ORDER BY hour"""


def sentiment_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, mean compound and negative share per day of the week."""
    return tone.sentiment_by_weekday(scored_table(spark, folder))


SENTIMENT_BY_WEEKDAY_SQL = f"""WITH {SCORED_CTES}
SELECT day_of_week, count(*) AS articles, {AVG} AS avg_compound, {NEG_SHARE} AS negative_share
FROM scored GROUP BY day_of_week"""


def monthly_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compound per calendar month and topic, with its polarity."""
    return tone.monthly_topic_sentiment(scored_table(spark, folder))


MONTHLY_TOPIC_SENTIMENT_SQL = f"""WITH {SCORED_CTES},
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, topic, count(*) AS articles,
             {AVG} AS avg_compound
      FROM scored WHERE topic IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN avg_compound < 0 THEN 'Negative' ELSE 'Positive' END AS polarity FROM m"""


def rolling_sentiment_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day mean compound per topic on each date with articles."""
    return tone.rolling_sentiment_7d(scored_table(spark, folder))


ROLLING_SENTIMENT_7D_SQL = f"""WITH {SCORED_CTES},
d AS (SELECT topic, date, count(*) AS n, sum(CAST(round(compound * 10000) AS BIGINT)) AS units
      FROM scored WHERE topic IS NOT NULL GROUP BY topic, date)
SELECT a.topic, a.date, sum(b.n) AS window_articles,
       CAST(sum(b.units) AS DOUBLE) / (CAST(sum(b.n) AS DOUBLE) * CAST(10000 AS DOUBLE)) AS rolling_avg_compound
FROM d a JOIN d b ON a.topic = b.topic AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.topic, a.date"""


def sentiment_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each topic's daily mean compound."""
    return tone.sentiment_volatility(scored_table(spark, folder))


SENTIMENT_VOLATILITY_SQL = f"""WITH {SCORED_CTES},
d AS (SELECT topic, date, {AVG} AS m FROM scored WHERE topic IS NOT NULL GROUP BY topic, date)
SELECT topic, count(*) AS days, avg(m) AS mean_daily, stddev_samp(m) AS stddev_daily,
       min(m) AS min_daily, max(m) AS max_daily
FROM d GROUP BY topic"""


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, sentiment of the articles mentioning 'crisis'."""
    return tone.keyword_sentiment(scored_table(spark, folder), keyword="crisis")


KEYWORD_SENTIMENT_SQL = f"""WITH {SCORED_CTES}
SELECT topic, count(*) AS articles, {AVG} AS avg_compound, {LABEL_COUNTS}
FROM scored
WHERE topic IS NOT NULL
  AND regexp_matches(lower(concat_ws(' ', title, description, content)), '(^|[^\\pL\\pN_])crisis([^\\pL\\pN_]|$)')
GROUP BY topic"""


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each topic's headlines the lexicon can score."""
    return scoring.lexicon_coverage(
        clean_table(spark, folder), read_lexicon(spark, folder), read_modifiers(spark, folder)
    )


LEXICON_COVERAGE_SQL = f"""WITH {CLEAN_CTES},{title_score_ctes()},
per_title AS (SELECT title, count(*) AS tokens, count(val) AS rated FROM score_toks2 GROUP BY title)
SELECT c.topic, count(*) AS titles, count(*) FILTER (WHERE coalesce(p.rated, 0) > 0) AS rated_titles,
       count(*) FILTER (WHERE coalesce(p.rated, 0) > 0) / count(*) AS coverage,
       CAST(coalesce(sum(p.tokens), 0) AS BIGINT) AS tokens, CAST(coalesce(sum(p.rated), 0) AS BIGINT) AS rated_tokens
FROM clean c LEFT JOIN per_title p ON c.title = p.title
GROUP BY c.topic"""


def negative_headline_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most frequent report words in headlines labelled Negative."""
    negative = scored_table(spark, folder).filter("sentiment_label = 'Negative'")
    return terms.top_words(negative, stop_words(spark, folder, "in_report"), n=30)


NEGATIVE_HEADLINE_WORDS_SQL = f"""WITH {SCORED_CTES}, negative AS (SELECT * FROM scored WHERE sentiment_label = 'Negative'),
{report_word_ctes(src="negative")}
SELECT word, count(*) AS frequency FROM report_words GROUP BY word
ORDER BY frequency DESC, word LIMIT 30"""


def topic_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Is each topic's news getting more positive or negative: slope of its daily mean compound."""
    return tone.topic_sentiment_trend(scored_table(spark, folder))


TOPIC_SENTIMENT_TREND_SQL = f"""WITH {SCORED_CTES},
d AS (SELECT topic, date, {AVG} AS m, CAST(date - DATE '1970-01-01' AS DOUBLE) AS day
      FROM scored WHERE topic IS NOT NULL GROUP BY topic, date),
p AS (SELECT topic, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
             CASE WHEN count(*) >= 2 THEN regr_slope(m, day) END AS slope_per_day FROM d GROUP BY topic)
SELECT *, CASE WHEN slope_per_day IS NULL THEN 'flat'
               WHEN slope_per_day > 0.0001 THEN 'more positive'
               WHEN slope_per_day < -0.0001 THEN 'more negative' ELSE 'flat' END AS direction
FROM p"""


def source_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Each publisher's tone by publication date."""
    return tone.source_daily_sentiment(scored_table(spark, folder))


SOURCE_DAILY_SENTIMENT_SQL = f"""WITH {SCORED_CTES}
SELECT source_name, date, count(*) AS articles, {AVG} AS avg_compound,
       count(*) FILTER (WHERE sentiment_label = 'Negative') / count(*) AS negative_share
FROM scored WHERE source_name IS NOT NULL GROUP BY source_name, date"""


def sentiment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a topic's news was unusually negative or positive for it."""
    return tone.sentiment_alerts(scored_table(spark, folder))


SENTIMENT_ALERTS_SQL = f"""WITH {SCORED_CTES},
d AS (SELECT date, topic, count(*) AS articles, {AVG} AS avg_compound FROM scored WHERE topic IS NOT NULL GROUP BY date, topic),
b AS (SELECT *, avg(avg_compound) OVER w AS baseline_mean, stddev_samp(avg_compound) OVER w AS baseline_stddev,
             count(*) OVER w AS days, max(avg_compound) OVER w > min(avg_compound) OVER w AS varies
      FROM d WINDOW w AS (PARTITION BY topic ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, (avg_compound - baseline_mean) / baseline_stddev AS z FROM b WHERE days = 28 AND varies)
SELECT date, topic, articles, avg_compound, baseline_mean, baseline_stddev, z,
       CASE WHEN z < 0 THEN 'negative' ELSE 'positive' END AS direction
FROM z WHERE abs(z) >= 2"""


def sentiment_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which publishers moved a topic's monthly mean, and by how much."""
    return tone.sentiment_change_drivers(scored_table(spark, folder))


SENTIMENT_CHANGE_DRIVERS_SQL = f"""WITH {SCORED_CTES},
p AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, topic, source_name, count(*) AS a, sum(CAST(round(compound * 10000) AS BIGINT)) AS s
      FROM scored WHERE topic IS NOT NULL GROUP BY ALL),
u AS (SELECT m, topic, source_name, a, s, 0 AS a0, 0 AS s0 FROM p
      UNION ALL SELECT CAST(m + INTERVAL 1 MONTH AS DATE), topic, source_name, 0, 0, a, s FROM p),
c AS (SELECT m, topic, source_name, sum(a) AS a, sum(s) AS s, sum(a0) AS a0, sum(s0) AS s0 FROM u GROUP BY ALL),
t AS (SELECT m, topic, sum(a) AS n, sum(a0) AS n0, CAST(sum(s0) AS DOUBLE) / sum(a0) AS m0 FROM c GROUP BY m, topic)
SELECT m AS month_start, topic, source_name, CAST(a AS BIGINT) AS articles, CAST(a0 AS BIGINT) AS previous_articles,
       round(((s - a * m0) / n - (s0 - a0 * m0) / n0) / 10000, 6) AS contribution
FROM c JOIN t USING (m, topic) WHERE n > 0 AND n0 > 0"""


def sentiment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The turning points in each topic's tone, as periods of steady daily sentiment."""
    return periods.sentiment_periods(topic_daily_sentiment(spark, folder))


def score_phrases(spark: SparkSession, folder: str, phrases: DataFrame | None = None) -> DataFrame:
    """Scores of every distinct headline, with phrases rated as a whole.

    ``phrases`` has phrase and valence; without it, the folder's table of that name is read.
    """
    phrases = read_table(spark, folder, "phrases") if phrases is None else phrases
    titles = clean_table(spark, folder).select("title").distinct()
    return rated_phrases.score_phrases(titles, read_lexicon(spark, folder), read_modifiers(spark, folder), phrases)


def compare_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Which topics really carry more negative sentiment than others, and which differences may be chance."""
    return tone.compare_topic_sentiment(scored_table(spark, folder))


COMPARE_TOPIC_SENTIMENT_SQL = f"""WITH {SCORED_CTES},
u AS (SELECT topic, url, count(*) AS n, sum(CAST(round(compound * 10000) AS BIGINT)) / 10000.0 AS s FROM scored WHERE topic IS NOT NULL GROUP BY ALL),
t AS (SELECT topic, sum(n) AS rows, sum(s) / sum(n) AS mean, count(*) AS urls FROM u GROUP BY topic),
p AS (SELECT a.topic, b.topic AS other_topic, a.mean AS avg_compound, b.mean AS other_avg_compound,
             a.rows AS n1, b.rows AS n2, least(a.urls, b.urls) AS urls FROM t a JOIN t b ON a.topic < b.topic),
links AS (SELECT DISTINCT url FROM u),
d AS (
  SELECT p.topic, p.other_topic,
         sum(pow((coalesce(x.s, 0) - coalesce(x.n, 0) * avg_compound) / n1 - (coalesce(y.s, 0) - coalesce(y.n, 0) * other_avg_compound) / n2, 2)) AS square
  FROM p CROSS JOIN links LEFT JOIN u x ON x.url = links.url AND x.topic = p.topic LEFT JOIN u y ON y.url = links.url AND y.topic = p.other_topic
  GROUP BY ALL
)
SELECT p.topic, p.other_topic, avg_compound, other_avg_compound, avg_compound - other_avg_compound AS difference, sqrt(square) AS standard_error,
       CASE WHEN urls < 30 THEN 'undecided' WHEN avg_compound - other_avg_compound < -1.96 * sqrt(square) THEN 'more negative'
            WHEN avg_compound - other_avg_compound > 1.96 * sqrt(square) THEN 'more positive' ELSE 'undecided' END AS verdict
FROM p JOIN d USING (topic, other_topic)"""
