"""Summaries of scored headlines: distributions, means over time, rankings.

Means of ``compound`` are exact: scores carry four decimals, so they are
summed as integer ten-thousandths and divided once. The result does not
depend on the order in which partitions are combined, so the sign of a
mean near zero (Positive or Negative) cannot flip between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.timestamps import month_start, week_start
from tidings.operators.ranking import global_rank
from tidings.operators.reports import search_articles

LABELS = ("Positive", "Neutral", "Negative")


def compound_units(c: str = "compound") -> Column:
    """A four-decimal score as an integer count of ten-thousandths."""
    return F.round(F.col(c) * F.lit(10000)).cast("bigint")


def mean_compound() -> Column:
    """Aggregate: exact mean of ``compound`` over the group's rows."""
    return F.sum(compound_units()) / (F.count(F.lit(1)) * F.lit(10000.0))


def polarity(avg: Column) -> Column:
    """'Negative' below zero, otherwise 'Positive' (zero is Positive)."""
    return F.when(avg < 0, F.lit("Negative")).otherwise(F.lit("Positive"))


def negative_share() -> Column:
    return F.count_if(F.col("sentiment_label") == "Negative") / F.count(F.lit(1))


def label_counts(prefix_case: str = "lower") -> list[Column]:
    name = (lambda s: s.lower()) if prefix_case == "lower" else (lambda s: s)
    return [F.count_if(F.col("sentiment_label") == F.lit(lb)).alias(name(lb)) for lb in LABELS]


def _topics(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("topic").isNotNull())


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """``sentiment_label, article_count, pct`` (one decimal, halves away from zero)."""
    counts = scored.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("article_count"))
    total = F.sum("article_count").over(Window.partitionBy())  # at most three rows
    pct = F.expr("(2000 * article_count + _total) div (2 * _total)") / F.lit(10.0)
    return (
        counts.withColumn("_total", total)
        .select("sentiment_label", "article_count", pct.alias("pct"))
        .orderBy(F.desc("article_count"), F.asc("sentiment_label"))
    )


def topic_sentiment_counts(scored: DataFrame) -> DataFrame:
    """``topic, Positive, Neutral, Negative`` label counts, zero-filled."""
    return _topics(scored).groupBy("topic").agg(*label_counts("title"))


def topic_sentiment_shares(counts: DataFrame) -> DataFrame:
    """Label counts as percentages of each topic's total, unrounded."""
    total = F.col("Positive") + F.col("Neutral") + F.col("Negative")
    return counts.select(
        "topic", *[(F.col(lb) * F.lit(100) / total).alias(lb) for lb in LABELS]
    )


def topic_mean_sentiment(scored: DataFrame) -> DataFrame:
    """``topic, avg_compound, polarity``, most negative first."""
    return (
        _topics(scored).groupBy("topic").agg(mean_compound().alias("avg_compound"))
        .withColumn("polarity", polarity(F.col("avg_compound")))
        .orderBy(F.asc("avg_compound"), F.asc("topic"))
    )


def daily_mean_sentiment(scored: DataFrame) -> DataFrame:
    """``date, avg_compound, polarity`` per publication date, by date."""
    return (
        scored.groupBy("date").agg(mean_compound().alias("avg_compound"))
        .withColumn("polarity", polarity(F.col("avg_compound")))
        .orderBy("date")
    )


def topic_daily_sentiment(scored: DataFrame) -> DataFrame:
    """``date, topic, articles, avg_compound, negative_share``."""
    return _topics(scored).groupBy("date", "topic").agg(
        F.count(F.lit(1)).alias("articles"),
        mean_compound().alias("avg_compound"),
        negative_share().alias("negative_share"),
    )


def weekly_topic_sentiment(scored: DataFrame) -> DataFrame:
    """``week_start, topic, articles, avg_compound, change`` from the topic's previous week.

    The window runs over one row per (week, topic): a topic's history is a
    few dozen weeks a year, whatever the number of articles.
    """
    weekly = (
        _topics(scored).withColumn("week_start", week_start(F.col("date")))
        .groupBy("week_start", "topic")
        .agg(F.count(F.lit(1)).alias("articles"), mean_compound().alias("avg_compound"))
    )
    prev = F.lag("avg_compound").over(Window.partitionBy("topic").orderBy("week_start"))
    return weekly.withColumn("change", F.col("avg_compound") - prev)


def source_sentiment_ranking(scored: DataFrame) -> DataFrame:
    """Publishers from most negative to most positive, with a distinct 1-based rank."""
    per = (
        scored.filter(F.col("source_name").isNotNull())
        .groupBy("source_name")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            mean_compound().alias("avg_compound"),
            negative_share().alias("negative_share"),
        )
    )
    return global_rank(per, [F.asc("avg_compound"), F.asc("source_name")], "rank")


def most_negative_headlines(scored: DataFrame, n: int = 10) -> DataFrame:
    """``topic, rank, title, compound``: the ``n`` lowest-scoring distinct titles per topic."""
    distinct = _topics(scored).select("topic", "title", "compound").distinct()
    w = Window.partitionBy("topic").orderBy(F.asc("compound"), F.asc("title"))
    ranked = distinct.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("topic", "rank", "title", "compound")


def sentiment_by_hour(scored: DataFrame) -> DataFrame:
    """Per UTC hour: articles, mean compound and label counts."""
    return (
        scored.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("articles"), mean_compound().alias("avg_compound"),
             *label_counts())
        .orderBy("hour")
    )


def sentiment_by_weekday(scored: DataFrame) -> DataFrame:
    """Per day of the week: articles, mean compound and negative share."""
    return scored.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("articles"),
        mean_compound().alias("avg_compound"),
        negative_share().alias("negative_share"),
    )


def monthly_topic_sentiment(scored: DataFrame) -> DataFrame:
    """Per calendar month and topic: articles, mean compound, polarity."""
    return (
        _topics(scored).withColumn("month_start", month_start(F.col("date")))
        .groupBy("month_start", "topic")
        .agg(F.count(F.lit(1)).alias("articles"), mean_compound().alias("avg_compound"))
        .withColumn("polarity", polarity(F.col("avg_compound")))
    )


def rolling_sentiment_7d(scored: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean compound per topic, on each date with articles.

    Rows are first reduced to one per (topic, date) holding exact sums;
    the range window then adds those up over the trailing days, counting
    days without rows as part of the window.
    """
    daily = (
        _topics(scored).groupBy("topic", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(compound_units()).alias("units"))
        .withColumn("_day", F.unix_date("date"))
    )
    w = Window.partitionBy("topic").orderBy("_day").rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(w)
    units = F.sum("units").over(w)
    return daily.select(
        "topic", "date", n.alias("window_articles"),
        (units / (n * F.lit(10000.0))).alias("rolling_avg_compound"),
    )


def sentiment_volatility(scored: DataFrame) -> DataFrame:
    """Spread of each topic's daily mean compound."""
    daily = _topics(scored).groupBy("topic", "date").agg(mean_compound().alias("m"))
    return daily.groupBy("topic").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("m").alias("mean_daily"),
        F.stddev_samp("m").alias("stddev_daily"),
        F.min("m").alias("min_daily"),
        F.max("m").alias("max_daily"),
    )


def keyword_sentiment(scored: DataFrame, keyword: str = "crisis") -> DataFrame:
    """Per topic, sentiment of the rows that mention ``keyword`` as a whole word."""
    hits = _topics(search_articles(scored, keyword))
    return hits.groupBy("topic").agg(
        F.count(F.lit(1)).alias("articles"), mean_compound().alias("avg_compound"), *label_counts()
    )


def topic_sentiment_trend(scored: DataFrame, flat_per_day: float = 0.0001) -> DataFrame:
    """Per topic, the least-squares slope of its daily mean compound over time.

    ``slope_per_day`` is in compound units per day; ``direction`` is 'more
    positive' or 'more negative' when the slope's size exceeds
    ``flat_per_day``, otherwise 'flat' (also with fewer than two dates).
    Rows are first reduced to one per (topic, date); the regression then runs
    over those daily points.
    """
    daily = (
        _topics(scored).groupBy("topic", "date")
        .agg(mean_compound().alias("m"))
        .withColumn("day", F.unix_date("date").cast("double"))
    )
    per = daily.groupBy("topic").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope("m", "day")).alias("slope_per_day"),
    )
    slope = F.col("slope_per_day")
    direction = (
        F.when(slope.isNull(), F.lit("flat"))
        .when(slope > F.lit(flat_per_day), F.lit("more positive"))
        .when(slope < F.lit(-flat_per_day), F.lit("more negative"))
        .otherwise(F.lit("flat"))
    )
    return per.withColumn("direction", direction).select(
        "topic", "days", "first_date", "last_date", "slope_per_day", "direction"
    )


def source_daily_sentiment(scored: DataFrame) -> DataFrame:
    """``source_name, date, articles, avg_compound, negative_share`` per publisher and date."""
    return scored.filter(F.col("source_name").isNotNull()).groupBy("source_name", "date").agg(
        F.count(F.lit(1)).alias("articles"),
        mean_compound().alias("avg_compound"),
        negative_share().alias("negative_share"),
    )


def dashboard_facts(scored: DataFrame) -> DataFrame:
    """``date, topic, source_name, sentiment_label, articles, compound_sum``: what every chart adds up."""
    return scored.groupBy("date", "topic", "source_name", "sentiment_label").agg(
        F.count(F.lit(1)).alias("articles"),
        (F.sum(compound_units()) / F.lit(10000.0)).alias("compound_sum"),
    )


def sentiment_alerts(scored: DataFrame, days: int = 28, limit: float = 2.0) -> DataFrame:
    """Dates on which a topic's mean lies ``limit`` standard deviations off its recent past.

    The baseline is the topic's ``days`` latest earlier dates with articles; dates
    with a shorter or a constant past are not judged. The window runs over one row
    per topic and date.
    """
    past = Window.partitionBy("topic").orderBy("date").rowsBetween(-days, -1)
    mean = F.col("avg_compound")
    judged = topic_daily_sentiment(scored).select(
        "date", "topic", "articles", "avg_compound",
        F.avg(mean).over(past).alias("baseline_mean"), F.stddev_samp(mean).over(past).alias("baseline_stddev"),
        F.count(mean).over(past).alias("_days"), (F.max(mean).over(past) > F.min(mean).over(past)).alias("_varies"),
    ).filter((F.col("_days") == days) & F.col("_varies")).drop("_days", "_varies")
    z = (F.col("avg_compound") - F.col("baseline_mean")) / F.col("baseline_stddev")
    return judged.withColumn("z", z).filter(F.abs("z") >= limit).withColumn(
        "direction", F.when(F.col("z") < 0, F.lit("negative")).otherwise(F.lit("positive"))
    )


def sentiment_change_drivers(scored: DataFrame) -> DataFrame:
    """How much each publisher moved a topic's mean from one calendar month to the next.

    A publisher's contribution is what its rows lie off the earlier month's mean,
    as a share of the later month, less the same for the earlier month; the
    contributions of a topic's month add up to the change of its mean.
    """
    per = _topics(scored).groupBy(month_start(F.col("date")).alias("month_start"), "topic", "source_name").agg(
        F.count(F.lit(1)).alias("a"), F.sum(compound_units()).alias("s")
    )
    # Every month also counts as the earlier one of the month after it.
    later = per.select("month_start", "topic", "source_name", "a", "s", F.lit(0).alias("a0"), F.lit(0).alias("s0"))
    earlier = per.select(
        F.add_months("month_start", 1).alias("month_start"), "topic", "source_name", F.lit(0).alias("a"), F.lit(0).alias("s"),
        F.col("a").alias("a0"), F.col("s").alias("s0"),
    )
    sums = [F.sum(c).alias(c) for c in ("a", "s", "a0", "s0")]
    both = later.unionByName(earlier).groupBy("month_start", "topic", "source_name").agg(*sums)
    totals = both.groupBy("month_start", "topic").agg(
        F.sum("a").alias("n"), F.sum("a0").alias("n0"), F.try_divide(F.sum("s0"), F.sum("a0")).alias("m0")
    ).filter("n > 0 AND n0 > 0")
    contribution = F.expr("round(((s - a * m0) / n - (s0 - a0 * m0) / n0) / 10000D, 6)")
    return both.join(totals, ["month_start", "topic"]).select(
        "month_start", "topic", "source_name", F.col("a").alias("articles"), F.col("a0").alias("previous_articles"),
        contribution.alias("contribution"),
    )


def daily_sentiment_revisions(scored: DataFrame) -> DataFrame:
    """Per date and run that added articles of it: what was known by then, beside what is known now.

    ``scored``: date, added_snapshot and compound. Windows hold one row per date and run.
    """
    added = scored.groupBy("date", F.col("added_snapshot").alias("snapshot")).agg(
        F.count("*").alias("new_articles"), F.sum(compound_units()).alias("total"))
    so_far, whole = Window.partitionBy("date").orderBy("snapshot"), Window.partitionBy("date")
    known = added.select(
        "date", "snapshot", "new_articles", F.sum("new_articles").over(so_far).alias("articles"), F.sum("total").over(so_far).alias("total"),
        F.sum("new_articles").over(whole).alias("every"), F.sum("total").over(whole).alias("at_last"))
    mean = lambda total, n: F.col(total) / (F.col(n) * F.lit(10000.0))
    return known.select(
        "date", "snapshot", "new_articles", "articles", mean("total", "articles").alias("avg_compound"),
        (F.col("articles") / F.col("every")).alias("known_share"),
        (F.round(mean("total", "articles") - mean("at_last", "every"), 6) + 0.0).alias("distance"))


def compare_topic_sentiment(scored: DataFrame, least_urls: int = 30, sure: float = 1.96) -> DataFrame:
    """For each pair of topics, the difference of their mean compound and whether it may be chance.

    Rows of one link are not independent, so the error is counted by link. Topics that
    differ by more than ``sure`` standard errors are ``more negative`` or ``more
    positive``; with fewer than ``least_urls`` links in either they stay ``undecided``.
    Each link brings its few topics together, not its rows.
    """
    rows = _topics(scored).groupBy("topic", "url").agg(F.count("*").alias("n"), F.sum(compound_units()).alias("s"))
    topics = rows.groupBy("topic").agg(F.sum("n").alias("rows"), F.sum("s").alias("total"), F.count("*").alias("urls"))
    topics = topics.withColumn("mean", F.col("total") / (F.col("rows") * F.lit(10000.0)))
    # How far each link pulls the mean of its topic.
    pull = rows.join(topics, "topic").select(
        "topic", "url", ((F.col("s") / 10000.0 - F.col("n") * F.col("mean")) / F.col("rows")).alias("pull"))
    spread = topics.join(pull.groupBy("topic").agg(F.sum(F.col("pull") * F.col("pull")).alias("square")), "topic")
    other = pull.select(F.col("topic").alias("other_topic"), "url", F.col("pull").alias("other_pull"))
    both = pull.join(other, "url").filter(F.col("topic") < F.col("other_topic")).groupBy("topic", "other_topic").agg(
        F.sum(F.col("pull") * F.col("other_pull")).alias("shared"))
    # One row per topic is all there is to pair.
    listed = spread.agg(F.collect_list(F.struct("topic", "mean", "urls", "square")).alias("all"))
    pairs = listed.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")).filter("a.topic < b.topic")
    pairs = pairs.select(F.col("a.topic").alias("topic"), F.col("b.topic").alias("other_topic"), "a", "b").join(both, ["topic", "other_topic"], "left")
    error = F.sqrt(F.greatest(F.col("a.square") + F.col("b.square") - 2 * F.coalesce("shared", F.lit(0.0)), F.lit(0.0)))
    found = pairs.select(
        "topic", "other_topic", F.col("a.mean").alias("avg_compound"), F.col("b.mean").alias("other_avg_compound"),
        (F.col("a.mean") - F.col("b.mean")).alias("difference"), error.alias("standard_error"), F.least("a.urls", "b.urls").alias("urls"))
    verdict = (
        F.when(F.col("urls") < least_urls, "undecided")
        .when(F.col("difference") < -sure * F.col("standard_error"), "more negative")
        .when(F.col("difference") > sure * F.col("standard_error"), "more positive").otherwise("undecided"))
    return found.withColumn("verdict", verdict).drop("urls")
