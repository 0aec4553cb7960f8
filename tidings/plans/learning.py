"""Headlines sorted by what their words say: trained topics and tone, and discovered themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import models, themes, word_ratings
from tidings.plans.headlines import clean_table
from tidings.plans.sentiment import scored_table
from tidings.session import new_work_dir
from tidings.sources.tables import read_lexicon, read_search_topics, stop_words


def topic_classifier(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Assign one of the configured search topics to every distinct headline, from its text.

    Learns from headlines that a configured search returned. ``held_out`` marks those
    kept from training. Writes ``<target>/model`` and ``<target>/metrics``.
    """
    topics = read_search_topics(spark, folder).select(F.lower(F.trim("topic")).alias("topic")).filter("topic <> ''")
    rows = clean_table(spark, folder).filter(F.col("title") != "").select("url", "title", "topic").distinct()
    learn_from = rows.join(topics, "topic", "left_semi")
    return models.train_and_label(learn_from, rows, "topic", target or new_work_dir(spark, "topic-model"))


def lexicon_label_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Label every distinct headline's tone from all its words, also where the lexicon knows none.

    Learns the lexicon's labels from headlines that hold a lexicon word. ``held_out``
    marks headlines kept from training. Writes ``<target>/model`` and ``<target>/metrics``.
    """
    rows = scored_table(spark, folder).filter(F.col("title") != "").select("url", "title", "sentiment_label").distinct()
    learn_from = rows.join(word_ratings.rated_titles(rows, read_lexicon(spark, folder)), "title", "left_semi")
    return models.train_and_label(learn_from, rows, "sentiment_label", target or new_work_dir(spark, "tone-model"), stop_words=[])


def headline_themes(spark: SparkSession, folder: str) -> DataFrame:
    """The recurring themes of each topic, and the theme of every distinct headline."""
    return themes.headline_themes(clean_table(spark, folder), stop_words(spark, folder, "in_report"))
