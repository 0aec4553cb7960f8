"""Recurring themes within the headlines of each topic.

A theme is a way of choosing words. Themes start from frequent words that stand with
certain others more often than chance, but not with each other. Each headline then goes to the theme that
makes its words most likely, and the themes' word counts are taken again from their
headlines, for a few rounds (classification EM for a mixture of word distributions).

All topics are worked at once. A headline is a number with a list of words; its text is
read once and met again only in the result. A word has one row with a count for each
theme, so a headline's words are joined once a round, however many themes there are, and
are added up where the headline lies. Weights are whole millionths, so results do not
depend on the order in which rows are added up.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import report_words
from tidings.session import cut_lineage

SEED_WORDS = 60
SMOOTHING = 0.5
MILLION = 1_000_000
NO_TOPIC = "\0"
# Up to so many words of all topics, their weights go to every task; more are joined by a shuffle.
SENT_WORDS = 300_000
# News searches return headlines as "<headline> - <publisher>".
PUBLISHER = r"\s+-\s+[^-]{1,60}$"


def headline_words(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``titles`` with the distinct report words of each headline, without numbers, stop words and the publisher's name."""
    told = F.regexp_replace("title", PUBLISHER, "")
    stopped = stop_words.agg(F.collect_list("word")).scalar()
    words = F.filter(report_words(told), lambda x: ~x.rlike("^[0-9_]+$"))
    return titles.withColumn("words", F.array_except(words, stopped))


def each_word(headlines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``word``, one row for each word of a headline; one without words has a null."""
    return headlines.select(*columns, F.explode_outer("words").alias("word"))


def choose_seeds(headlines: DataFrame, themes: int) -> DataFrame:
    """(topic, word, theme): for each topic up to ``themes`` words that each draw others of their own.

    Only the ``SEED_WORDS`` most frequent words of a topic are compared, so a topic has
    at most the square of that many counts of pairs.
    """
    order = Window.partitionBy("topic").orderBy(F.desc("count"), "word")
    words = each_word(headlines, "number", "topic").filter("word IS NOT NULL")
    often = words.groupBy("topic", "word").count().withColumn("place", F.row_number().over(order))
    held = words.join(F.broadcast(often.filter(F.col("place") <= SEED_WORDS).select("topic", "word")), ["topic", "word"])
    held = held.groupBy("topic", "number").agg(F.collect_set("word").alias("words"))
    pairs = held.select("topic", F.explode("words").alias("word"), "words").select("topic", "word", F.explode("words").alias("other"))

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        together = rows.pivot(index="word", columns="other", values="count").fillna(0).sort_index()
        size = pd.Series({word: together.at[word, word] for word in together.index}, dtype=float)
        by_chance = pd.DataFrame(size.to_numpy()[:, None] * size.to_numpy() / rows["titles"].iloc[0], together.index, together.index)
        # Words of a theme stand together beyond chance, words of every theme do not.
        pull = (together - by_chance).clip(lower=0).sum() - size + size**2 / rows["titles"].iloc[0] + 1e-3 * size
        chosen: list[str] = []
        while len(chosen) < min(themes, len(size)):
            chosen.append(pull.drop(chosen).idxmax())
            pull /= (together[chosen[-1]] / by_chance[chosen[-1]]).clip(lower=1) ** 4
        return pd.DataFrame({"topic": rows["topic"].iloc[0], "word": chosen, "theme": range(1, len(chosen) + 1)})

    counted = pairs.groupBy("topic", "word", "other").count().join(held.groupBy("topic").agg(F.count("*").alias("titles")), "topic")
    return counted.groupBy("topic").applyInPandas(pick, "topic string, word string, theme int")


def _weight(count: str, total: str, choices: Column) -> Column:
    """The logarithm of a smoothed share, in whole millionths."""
    return F.round(F.log((F.col(count) + SMOOTHING) / (F.col(total) + SMOOTHING * choices)) * MILLION).cast("long")


def reassign(headlines: DataFrame, found: DataFrame, themes: int, send: bool) -> DataFrame:
    """One round: each headline's likeliest theme, given the themes (``number, topic, theme``) found so far.

    With ``send`` the words' weights go to every task, so that no headline's words are shuffled.
    """
    numbers = range(1, themes + 1)
    placed = headlines.join(found.filter("theme IS NOT NULL").select("number", "theme"), "number")
    counts = each_word(placed, "topic", "theme").filter("word IS NOT NULL").groupBy("topic", "word").agg(
        *(F.count_if(F.col("theme") == n).alias(f"n{n}") for n in numbers))
    totals = counts.groupBy("topic").agg(F.count("*").alias("vocabulary"), *(F.sum(f"n{n}").alias(f"all{n}") for n in numbers))
    sizes = found.groupBy("topic").agg(F.count("theme").alias("placed"), *(F.count_if(F.col("theme") == n).alias(f"size{n}") for n in numbers))
    model = counts.join(F.broadcast(totals), "topic").select("topic", "word", *(_weight(f"n{n}", f"all{n}", F.col("vocabulary")).alias(f"w{n}") for n in numbers))
    likely = each_word(headlines, "number", "topic").join(F.broadcast(model) if send else model, ["topic", "word"], "left")
    likely = likely.groupBy("number", "topic").agg(*(F.sum(f"w{n}").alias(f"w{n}") for n in numbers))
    # Themes without headlines stay empty; of equal scores the lower number counts.
    score = lambda n: F.coalesce(F.col(f"w{n}"), F.lit(0)) + _weight(f"size{n}", "placed", F.lit(themes))
    best = F.array_max(F.array(*(F.when(F.col(f"size{n}") > 0, F.struct(score(n).alias("score"), F.lit(-n).alias("theme"))) for n in numbers)))
    return likely.join(F.broadcast(sizes), "topic").select("number", "topic", F.coalesce(-best["theme"], F.lit(1)).alias("theme"))


def name_themes(headlines: DataFrame, found: DataFrame, named_by: int) -> DataFrame:
    """(topic, theme, theme_words): the words that a theme's headlines hold most beyond their share in the topic."""
    placed = headlines.join(found.select("number", "theme"), "number")
    counts = each_word(placed, "topic", "theme").filter("word IS NOT NULL").groupBy("topic", "theme", "word").agg(F.count("*").alias("n"))
    whole, own = Window.partitionBy("topic", "word"), Window.partitionBy("topic", "theme")
    sizes = found.groupBy("topic", "theme").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("all", F.sum("size").over(Window.partitionBy("topic")))
    beyond = F.col("n") - F.sum("n").over(whole) * F.col("size") / F.col("all")
    ranked = counts.join(sizes, ["topic", "theme"]).withColumn("beyond", F.round(beyond, 6))
    ranked = ranked.withColumn("place", F.row_number().over(own.orderBy(F.desc("beyond"), "word"))).filter(F.col("place") <= named_by)
    listed = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"])
    return ranked.groupBy("topic", "theme").agg(listed.alias("theme_words"))


def headline_themes(clean: DataFrame, stop_words: DataFrame, themes: int = 8, rounds: int = 6, named_by: int = 5) -> DataFrame:
    """(topic, title, theme, theme_words): every distinct headline of each topic, with its theme.

    Themes are numbered from 1 in each topic, at most ``themes``. Headlines without
    words go to the topic's largest theme; a null topic is a topic of its own.
    """
    titles = clean.select(F.coalesce("topic", F.lit(NO_TOPIC)).alias("topic"), "title").distinct()
    headlines = cut_lineage(headline_words(titles, stop_words).withColumn("number", F.monotonically_increasing_id()))
    words = each_word(headlines, "number", "topic")
    send = words.select("topic", "word").distinct().count() <= SENT_WORDS
    seeded = words.join(F.broadcast(choose_seeds(headlines, themes)), ["topic", "word"], "left")
    found = seeded.groupBy("number", "topic").agg(F.min("theme").alias("theme"))
    for _ in range(rounds):
        found = cut_lineage(reassign(headlines, found, themes, send))
    named = found.join(F.broadcast(name_themes(headlines, found, named_by)), ["topic", "theme"], "left").drop("topic")
    named = headlines.select("number", "topic", "title").join(named, "number")
    return named.select(F.nullif("topic", F.lit(NO_TOPIC)).alias("topic"), "title", "theme", F.coalesce("theme_words", F.array().cast("array<string>")).alias("theme_words"))
