import random
import re

import pytest
from pyspark.sql import functions as F

from tidings.operators import themes as themes_module
from tidings.operators import word_ratings
from tidings.operators.themes import headline_themes
from tidings.plans import exports, lexicons
from tests.oracle import assert_matches

# Invented vocabularies: each topic has three themes, which share their common words.
PLANTED = {
    "science": ["comet orbit telescope galaxy", "coral reef ocean plankton", "fossil bone cave skull"],
    "sports": ["tennis racket serve court", "marathon runner sprint track", "goal keeper penalty striker"],
    None: ["rain storm flood wind", "tram train bus ferry", "bread cheese soup salad"],
}


def test_planted_themes_are_recovered(spark):
    draw, rows = random.Random(4), []
    for topic, themes in PLANTED.items():
        for planted, words in enumerate(themes):
            for _ in range(60 - 15 * planted):
                told = draw.sample(words.split(), 3) + draw.sample(["new", "report", "today", "plan"], 2)
                rows.append((topic, " ".join(draw.sample(told, 5)) + " - Comet Daily", planted))
    clean = spark.createDataFrame(rows, "topic string, title string, planted int").repartition(5)
    stop_words = spark.createDataFrame([("the",)], "word string")
    found = headline_themes(clean.union(spark.createDataFrame([("sports", "", -1)], clean.schema)), stop_words, themes=3)
    assert found.count() == clean.select("topic", "title").distinct().count() + 1
    pairs = found.join(clean, found["title"].eqNullSafe(clean["title"]) & found["topic"].eqNullSafe(clean["topic"]))
    sizes = pairs.groupBy(found["topic"], "theme", "planted").count().groupBy("topic", "theme").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    counted = sizes.collect()
    assert len(counted) == 9 and sum(row.most for row in counted) >= 0.95 * sum(row["all"] for row in counted)
    again = headline_themes(clean.repartition(3), stop_words, themes=3)
    assert again.exceptAll(found).isEmpty()
    assert headline_themes(clean.limit(0), stop_words).collect() == []


def test_rounds_do_not_move_the_headlines_text(spark, monkeypatch):
    plans, cut = [], themes_module.cut_lineage

    def note(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return cut(table)

    monkeypatch.setattr(themes_module, "cut_lineage", note)
    rows = [("science", f"comet orbit {i} - Daily") for i in range(20)] + [("science", f"coral reef {i}") for i in range(20)]
    stop_words = spark.createDataFrame([("the",)], "word string")
    found = headline_themes(spark.createDataFrame(rows, "topic string, title string"), stop_words, themes=2, rounds=2)
    assert found.count() == 40 and len(plans) == 3
    assert not any(re.search(r"hashpartitioning\([^)]*title", plan) for plan in plans[1:])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_learnt_ratings_match_sql(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    learnt = lexicons.extend_lexicon(spark, folder, str(tmp_path))
    assert_matches(learnt, folder, lexicons.EXTEND_LEXICON_SQL)
    lexicon = spark.read.parquet(f"{folder}/lexicon.parquet").select("token", "valence")
    extended = spark.read.parquet(str(tmp_path / "lexicon"))
    assert extended.count() == lexicon.count() + learnt.count() and lexicon.exceptAll(extended).isEmpty()
    report = spark.read.parquet(str(tmp_path / "report")).collect()[0]
    assert report.right > report.right_if_neutral
    assert not spark.read.parquet(str(tmp_path / "labels")).filter("sentiment_label <> 'Neutral'").isEmpty()


def test_words_of_bad_news_are_rated_below_zero(spark):
    rows = [(f"Zorp {i} gloom", -0.5) for i in range(50)] + [(f"zorp! {i} GLEE", 0.6) for i in range(50)]
    scored = spark.createDataFrame(rows, "title string, compound double")
    learnt = {row.token: row for row in word_ratings.learn_ratings(scored, spark.createDataFrame([("known",)], "token string")).collect()}
    assert set(learnt) == {"zorp", "gloom", "glee"} and learnt["zorp"].titles == 100
    assert learnt["gloom"].valence < -1 < 1 < learnt["glee"].valence


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dashboard_facts_keep_one_row_per_key(spark, request, which):
    folder = request.getfixturevalue(which)
    facts = exports.dashboard_facts(spark, folder)
    assert_matches(facts, folder, exports.DASHBOARD_FACTS_SQL)
    assert facts.groupBy("date", "topic", "source_name", "sentiment_label").count().filter("count > 1").isEmpty()
