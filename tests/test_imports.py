"""Importing landed files, and the reports added on top of the clean and scored tables."""

import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidings.operators import lexicon, sentiment, stories, terms
from tidings.plans import exports, headlines, history, lexicons
from tidings.plans import sentiment as tone
from tidings.plans import terms as words
from tidings.sources import files


def test_lexicon_lines(spark):
    lines = ["Good\t1.9\t0.5", " good \t 2.1\r", "flat\t0", "far\t4.5", "bare", "\t1.0", "  ", "bad\t-2", "odd\t1e0"]
    parsed = lexicon.parse_lexicon_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert {tuple(r) for r in lexicon.lexicon_from_lines(parsed).collect()} == {("good", 2.1), ("bad", -2.0)}
    assert {r.line_no for r in lexicon.unusable_lines(parsed).collect()} == {2, 3, 4, 5, 8}


def test_loose_snapshot_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.read_snapshot_files(spark, str(tmp_path))
    (tmp_path / "headlines_20260101_0800.csv").write_text('url,title,extra\nu1,"a, ""b""\r\n c ",x\nu1,NA,x\n', newline="")
    (tmp_path / "headlines_20260102_0800.csv").write_text("title,topic,url\nnew,health,u2\n")
    target = str(tmp_path / "table")
    for _ in range(2):  # importing again replaces the snapshots
        rows = history.import_snapshot_files(spark, str(tmp_path), target).select("snapshot", "title", "url", "topic")
        assert {tuple(r) for r in rows.collect()} == {
            ("20260101_0800", 'a, "b"\r\n c ', "u1", None), ("20260101_0800", None, "u1", None), ("20260102_0800", "new", "u2", "health")}
        assert rows.count() == 3
    latest = files.read_latest_snapshot(spark, str(tmp_path))
    assert [(r.title, r.url, r.topic, r.author) for r in latest.collect()] == [("new", "u2", "health", None)]


def test_imported_files_are_written_where_they_are_read(spark, tmp_path):
    for day in ("20260101", "20260102", "20260103"):
        (tmp_path / f"headlines_{day}_0800.csv").write_text("title,url\nmade up,u\nmade up,u\n,\n")
    context = spark.sparkContext
    context.setJobGroup("import", "import")
    try:
        rows = history.import_snapshot_files(spark, str(tmp_path), str(tmp_path / "table"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == 9 and rows.filter("title IS NULL AND url IS NULL").count() == 3
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("import") for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 2  # one looks for a file, the other reads and writes them all


def test_reports_need_a_stored_table(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.reports_from_stored_table(spark, sf001, str(tmp_path / "none"))
    headlines.clean_headlines(spark, sf001, str(tmp_path / "clean"))
    made = exports.reports_from_stored_table(spark, sf001, str(tmp_path / "clean"), str(tmp_path / "out"))
    assert len(made.collect()) == 14
    assert_matches(spark.read.parquet(str(tmp_path / "out/topic_mean_sentiment")), sf001, tone.TOPIC_MEAN_SENTIMENT_SQL)
    assert_matches(spark.read.parquet(str(tmp_path / "out/term_weights")), sf001, words.TERM_WEIGHTS_SQL)


def test_equal_lexicons_change_nothing(spark, sf001, tmp_path):
    given = lexicons.switch_lexicon(spark, sf001, str(tmp_path / "a"))
    counts = {r.topic: r.article_count for r in headlines.topic_counts(spark, sf001).collect()}
    assert {r.topic: r.articles for r in given.collect()} == counts


def test_stop_lists_of_any_length(spark):
    titles = spark.createDataFrame([("word1 apple apple",), ("Stock stocks stocks 2026",)], "title string")
    stops = spark.range(20_000).select(F.concat(F.lit("word"), "id").alias("word"))
    assert {tuple(r) for r in terms.top_words(titles, stops).collect()} == {("apple", 2), ("stocks", 2), ("stock", 1), ("2026", 1)}
    # A merged plural never names its group in a spelling that does not occur.
    assert {(r.term, r.frequency) for r in terms.term_weights(titles, stops).collect()} == {("Stock", 3), ("apple", 2)}


@pytest.mark.parametrize("joined", [False, True])
def test_tokens_match_in_any_case(spark, joined):
    lex = spark.createDataFrame([("good", 2.0), (":D", 2.3)], "token string, valence double")
    mods = spark.createDataFrame([("hardly", "dampener")], "token string, role string")
    texts = spark.createDataFrame([("HARDLY good",), ("so :D",)], "title string")
    score = sentiment._polarity_scores_joined if joined else sentiment.polarity_scores
    got = {r.title: r.scores.compound for r in score(texts, lex, mods, "title", "scores").collect()}
    # ':D' is upper case among mixed case, which moves it further from zero.
    assert got == {"HARDLY good": 0.5330, "so :D": pytest.approx(3.033 / (3.033**2 + 15) ** 0.5, abs=1e-4)}


def test_story_key_ignores_blank_and_padded_sources(spark):
    rows = spark.createDataFrame([("Big  Win - Alpha Post", " ALPHA Post"), ("Big Win - ", " "), ("Big Win", None)], "t string, s string")
    assert [r[0] for r in rows.select(stories.story_key(F.col("t"), F.col("s"))).collect()] == ["big win", "big win - ", "big win"]
