"""A stored index from every word to the articles that mention it.

``words/run=<n>/`` holds the counts of the rows that run ``n`` of the clean table
added. Each file covers some articles whole and is sorted by word, so that a search
reads only the pages that may hold its word. ``indexed/run=<n>/`` is written after them
and makes them count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.reports import search_articles
from tidings.sources.tables import read_if_present

INDEX_DDL = "word STRING, url STRING, rows BIGINT, title_rows BIGINT"
NOT_IN_WORDS = r"[^\p{L}\p{Nd}_]+"
# Clean rows in a file: their words, about a million, are counted and sorted within a task's memory.
ROWS_A_FILE = 20_000
LINKS_BYTES = 16 * 1024 * 1024


def words_of(text: Column) -> Column:
    """The distinct words of a text: runs of letters, digits and underscores of any script, in lower case."""
    return F.array_distinct(F.transform(F.filter(F.split(text, NOT_IN_WORDS), lambda x: x != ""), F.lower))


def count_words(clean: DataFrame, parts: int) -> DataFrame:
    """(word, url, rows, title_rows): how many rows of an article hold the word, anywhere and in the title.

    Rows are dealt to ``parts`` by article before they are cut into words, so a link is
    moved once a row and not once a word.
    """
    dealt = clean.select("url", "title", "description", "content").repartition(parts, "url")
    text = F.concat_ws(" ", "title", "description", "content")
    rows = dealt.select("url", words_of(text).alias("words"), words_of(F.coalesce("title", F.lit(""))).alias("title_words"))
    mark = lambda words, in_title: F.transform(words, lambda x: F.struct(x.alias("word"), F.lit(in_title).alias("in_title")))
    told = F.concat(mark("title_words", True), mark(F.array_except("words", "title_words"), False))
    return rows.select("url", F.inline(told)).groupBy("word", "url").agg(
        F.count("*").alias("rows"), F.count_if("in_title").alias("title_rows"))


def indexed_run(spark: SparkSession, index: str) -> int:
    """The last run of the clean table that the index covers, -1 for a new index."""
    runs = read_if_present(spark, f"{index}/indexed")
    return -1 if runs is None else runs.agg(F.max("run")).collect()[0][0]


def add_rows(clean: DataFrame, index: str, run: int) -> None:
    """Index the rows that the clean table gained up to ``run``; a stopped run is simply repeated."""
    counts = count_words(clean, clean.count() // ROWS_A_FILE + 1).sortWithinPartitions("word", "url")
    # A file's links fit such a dictionary, so each is stored once and not with every word.
    writer = counts.write.mode("overwrite").option("compression", "zstd").option("parquet.dictionary.page.size", LINKS_BYTES)
    writer.parquet(f"{index}/words/run={run}")
    clean.sparkSession.range(1).select(F.lit(run).alias("covers")).write.mode("overwrite").parquet(f"{index}/indexed/run={run}")


def read_index(spark: SparkSession, index: str, word: str | None = None) -> DataFrame:
    """The index, one row per word and article; with ``word``, that word's articles alone."""
    last = indexed_run(spark, index)
    if last < 0:
        return spark.createDataFrame([], INDEX_DDL)
    parts = spark.read.schema(f"{INDEX_DDL}, run INT").parquet(f"{index}/words").filter(F.col("run") <= last)
    if word is not None:
        parts = parts.filter(F.col("word") == word.lower())
    if spark.read.parquet(f"{index}/indexed").filter(F.col("run") <= last).select("run").distinct().count() == 1:
        return parts.select("word", "url", "rows", "title_rows")  # One run counts each pair once.
    return parts.groupBy("word", "url").agg(F.sum("rows").alias("rows"), F.sum("title_rows").alias("title_rows"))


def search(clean: DataFrame, index: str, word: str) -> DataFrame:
    """The rows that ``search_articles`` finds for one word, looking only into articles that the index names."""
    links = read_index(clean.sparkSession, index, word).select("url")
    return search_articles(clean.join(links, "url", "left_semi").select(*clean.columns), word)
