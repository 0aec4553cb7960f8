"""Declared schemas of every stored table, so no reader has to infer one."""

from __future__ import annotations

# Raw headline columns, in landed order (without the snapshot stamp).
RAW_COLUMNS = [
    "title", "description", "content", "author",
    "publishedAt", "url", "topic", "source_name",
]

# Raw snapshot table: the run stamp first, then the raw columns, all text.
SNAPSHOT_COLUMNS = ["snapshot", *RAW_COLUMNS]

RAW_DDL = ", ".join(f"{c} STRING" for c in RAW_COLUMNS)
SNAPSHOT_DDL = ", ".join(f"{c} STRING" for c in SNAPSHOT_COLUMNS)

# Clean headline table: raw columns typed, plus calendar parts.
CLEAN_COLUMNS = [*RAW_COLUMNS, "date", "hour", "month", "day_of_week"]
CLEAN_DDL = (
    "title STRING, description STRING, content STRING, author STRING, "
    "publishedAt TIMESTAMP, url STRING, topic STRING, source_name STRING, "
    "date DATE, hour INT, month INT, day_of_week STRING"
)

# Scored table: clean columns, then the four scores and the label.
SCORE_COLUMNS = ["neg", "neu", "pos", "compound"]
SCORED_COLUMNS = [*CLEAN_COLUMNS, *SCORE_COLUMNS, "sentiment_label"]
SCORED_DDL = CLEAN_DDL + (
    ", neg DOUBLE, neu DOUBLE, pos DOUBLE, compound DOUBLE, sentiment_label STRING"
)

# One returned article inside a landed search response.
ARTICLE_DDL = (
    "STRUCT<source: STRUCT<id: STRING, name: STRING>, author: STRING, title: STRING, "
    "description: STRING, url: STRING, urlToImage: STRING, publishedAt: STRING, "
    "content: STRING>"
)

# Landed search response, one row per request.
RESPONSE_DDL = (
    "response_id BIGINT, run_stamp STRING, fetched_at TIMESTAMP, query STRING, "
    "language STRING, page_size INT, sort_by STRING, status STRING, code STRING, "
    "message STRING, total_results BIGINT, articles ARRAY<" + ARTICLE_DDL + ">"
)

# Flattened article rows of successful responses.
FLAT_ARTICLE_COLUMNS = [
    "response_id", "position", "run_stamp", "fetched_at", "topic", "title",
    "description", "content", "author", "publishedAt", "url", "urlToImage",
    "source_id", "source_name",
]

LEXICON_DDL = "token STRING, valence DOUBLE"
MODIFIERS_DDL = "token STRING, role STRING"
