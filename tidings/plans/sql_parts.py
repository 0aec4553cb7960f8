"""Shared DuckDB SQL fragments: the clean headline table as common table expressions.

The tests register each Parquet table as a DuckDB view under its own name
and run these statements as an independent statement of the results.
"""

from __future__ import annotations

from tidings.functions.text import NULL_MARKERS, WHITESPACE
from tidings.schemas import RAW_COLUMNS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


MARKERS_SQL = "(" + ", ".join(_quote(m) for m in NULL_MARKERS) + ")"
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
SHAPE_SQL = (
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"
)


def _marked(cols: list[str]) -> str:
    return ",\n    ".join(
        f"CASE WHEN {c} IN {MARKERS_SQL} THEN NULL ELSE {c} END AS {c}" for c in cols
    )


def clean_ctes(keep: str = "", source: str = "headline_snapshots") -> str:
    """CTEs ending in ``clean``: raw rows cleaned as the clean table defines.

    ``keep`` is an optional extra column (``snapshot``) that joins the
    duplicate check and is carried through.
    """
    keep_sel = f"{keep}, " if keep else ""
    return f"""
marked AS (
  SELECT {keep_sel}{_marked(RAW_COLUMNS)}
  FROM {source}
),
deduped AS (SELECT DISTINCT * FROM marked),
with_ts AS (
  SELECT *,
    CASE WHEN regexp_full_match(publishedAt, {SHAPE_SQL}) THEN
      try_strptime(substr(publishedAt, 1, 10) || 'T' || substr(publishedAt, 12, 8)
                   || '.' || rpad(substr(regexp_extract(publishedAt, '^.{{19}}\\.([0-9]+)', 1), 1, 6), 6, '0'),
                   '%Y-%m-%dT%H:%M:%S.%f')
      - to_minutes(CAST(
          CASE WHEN regexp_extract(publishedAt, '([+-][0-9]{{2}}:[0-9]{{2}})$', 1) = '' THEN 0
               ELSE (CASE WHEN substr(regexp_extract(publishedAt, '([+-][0-9]{{2}}:[0-9]{{2}})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(regexp_extract(publishedAt, '([+-][0-9]{{2}}:[0-9]{{2}})$', 1), 2, 2) AS INTEGER) * 60
                       + CAST(substr(regexp_extract(publishedAt, '([+-][0-9]{{2}}:[0-9]{{2}})$', 1), 5, 2) AS INTEGER))
          END AS BIGINT))
    END AS ts
  FROM deduped
  WHERE title IS NOT NULL
),
clean AS (
  SELECT {keep_sel}
    trim(title, {WHITESPACE_SQL}) AS title,
    coalesce(description, '') AS description,
    coalesce(content, '') AS content,
    coalesce(author, 'Unknown') AS author,
    ts AS publishedAt,
    url,
    trim(lower(topic), {WHITESPACE_SQL}) AS topic,
    source_name,
    CAST(ts AS DATE) AS date,
    CAST(hour(ts) AS INTEGER) AS hour,
    CAST(month(ts) AS INTEGER) AS month,
    dayname(ts) AS day_of_week
  FROM with_ts
  WHERE ts IS NOT NULL AND trim(title, {WHITESPACE_SQL}) <> '[Removed]'
)"""


CLEAN_CTES = clean_ctes()


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


_PUNCT_SQL = _quote(__import__("string").punctuation)
_WS_CLASS_SQL = (
    "'[' || chr(9) || '-' || chr(13) || chr(28) || '-' || chr(32) || chr(133) || chr(160) || chr(5760)"
    " || chr(8192) || '-' || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || ']+'"
)


def _step(acc: str, d: int, weight: float) -> str:
    """One modifier/negation step at distance ``d`` applied to ``acc``."""
    return f"""CASE WHEN i > {d} AND val{d} IS NULL THEN
      ({acc} + coalesce(
          (CASE WHEN role{d} = 'booster' THEN {_d(0.293)} WHEN role{d} = 'dampener' THEN {_d(-0.293)} END)
            * (CASE WHEN {acc} < 0 THEN {_d(-1.0)} ELSE {_d(1.0)} END)
          + (CASE WHEN up{d} AND cap_diff THEN (CASE WHEN {acc} > 0 THEN {_d(0.733)} ELSE {_d(-0.733)} END) ELSE {_d(0.0)} END),
          {_d(0.0)}) * {_d(weight)})
      * (CASE WHEN role{d} = 'negator' OR contains(lw{d}, 'n''t') THEN {_d(-0.74)} ELSE {_d(1.0)} END)
    ELSE {acc} END"""


def title_score_ctes(texts: str = "SELECT DISTINCT title FROM clean") -> str:
    """CTEs ending in ``title_scores(title, neg, neu, pos, compound)`` for the
    titles returned by ``texts``; titles without tokens get no row."""
    lag_cols = ",\n    ".join(
        f"lag(lw, {d}) OVER wt AS lw{d}, lag(val, {d}) OVER wt AS val{d}, "
        f"lag(role, {d}) OVER wt AS role{d}, lag(up, {d}) OVER wt AS up{d}"
        for d in (1, 2, 3)
    )
    return f"""
lexm AS (SELECT map_from_entries(list((lower(token), CAST(valence AS DOUBLE)))) AS m FROM lexicon),
modm AS (SELECT map_from_entries(list((lower(token), role))) AS m FROM modifiers),
score_texts AS ({texts}),
score_words AS (
  SELECT title,
    list_transform(list_filter(regexp_split_to_array(title, {_WS_CLASS_SQL}), lambda x: x <> ''),
                   lambda t: CASE WHEN length(trim(t, {_PUNCT_SQL})) <= 2 THEN t ELSE trim(t, {_PUNCT_SQL}) END) AS ws
  FROM score_texts WHERE title IS NOT NULL
),
score_toks AS (
  SELECT title, unnest(ws) AS w, generate_subscripts(ws, 1) AS i FROM score_words
),
score_toks2 AS (
  SELECT t.title, t.i, t.w, lower(t.w) AS lw, lexm.m[lower(t.w)] AS val, modm.m[lower(t.w)] AS role,
         (t.w = upper(t.w) AND t.w <> lower(t.w)) AS up
  FROM score_toks t, lexm, modm
),
score_feat AS (
  SELECT *,
    count(*) OVER (PARTITION BY title) AS n_tok,
    count(*) FILTER (WHERE up) OVER (PARTITION BY title) AS n_up,
    min(CASE WHEN lw = 'but' THEN i END) OVER (PARTITION BY title) AS but_at,
    {lag_cols}
  FROM score_toks2 WINDOW wt AS (PARTITION BY title ORDER BY i)
),
score_v0 AS (
  SELECT *, (n_up > 0 AND n_up < n_tok) AS cap_diff FROM score_feat
),
score_v1 AS (
  SELECT *, val + (CASE WHEN cap_diff AND up THEN (CASE WHEN val > 0 THEN {_d(0.733)} ELSE {_d(-0.733)} END) ELSE {_d(0.0)} END) AS a0
  FROM score_v0
),
score_v2 AS (SELECT *, {_step("a0", 1, 1.0)} AS a1 FROM score_v1),
score_v3 AS (SELECT *, {_step("a1", 2, 0.95)} AS a2 FROM score_v2),
score_v4 AS (SELECT *, {_step("a2", 3, 0.9)} AS a3 FROM score_v3),
score_v5 AS (
  SELECT title, i,
    CASE WHEN val IS NULL THEN {_d(0.0)}
         WHEN but_at IS NOT NULL AND i < but_at THEN a3 * {_d(0.5)}
         WHEN but_at IS NOT NULL AND i > but_at THEN a3 * {_d(1.5)}
         ELSE a3 END AS v
  FROM score_v4
),
score_lists AS (SELECT title, list(v ORDER BY i) AS vs FROM score_v5 GROUP BY title),
score_sums AS (
  SELECT l.title,
    list_reduce(vs, lambda a, x: a + x) AS total,
    list_reduce(list_transform(vs, lambda x: CASE WHEN x > 0 THEN x + 1 ELSE {_d(0.0)} END), lambda a, x: a + x) AS p,
    list_reduce(list_transform(vs, lambda x: CASE WHEN x < 0 THEN x - 1 ELSE {_d(0.0)} END), lambda a, x: a + x) AS nn,
    CAST(len(list_filter(vs, lambda x: x = 0)) AS DOUBLE) AS z,
    least(length(l.title) - length(replace(l.title, '!', '')), 4) * {_d(0.292)}
      + CASE WHEN length(l.title) - length(replace(l.title, '?', '')) > 3 THEN {_d(0.96)}
             WHEN length(l.title) - length(replace(l.title, '?', '')) > 1
               THEN (length(l.title) - length(replace(l.title, '?', ''))) * {_d(0.18)}
             ELSE {_d(0.0)} END AS e
  FROM score_lists l
),
score_adj AS (
  SELECT title, z,
    CASE WHEN total > 0 THEN total + e WHEN total < 0 THEN total - e ELSE {_d(0.0)} END AS s,
    CASE WHEN p > abs(nn) THEN p + e ELSE p END AS p2,
    CASE WHEN p < abs(nn) THEN nn - e ELSE nn END AS n2
  FROM score_sums
),
title_scores AS (
  SELECT title,
    round(abs(n2 / (p2 + abs(n2) + z)), 3) + {_d(0.0)} AS neg,
    round(abs(z / (p2 + abs(n2) + z)), 3) + {_d(0.0)} AS neu,
    round(abs(p2 / (p2 + abs(n2) + z)), 3) + {_d(0.0)} AS pos,
    round(greatest({_d(-1.0)}, least({_d(1.0)}, s / sqrt(s * s + {_d(15.0)}))), 4) + {_d(0.0)} AS compound
  FROM score_adj
)"""


SCORED_CTES = CLEAN_CTES + "," + title_score_ctes() + """,
scored AS (
  SELECT c.*,
    coalesce(t.neg, 0.0) AS neg, coalesce(t.neu, 0.0) AS neu,
    coalesce(t.pos, 0.0) AS pos, coalesce(t.compound, 0.0) AS compound,
    CASE WHEN coalesce(t.compound, 0.0) >= 0.05 THEN 'Positive'
         WHEN coalesce(t.compound, 0.0) <= -0.05 THEN 'Negative'
         ELSE 'Neutral' END AS sentiment_label
  FROM clean c LEFT JOIN title_scores t ON c.title = t.title
)"""

# Mean compound of a group, exact: integer ten-thousandths over the count.
AVG_COMPOUND_SQL = (
    "CAST(sum(CAST(round(compound * 10000) AS BIGINT)) AS DOUBLE)"
    " / (CAST(count(*) AS DOUBLE) * CAST(10000 AS DOUBLE))"
)
