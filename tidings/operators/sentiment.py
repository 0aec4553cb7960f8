"""Lexicon-and-rules sentiment scoring of headlines, as Spark expressions.

The rules follow the published description of the VADER method (Hutto and
Gilbert, ICWSM 2014): word valences from a lexicon, degree modifiers,
negation, capitals, a contrastive "but", and punctuation emphasis,
normalised into a compound score in [-1, 1] plus positive, neutral and
negative proportions.

Plan shape. The lexicon and the modifier list are small configuration
tables. When they fit under ``MAX_LOOKUP_ENTRIES`` they are turned into map
literals, and every title is scored by higher-order array functions inside
the JVM, row by row, with no shuffle and no Python worker: scoring a table
costs one pass over it, wherever its rows are. Larger lexicons take the
join path instead: distinct titles are exploded into tokens, joined with
the lexicon (Spark picks broadcast or sort-merge by size), regrouped per
title and scored by the same rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import ASCII_PUNCTUATION, is_upper, split_whitespace

# Rule constants of the method.
BOOSTER_STEP = 0.293          # a booster adds this (a dampener subtracts it)
CAPS_STEP = 0.733             # an upper-case word among mixed case moves this much
NEGATION_FACTOR = -0.74       # a negator before a word multiplies its valence by this
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)  # modifier weight at distance 1, 2, 3
BUT_BEFORE = 0.5              # valences before the first "but"
BUT_AFTER = 1.5               # valences after it
EXCLAIM_STEP = 0.292          # emphasis per '!'
EXCLAIM_MAX = 4               # at most this many '!' count
QUESTION_STEP = 0.18          # emphasis per '?' when there are two or three
QUESTION_MAX = 0.96           # emphasis when there are more than three '?'
NORMALIZE_ALPHA = 15.0        # compound = s / sqrt(s^2 + alpha)
LABEL_THRESHOLD = 0.05        # compound >= +t is Positive, <= -t Negative

MAX_LOOKUP_ENTRIES = 10_000

SCORES_DDL = "neg DOUBLE, neu DOUBLE, pos DOUBLE, compound DOUBLE"


@dataclass(frozen=True)
class Lookups:
    """Lexicon and modifier lists as map literals for in-row lookups.

    ``valence_keys`` and ``role_keys`` hold the same tokens as literal lists:
    a membership test against them is a hash-set probe, so the (linear) map
    lookup runs only for the few tokens that are in a list.
    """

    valence: Column
    role: Column
    valence_keys: tuple = ()
    role_keys: tuple = ()


def load_lookups(lexicon: DataFrame, modifiers: DataFrame,
                 max_entries: int = MAX_LOOKUP_ENTRIES) -> Lookups | None:
    """Bring the lexicon and modifiers to the driver as map literals.

    Returns None when either table holds more than ``max_entries`` rows, so
    the caller can take the join path. The size is checked with a bounded
    fetch; nothing unbounded is collected.
    """
    both = lexicon.select(
        "token", F.col("valence").cast("double").alias("valence"), F.lit(None).cast("string").alias("role")
    ).limit(max_entries + 1).unionByName(
        modifiers.select("token", F.lit(None).cast("double").alias("valence"), "role").limit(max_entries + 1)
    )
    both = both.withColumn("key", F.lower("token"))
    rows = both.collect()  # at most 2 * (max_entries + 1) rows, one job
    lex = [r for r in rows if r.role is None]
    mods = [r for r in rows if r.role is not None]
    if len(lex) > max_entries or len(mods) > max_entries:
        return None
    lex_map = {r.key: float(r.valence) for r in _by_token(lex) if r.valence is not None}
    mod_map = {r.key: r.role for r in _by_token(mods)}
    return Lookups(
        valence=_map_literal(lex_map, "double"), role=_map_literal(mod_map, "string"),
        valence_keys=tuple(F.lit(k) for k in sorted(lex_map)), role_keys=tuple(F.lit(k) for k in sorted(mod_map)),
    )


def _by_token(rows: list) -> list:
    """Rows with a token in its order: of spellings that differ only in case, the last counts."""
    return sorted((r for r in rows if r.token is not None), key=lambda r: r.token)


def keyed_tokens(table: DataFrame, value: str) -> DataFrame:
    """``lw`` and ``value`` of a token table, one row per lower-cased token."""
    known = table.filter(F.col("token").isNotNull() & F.col(value).isNotNull())
    return known.groupBy(F.lower("token").alias("lw")).agg(F.max_by(value, "token").alias(value))


_SEP = "\u0000"


def _map_literal(d: dict, value_type: str) -> Column:
    """A map literal built from two joined strings (a handful of JVM calls, not
    one per entry); the optimizer folds it into a single constant."""
    if not d:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = sorted(d)
    key_arr = F.split(F.lit(_SEP.join(keys)), _SEP)
    val_arr = F.split(F.lit(_SEP.join(repr(d[k]) if value_type == "double" else d[k] for k in keys)), _SEP)
    return F.map_from_arrays(key_arr, val_arr.cast(f"array<{value_type}>"))


def sentiment_words(text: Column) -> Column:
    """Whitespace tokens with ASCII punctuation stripped from both ends,
    unless stripping leaves two characters or fewer."""
    punct = F.lit(ASCII_PUNCTUATION)

    def strip(t: Column) -> Column:
        return _let(F.btrim(t, punct), lambda s: F.when(F.length(s) <= 2, t).otherwise(s))

    return F.transform(split_whitespace(text), strip)


def _lookup(m: Column, keys: tuple, key: Column) -> Column:
    if not keys:
        return F.try_element_at(m, key)
    return F.when(key.isin(*keys), F.try_element_at(m, key))


def _token_structs(words: Column, lookups: Lookups) -> Column:
    def tok(w: Column) -> Column:
        return _let(F.lower(w), lambda lw: F.struct(
            w.alias("w"), lw.alias("lw"),
            _lookup(lookups.valence, lookups.valence_keys, lw).alias("val"),
            _lookup(lookups.role, lookups.role_keys, lw).alias("role"),
            ((w == F.upper(w)) & (w != lw)).alias("up"),
        ))

    return F.transform(words, tok)


def _emphasis(text: Column) -> Column:
    """Punctuation emphasis of the whole text: '!' and '?' counts."""
    t = F.coalesce(text, F.lit(""))
    bangs = F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))
    quests = F.length(t) - F.length(F.replace(t, F.lit("?"), F.lit("")))
    ep = F.least(bangs, F.lit(EXCLAIM_MAX)) * F.lit(EXCLAIM_STEP)
    qp = (
        F.when(quests > 3, F.lit(QUESTION_MAX))
        .when(quests > 1, quests * F.lit(QUESTION_STEP))
        .otherwise(F.lit(0.0))
    )
    return ep + qp


def _raw_valence(toks: Column, cap_diff: Column) -> Column:
    """Per-token valence after capitals, degree modifiers and negation."""

    def one(t: Column, i: Column) -> Column:
        base = t["val"]
        caps = F.when(cap_diff & t["up"], F.when(base > 0, F.lit(CAPS_STEP)).otherwise(F.lit(-CAPS_STEP)))
        v0 = base + F.coalesce(caps, F.lit(0.0))

        def at_distance(acc: Column, d: Column) -> Column:
            p = F.get(toks, i - d)
            weight = (
                F.when(d == 1, F.lit(DISTANCE_WEIGHTS[0]))
                .when(d == 2, F.lit(DISTANCE_WEIGHTS[1]))
                .otherwise(F.lit(DISTANCE_WEIGHTS[2]))
            )
            step = (
                F.when(p["role"] == "booster", F.lit(BOOSTER_STEP))
                .when(p["role"] == "dampener", F.lit(-BOOSTER_STEP))
            )
            signed = F.when(acc < 0, -step).otherwise(step)
            cap_bump = F.when(
                p["up"] & cap_diff, F.when(acc > 0, F.lit(CAPS_STEP)).otherwise(F.lit(-CAPS_STEP))
            ).otherwise(F.lit(0.0))
            moved = acc + F.coalesce(signed + cap_bump, F.lit(0.0)) * weight
            negated = (p["role"] == "negator") | F.contains(p["lw"], F.lit("n't"))
            after = F.when(negated, moved * F.lit(NEGATION_FACTOR)).otherwise(moved)
            return F.when(p.isNotNull() & p["val"].isNull(), after).otherwise(acc)

        v = F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), v0, at_distance)
        return F.when(base.isNull(), F.lit(0.0)).otherwise(v)

    return F.transform(toks, one)


def _contrast(vals: Column, but_at: Column) -> Column:
    """Scale valences before the first 'but' by 0.5 and after it by 1.5."""

    def one(v: Column, i: Column) -> Column:
        pos1 = i + 1
        return (
            F.when((but_at > 0) & (pos1 < but_at), v * F.lit(BUT_BEFORE))
            .when((but_at > 0) & (pos1 > but_at), v * F.lit(BUT_AFTER))
            .otherwise(v)
        )

    return F.transform(vals, one)


def round_half_away(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero; -0.0 becomes 0.0."""
    return F.round(x, places) + F.lit(0.0)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``: a one-element array
    mapped by a lambda. Keeps each intermediate a single expression even
    where the optimizer inlines the score into a filter."""
    return F.get(F.transform(F.array(value), body), 0)


def score_struct(text: Column, toks: Column) -> Column:
    """``struct<neg, neu, pos, compound>`` from a text and its token structs.

    Token structs carry ``w`` (token), ``lw`` (lower case), ``val`` (lexicon
    valence or null), ``role`` (modifier role or null) and ``up`` (upper case).
    """

    def with_tokens(tk: Column) -> Column:
        n = F.size(tk)
        n_up = F.size(F.filter(tk, lambda t: t["up"]))
        feats = F.struct(
            ((n_up > 0) & (n_up < n)).alias("cap"),
            F.array_position(F.transform(tk, lambda t: t["lw"]), F.lit("but")).alias("but"),
            _emphasis(text).alias("e"),
        )
        return _let(feats, lambda f: _let(_contrast(_raw_valence(tk, f["cap"]), f["but"]),
                                          lambda vals: _finish(vals, f["e"])))

    return _let(toks, with_tokens)


def _finish(vals: Column, e: Column) -> Column:
    sums = F.struct(
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + x).alias("total"),
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x > 0, x + 1).otherwise(F.lit(0.0))).alias("p"),
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x < 0, x - 1).otherwise(F.lit(0.0))).alias("n"),
        F.size(F.filter(vals, lambda x: x == 0)).cast("double").alias("z"),
        (F.size(vals) > 0).alias("has"),
    )

    def adjusted(g: Column) -> Column:
        total, p, nn = g["total"], g["p"], g["n"]
        return F.struct(
            F.when(total > 0, total + e).when(total < 0, total - e).otherwise(F.lit(0.0)).alias("s"),
            F.when(p > F.abs(nn), p + e).otherwise(p).alias("p2"),
            F.when(p < F.abs(nn), nn - e).otherwise(nn).alias("n2"),
            g["z"].alias("z"), g["has"].alias("has"),
        )

    def final(a: Column) -> Column:
        s, p2, n2, z, has = a["s"], a["p2"], a["n2"], a["z"], a["has"]
        compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA))))
        denom = p2 + F.abs(n2) + z
        zero = F.lit(0.0)
        return F.struct(
            F.when(has, round_half_away(F.abs(n2 / denom), 3)).otherwise(zero).alias("neg"),
            F.when(has, round_half_away(F.abs(z / denom), 3)).otherwise(zero).alias("neu"),
            F.when(has, round_half_away(F.abs(p2 / denom), 3)).otherwise(zero).alias("pos"),
            F.when(has, round_half_away(compound, 4)).otherwise(zero).alias("compound"),
        )

    return _let(sums, lambda g: _let(adjusted(g), final))


_EMPTY_TOKS = "array<struct<w:string,lw:string,val:double,role:string,up:boolean>>"


def score_column(text: Column, lookups: Lookups, words: Callable[[Column], Column] = sentiment_words) -> Column:
    """Scores of a text column by in-row lookups; null or empty text scores 0."""
    toks = F.coalesce(_token_structs(words(text), lookups), F.array().cast(_EMPTY_TOKS))
    return score_struct(text, toks)


def add_scores(df: DataFrame, lookups: Lookups, text_col: str = "title",
               out_col: str = "scores", words: Callable[[Column], Column] = sentiment_words) -> DataFrame:
    """Adds ``out_col`` (struct of neg, neu, pos, compound) by in-row lookups."""
    return df.select("*", score_column(F.col(text_col), lookups, words).alias(out_col))


def polarity_scores(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    text_col: str = "title", out_col: str = "scores",
                    words: Callable[[Column], Column] = sentiment_words) -> DataFrame:
    """Adds ``out_col``: struct of neg, neu, pos and compound for ``text_col``.

    ``words`` splits a text into the tokens that are looked up.
    """
    lookups = load_lookups(lexicon, modifiers)
    if lookups is not None:
        return add_scores(df, lookups, text_col, out_col, words)
    return _polarity_scores_joined(df, lexicon, modifiers, text_col, out_col, words)


def _polarity_scores_joined(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                            text_col: str, out_col: str,
                            words: Callable[[Column], Column] = sentiment_words) -> DataFrame:
    """Join path for lexicons too large to inline: score each distinct text once."""
    texts = df.select(F.col(text_col).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
    toks = texts.select("_text", F.posexplode(words(F.col("_text"))).alias("pos", "w"))
    toks = toks.withColumn("lw", F.lower("w")).withColumn("up", is_upper(F.col("w")))
    lex = keyed_tokens(lexicon, "valence").select("lw", F.col("valence").cast("double").alias("val"))
    mods = keyed_tokens(modifiers, "role")
    joined = toks.join(lex, "lw", "left").join(mods, "lw", "left")
    per_text = joined.groupBy("_text").agg(
        F.array_sort(F.collect_list(F.struct("pos", "w", "lw", "val", "role", "up"))).alias("_toks")
    )
    scored = per_text.select("_text", score_struct(F.col("_text"), F.col("_toks")).alias(out_col))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("neg", "neu", "pos", "compound")])
    out = df.join(scored, df[text_col].eqNullSafe(scored["_text"]), "left").drop("_text")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), zero))


def label_sentiment(df: DataFrame, threshold: float = LABEL_THRESHOLD,
                    score_col: str = "compound", out_col: str = "sentiment_label") -> DataFrame:
    """Positive at compound >= threshold, Negative at <= -threshold, else Neutral."""
    def classify(c: Column) -> Column:
        return (
            F.when(c.isNull() | F.isnan(c), F.lit("Neutral"))
            .when(c >= F.lit(threshold), F.lit("Positive"))
            .when(c <= F.lit(-threshold), F.lit("Negative"))
            .otherwise(F.lit("Neutral"))
        )

    # The score is bound once, so a filter on the label that the optimizer
    # pushes below the scoring projection evaluates the score only once.
    label = _let(F.col(score_col), classify)
    return df.withColumn(out_col, label)


def score_headlines(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Clean rows plus ``neg, neu, pos, compound, sentiment_label``; row count unchanged."""
    scored = polarity_scores(clean, lexicon, modifiers, "title", "_scores")
    cols = [c for c in clean.columns]
    return scored.select(
        *cols, *[F.col("_scores")[c].alias(c) for c in ("neg", "neu", "pos", "compound")]
    ).transform(label_sentiment)


def lexicon_coverage(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame | None = None) -> DataFrame:
    """Per topic: titles, titles with a lexicon word, coverage and token counts."""
    spark = clean.sparkSession
    mods = modifiers if modifiers is not None else spark.createDataFrame([], "token string, role string")
    lookups = load_lookups(lexicon, mods)
    if lookups is not None:
        toks = sentiment_words(F.col("title"))
        per_row = clean.select(
            "topic",
            F.coalesce(F.size(toks), F.lit(0)).alias("_tokens"),
            F.coalesce(
                F.size(F.filter(toks, lambda w: _lookup(lookups.valence, lookups.valence_keys, F.lower(w)).isNotNull())),
                F.lit(0),
            ).alias("_rated"),
        )
    else:
        texts = clean.select("title").filter(F.col("title").isNotNull()).distinct()
        words = texts.select("title", F.explode(sentiment_words(F.col("title"))).alias("w"))
        words = words.join(keyed_tokens(lexicon, "valence").select(F.col("lw").alias("_lw"), F.lit(1).alias("_hit")),
                           F.lower(F.col("w")) == F.col("_lw"), "left")
        per_title = words.groupBy("title").agg(
            F.count(F.lit(1)).alias("_tokens"), F.count("_hit").alias("_rated")
        )
        per_row = clean.join(per_title, "title", "left").select(
            "topic", F.coalesce("_tokens", F.lit(0)).alias("_tokens"),
            F.coalesce("_rated", F.lit(0)).alias("_rated"),
        )
    return per_row.groupBy("topic").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("_rated") > 0).alias("rated_titles"),
        (F.count_if(F.col("_rated") > 0) / F.count(F.lit(1))).alias("coverage"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.sum("_rated").cast("bigint").alias("rated_tokens"),
    )
