"""Find secrets in texts: fixed patterns, and strings that look random.

Two character Markov models, one of secret values and one of ordinary words,
score every long run of key characters. A run is a secret if it is likelier under
the first. Both are trained on values and words that the patterns tell apart.
Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import spread_sample

KINDS = ("assign", "access", "hex", "random")
# An assigned value, an access key id, a long hexadecimal number.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 12
SPAN = "struct<start: int, kind: int, end: int>"
# Characters of RUN lie between '+' (43) and 'z' (122).
FIRST_CODE, CODES = 43, 80
# Numbers, dates and paths join these in any order, so they speak for no secret.
PLAIN = "0123456789-_/"
BLOCK = 200


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, kind: str, add, view=None) -> Column:
    """Walk an array from left to right: (at, kept), the last place and an array of ``kind``.

    ``add(at, item, seen)`` gives the next place, whether to keep something, and what.
    ``seen`` is what ``view(at, block)`` makes once per block of items. Appending copies
    a block's results only, so the time grows with the items and not with their square.
    """

    def block(done: Column, own: Column) -> Column:
        def one(seen: Column, so_far: Column, item: Column) -> Column:
            at, fits, what = add(so_far["at"], item, seen)
            kept = F.concat(so_far["kept"], F.array(what).cast(f"array<{kind}>"))
            return F.struct(at.cast("int").alias("at"), F.when(fits, kept).otherwise(so_far["kept"]).alias("kept"))

        start = F.struct(done["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("kept"))
        walked = _bound(view(done["at"], own) if view else done["at"], lambda seen: F.aggregate(own, start, lambda so_far, item: one(seen, so_far, item)))
        return _bound(walked, lambda x: F.struct(x["at"].alias("at"), F.concat(done["kept"], F.array(x["kept"])).alias("kept")))

    blocks = _bound(items, lambda x: F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / BLOCK).cast("int")), lambda i: F.slice(x, i * BLOCK + 1, F.lit(BLOCK))))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("kept"))
    return F.aggregate(blocks, none, block, lambda done: F.struct(done["at"].alias("at"), F.flatten(done["kept"]).alias("kept")))


def _spans(text: Column, pattern: str, kind: int, keep=None, needs: tuple[str, ...] = ()) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end), counted in code points.

    Splitting by the pattern gives what lies between the matches, so their places
    are sums of lengths. Texts without any of the characters ``needs`` cannot match,
    which is cheaper to see.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def add(at: Column, step: Column, _: Column) -> tuple[Column, Column, Column]:
        start = at + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        fits = step["match"].isNotNull() if keep is None else step["match"].isNotNull() & keep(step["match"])
        return end, fits, F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))

    none = F.array().cast(f"array<{SPAN}>")
    every = _scan(steps, SPAN, add)["kept"]
    possible = reduce(or_, [F.contains(text, F.lit(part)) for part in needs]) if needs else F.lit(True)
    return F.when(possible & F.regexp_like(text, F.lit(pattern)), every).otherwise(none)


def _base_spans(text: Column) -> Column:
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= LEAST_VALUE
    return F.concat(_spans(text, ASSIGN, 0, long_value, (":", "=")), _spans(text, ACCESS, 1, None, ("AKIA",)), _spans(text, HEX, 2))


def _pair_code(text: Column, at: Column) -> Column:
    code = lambda place: F.ascii(F.substring(text, place, 1)) - FIRST_CODE
    return code(at) * CODES + code(at + 1)


def fit_random_strings(docs: DataFrame, texts: int = 4000) -> list[float]:
    """Log-likelihood ratios of character pairs: secret values against ordinary words.

    The labelled samples come from at most ``texts`` documents, chosen by a hash of
    their id: values that the patterns find are secrets, other words of eight or
    more key characters are ordinary. Without
    any sample all ratios are 0.
    """
    sample = spread_sample(docs.select("doc_id", F.length("text").alias("n")).filter("n > 0").select("doc_id").distinct(), "doc_id", texts)
    text = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text")
    values = F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0))
    )
    others = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = F.regexp_extract_all(others, F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0))
    labelled = text.select(F.explode(values).alias("word"), F.lit(1).alias("secret")).filter(F.length("word") >= LEAST_VALUE).unionByName(text.select(F.explode(words).alias("word"), F.lit(0).alias("secret")))
    usable = labelled.filter(F.regexp_like("word", F.lit(r"^[A-Za-z0-9+/_=-]{2,}$")))
    pairs = usable.select("secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: _pair_code(F.col("word"), i))).alias("pair"))
    counts = {0: {}, 1: {}}
    for row in pairs.groupBy("secret", "pair").count().collect():
        counts[row["secret"]][row["pair"]] = row["count"]
    secret, ordinary = (_transitions(counts[k]) for k in (1, 0))
    ratios = [math.log(a) - math.log(b) for a, b in zip(secret, ordinary)]
    plain = [ord(x) - FIRST_CODE for x in PLAIN]
    for pair in (first * CODES + second for first in plain for second in plain):
        ratios[pair] = min(ratios[pair], 0.0)
    return ratios


def _transitions(counts: dict[int, int], weight: float = 5.0) -> list[float]:
    """How likely each character follows each other one; rare ones lean on single-character shares.

    Pairs seen once do not count: they may come from a secret among ordinary words.
    """
    single, rows = [0.05] * CODES, [0] * CODES
    counts = {pair: n - 1 for pair, n in counts.items()}
    for pair, n in counts.items():
        rows[pair // CODES] += n
        single[pair % CODES] += n
    total = sum(single)
    return [(counts.get(first * CODES + second, 0) + weight * single[second] / total) / (rows[first] + weight) for first in range(CODES) for second in range(CODES)]


def find_secrets(docs: DataFrame, ratios: list[float], margin: float = 0.5) -> DataFrame:
    """Add ``secret_spans``: (start, kind, end) by start, then kind; end exclusive.

    ``kind`` counts in ``KINDS``. A run of 20 or more key characters that no
    pattern's match covers whole is ``random`` if its mean log-likelihood ratio per
    pair of characters exceeds ``margin``. Null and empty texts have no spans.
    """
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))

    def random(run: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.length(run) - 1)
        total = F.aggregate(pairs, F.lit(0.0), lambda done, i: done + F.get(table, _pair_code(run, i)))
        return total > margin * (F.length(run) - 1)

    found = docs.withColumn("__base", _base_spans(text)).withColumn("__runs", _spans(text, RUN, 3, random))

    # By start, then kind: a pattern's match that covers a run stands before it.
    def uncovered(reached: Column, span: Column, _: Column) -> tuple[Column, Column, Column]:
        base = span["kind"] < 3
        return F.when(base, F.greatest(reached, span["end"])).otherwise(reached), base | (span["end"] > reached), span

    every = F.array_sort(F.concat("__base", "__runs"))
    spans = F.when(F.size("__runs") > 0, _scan(every, SPAN, uncovered)["kept"]).otherwise(every)
    return found.withColumn("secret_spans", spans).drop("__base", "__runs")


def redact_secrets(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace each span of ``secret_spans`` in ``text`` by ``mark``; overlapping spans by one."""

    # A block's part of the text is cut out once, and its spans are cut from that part.
    def section(at: Column, spans: Column) -> Column:
        end = F.coalesce(F.array_max(spans)["start"], at)
        return F.struct(at.alias("at"), F.substring("text", at + 1, end - at).alias("text"))

    def add(at: Column, span: Column, seen: Column) -> tuple[Column, Column, Column]:
        before = F.substring(seen["text"], at - seen["at"] + 1, span["start"] - at)
        return F.greatest(at, span["end"]), span["start"] >= at, F.concat(before, F.lit(mark))

    rest = lambda done: F.concat(F.array_join(done["kept"], ""), F.substring("text", done["at"] + 1, F.length("text")))
    clean = F.when(F.size("secret_spans") > 0, _bound(_scan(F.col("secret_spans"), "string", add, section), rest)).otherwise(F.col("text"))
    return found.withColumn("text", clean)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
