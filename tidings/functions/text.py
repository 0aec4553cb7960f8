"""Text helpers expressed as Spark column expressions.

Everything here stays inside the JVM (built-in functions and higher-order
array functions), so callers keep whole-stage code generation and never
ship rows to Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() holds: the white space that
# title and topic stripping removes from both ends.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex matching one run of the same white space, used to split text.
WHITESPACE_RUN = (
    "[\\x{09}-\\x{0d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}"
    "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)

# Landed text values that mean "missing", as a CSV reader with default
# missing-value markers treats them: the empty string and these 19 spellings.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# ASCII punctuation, stripped from the ends of sentiment tokens.
ASCII_PUNCTUATION = string.punctuation

# Report word rule: split lower-cased text at runs of anything other than
# ASCII letters, digits and underscore.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


_MARKERS_SQL = ", ".join("'" + m + "'" for m in NULL_MARKERS)


def null_if_marker(name: str) -> Column:
    """Column ``name``, or null where it holds a missing-value marker.

    Written as one SQL expression so the marker list becomes a single
    hash-set lookup in the plan.
    """
    quoted = "`" + name.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN {quoted} IN ({_MARKERS_SQL}) THEN NULL ELSE {quoted} END")


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode white space from both ends (like Python's str.strip())."""
    return F.btrim(c, F.lit(WHITESPACE))


def split_whitespace(c: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces."""
    return F.filter(F.split(c, WHITESPACE_RUN), lambda t: t != F.lit(""))


def is_upper(c: Column) -> Column:
    """True when the text has a cased letter and no lower-case one."""
    return (c == F.upper(c)) & (c != F.lower(c))


def code_points(c: Column) -> Column:
    """Length in Unicode code points; null for null or empty text."""
    return F.length(F.nullif(c, F.lit("")))


def report_words(title: Column, min_length: int = 3) -> Column:
    """Array of report words of a title, stop words included.

    The title is lower-cased, split at every run of characters other than
    ASCII letters, digits and underscore, and tokens shorter than
    ``min_length`` are dropped. All-digit tokens stay.
    """
    return F.filter(F.split(F.lower(title), NON_WORD_RUN), lambda t: F.length(t) >= F.lit(min_length))
