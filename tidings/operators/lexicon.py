"""Published sentiment lexicons: from landed lines to the scorer's token table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import strip_whitespace

DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, token, valence`` of every line that is not blank.

    Tabs separate a line's fields: token, rating, and others that are not needed.
    ``valence`` is null where the line has no token or its rating is not a decimal
    number from -4 to 4 other than 0.
    """
    fields = F.split("line", "\t")
    rows = lines.filter(strip_whitespace(F.col("line")) != "").select(
        "line_no", "line", F.lower(strip_whitespace(fields[0])).alias("token"), strip_whitespace(F.get(fields, F.lit(1))).alias("rating")
    )
    rated = rows.withColumn("valence", F.when(F.col("rating").rlike(DECIMAL_NUMBER), F.col("rating").try_cast("double")))
    usable = (F.col("token") != "") & F.col("valence").between(-4, 4) & (F.col("valence") != 0)
    return rated.select("line_no", "line", "token", F.when(usable, F.col("valence")).alias("valence"))


def lexicon_from_lines(parsed: DataFrame) -> DataFrame:
    """``token, valence``: each token once, with the rating on its last usable line."""
    usable = parsed.filter(F.col("valence").isNotNull())
    return usable.groupBy("token").agg(F.max_by("valence", "line_no").alias("valence"))


def unusable_lines(parsed: DataFrame) -> DataFrame:
    """``line_no, line`` of the lines that give no rating."""
    return parsed.filter(F.col("valence").isNull()).select("line_no", "line")
