"""Global ranks over more rows than one range sample can describe exactly."""

from pyspark.sql import functions as F

from tidings.operators.ranking import global_rank


def test_ranks_are_distinct_and_ordered(spark):
    rows = spark.range(400_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("score"), F.concat(F.lit("publisher "), "id").alias("name"))
    ranked = global_rank(rows.repartition(7), [F.desc("score"), F.col("name")])
    found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (400_000, 1, 400_000)
    first = ranked.filter("rank <= 3").orderBy("rank").select("score", "name").collect()
    assert first == rows.orderBy(F.desc("score"), "name").limit(3).collect()
