"""tidings: news-headline analytics on Apache Spark.

Cleans landed headline snapshots and search responses, profiles them,
reports coverage by topic, source, day and hour, ranks headline terms and
scores every headline against a sentiment lexicon, all as DataFrame
transformations that Spark plans and distributes.
"""

__version__ = "0.1.0"
