"""Grouping article links that carry the same story.

Links and normalised headlines form a bipartite graph; stories are its
connected components. Every link first takes the least link that it shares a
headline with, which settles all stories but those that meet in a link of
several headlines. These are merged by min-label propagation: every least link
starts labelled with itself, each key takes the least label of its links, each
link the least label of its keys, until nothing changes. Each round is two
grouped aggregations and two equi-joins, and its result is checkpointed to the
shared folder so lineage stays short and a lost executor costs one round at
most. Each round also replaces a link's label by its label's label (pointer
jumping), so long chains of linked headlines take about logarithmically many
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import WHITESPACE_RUN, strip_whitespace
from tidings.operators.reports import site_host
from tidings.session import cut_lineage


def _norm(c):
    return F.regexp_replace(F.lower(c), WHITESPACE_RUN, " ")


def story_key(title, source_name):
    """Lower-cased title, white space runs made one space, and a trailing
    ' - <source name>' (normalised the same way, ends stripped) removed when
    present; a null or blank source name removes nothing."""
    t = _norm(title)
    source = strip_whitespace(_norm(source_name))
    suffix = F.concat(F.lit(" - "), source)
    has = source_name.isNotNull() & (source != "") & t.endswith(suffix)
    return F.when(has, t.substr(F.lit(1), F.length(t) - F.length(suffix))).otherwise(t)


def _least_links(edges: DataFrame) -> DataFrame:
    """``url, least``: each link with the least link of every key that it shares with another."""
    least = edges.groupBy("key").agg(F.min("url").alias("least"), F.max("url").alias("_last")).filter("least < _last")
    return edges.filter("url IS NOT NULL").join(least, "key").select("url", "least")


def link_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``url, story_id`` for links joined through shared keys (columns url, key).

    Runs until no label changes; labels only ever decrease, so this ends.
    With ``max_rounds`` set, failing to converge in time raises instead of
    returning partly merged groups.
    """
    edges = cut_lineage(edges.select("url", "key"))
    shared = cut_lineage(_least_links(edges))
    # Links with the same least link are a group already, and groups meet only in a link that has several.
    meeting = _least_links(shared.select(F.col("least").alias("url"), F.col("url").alias("key")))
    merged = _spread_labels(meeting.select("url", F.col("least").alias("key")), max_rounds)
    labels = shared.join(merged.withColumnRenamed("url", "_least"), F.col("least") == F.col("_least"), "left")
    own = edges.select("url", F.col("url").alias("story_id"))
    return own.union(labels.select("url", F.coalesce("label", "least"))).groupBy("url").agg(F.min("story_id").alias("story_id"))


def _spread_labels(edges: DataFrame, max_rounds: int | None) -> DataFrame:
    """``url, label``: the least link that each can be reached from over shared keys."""
    edges = cut_lineage(edges.select("url", "key").distinct())
    labels = cut_lineage(edges.select("url").distinct().withColumn("label", F.col("url")))
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"story groups did not converge in {max_rounds} rounds")
        rounds += 1
        per_key = edges.join(labels, "url").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(per_key, "key").groupBy("url").agg(F.min("klabel").alias("new_label"))
        updated = labels.join(proposed, "url", "left").select(
            "url", F.least("label", F.coalesce("new_label", "label")).alias("label"),
            (F.coalesce(F.col("new_label") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        # Pointer jumping: a label is itself a link of the same group, so taking
        # the label's own label stays inside the group and halves long chains.
        hop = updated.select(F.col("url").alias("_via"), F.col("label").alias("_hop"))
        jumped = updated.join(hop, updated["label"] == hop["_via"], "left").select(
            "url", F.least("label", F.coalesce("_hop", "label")).alias("label"),
            (F.col("_changed") | F.coalesce(F.col("_hop") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        updated = cut_lineage(jumped)
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels


def syndicated_story_groups(clean: DataFrame) -> DataFrame:
    """``url, story_id, group_size`` for links of rows with non-empty titles."""
    rows = clean.filter(F.col("title").isNotNull() & (F.col("title") != ""))
    edges = rows.select("url", story_key(F.col("title"), F.col("source_name")).alias("key"))
    comps = link_components(edges).filter("story_id IS NOT NULL")
    sizes = comps.groupBy("story_id").agg(F.count(F.lit(1)).alias("group_size"))
    # As a left join, it is left out of the plan where the sizes are not used.
    return comps.join(sizes, "story_id", "left").select("url", "story_id", "group_size")


def story_spread(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """Per story: its articles and sites, which was first, and the hours until a second site had it.

    ``groups`` are the url and story_id of ``syndicated_story_groups``. An article is
    published at its earliest time; a link without a host has no site.
    """
    rows = clean.filter(F.col("title").isNotNull() & (F.col("title") != ""))
    articles = rows.groupBy("url").agg(F.min("publishedAt").alias("published")).join(groups.select("url", "story_id"), "url")
    articles = articles.withColumn("site", F.nullif(site_host(F.col("url")), F.lit("")))
    # A site has one row per story from here on, so a story of many articles stays small.
    sites = articles.groupBy("story_id", "site").agg(
        F.count("*").alias("articles"), F.min(F.struct("published", "url", "site")).alias("first"), F.max("published").alias("last"))
    leader = F.min("first").over(Window.partitionBy("story_id"))
    second = F.min(F.when(F.col("site") != F.col("leader.site"), F.col("first.published")))
    stories = sites.withColumn("leader", leader).groupBy("story_id").agg(
        F.sum("articles").alias("articles"), F.count("site").alias("sites"), F.min("first").alias("first"), F.max("last").alias("last_published"), second.alias("second"))
    hours = (F.unix_micros("second") - F.unix_micros("first.published")) / F.lit(3_600_000_000.0)
    return stories.select(
        "story_id", "articles", "sites", F.col("first.url").alias("first_url"), F.col("first.site").alias("first_site"),
        F.col("first.published").alias("first_published"), "last_published", hours.alias("hours_to_second_site"))
