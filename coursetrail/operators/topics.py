"""The topic tree: every topic with every topic above it, at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.session import materialize


def topic_tree_closure(topics: DataFrame) -> DataFrame:
    """(ancestor_id, descendant_id, depth) for every topic and each of its ancestors, itself at depth 0.

    Each pass joins the known paths to one another and so doubles the depth
    they reach.  A parent that is no topic ends the chain; in a circle every
    pair is listed once, at its smallest depth.
    """
    nodes = topics.select("topic_id", "parent_topic_id").dropDuplicates(["topic_id"])
    selves = nodes.select(F.col("topic_id").alias("ancestor_id"), F.col("topic_id").alias("descendant_id"), F.lit(0).alias("depth"))
    known = nodes.select(F.col("topic_id").alias("parent_topic_id"))
    parents = nodes.join(known, "parent_topic_id", "left_semi").select(
        F.col("parent_topic_id").alias("ancestor_id"), F.col("topic_id").alias("descendant_id"), F.lit(1).alias("depth"))
    paths, before = materialize(_shortest(selves.unionByName(parents)), "topic-paths"), 0
    while (count := paths.count()) > before:
        before = count
        lower = paths.select(F.col("ancestor_id").alias("_middle"), "descendant_id", F.col("depth").alias("_depth"))
        upper = paths.select("ancestor_id", F.col("descendant_id").alias("_middle"), "depth")
        longer = upper.join(lower, "_middle").select("ancestor_id", "descendant_id", (F.col("depth") + F.col("_depth")).alias("depth"))
        paths = materialize(_shortest(longer), "topic-paths")
    return paths


def _shortest(paths: DataFrame) -> DataFrame:
    return paths.groupBy("ancestor_id", "descendant_id").agg(F.min("depth").cast("int").alias("depth"))
