"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.plans.common import persist_result


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    twice = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    middle = links.select("a").join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    return twice.unionByName(middle).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node.

    Large-star and small-star steps alternate until every component is a star around its
    smallest node. Each step is an aggregation and a join, and its result is written, so
    neither a large component nor a lost executor is a problem.
    """
    spark = links.sparkSession
    links = persist_result(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = (large.join(_smallest(large), "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                         .alias("l")).select("l.*").where("a <> b").distinct())
        links = persist_result(spark, small, "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, root) after ``links`` (a, b) joined some of them or new nodes to them.

    Only the links between roots are searched for components, not the classes' own.
    """
    for side in ("a", "b"):
        root = classes.select(F.col("node").alias(side), "root")
        links = links.join(root, side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    merged = connected_components(links).withColumnRenamed("root", "top")
    moved = classes.join(merged.withColumnRenamed("node", "root"), "root", "left").select(
        "node", F.coalesce("top", "root").alias("root"))
    new = merged.join(classes, "node", "left_anti").select("node", F.col("top").alias("root"))
    return persist_result(classes.sparkSession, moved.unionByName(new), "classes")
