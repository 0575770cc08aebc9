"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.tables import written


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; the root is the smallest node reachable, itself included.

    Alternates two steps until every node hangs directly below its root: every
    node hands its larger neighbours to its smallest one, then its smaller
    neighbours too. Each step is an aggregate and a join, so a component may be of
    any size.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = written(spark, edges, "component-links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nodes = both.groupBy("a").agg(
            F.least(F.min("b"), F.col("a")).alias("low"),
            F.count_if(F.col("b") < F.col("a")).alias("smaller"),
            F.count_if(F.col("b") > F.col("a")).alias("larger"),
        )
        nodes = written(spark, nodes, "component-nodes")
        if not nodes.where("smaller > 1 or (smaller = 1 and larger > 0)").limit(1).count():
            return nodes.select(F.col("a").alias("node"), F.col("low").alias("root"))
        edges = edges.join(nodes.select(F.col("a").alias("b"), "low"), "b").select("a", F.col("low").alias("b"))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        handed = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(spark, handed.unionByName(low.toDF("a", "b")).distinct(), "component-links")
