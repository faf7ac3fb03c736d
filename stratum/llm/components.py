"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import work_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every node with an edge.

    ``edges`` has the columns ``a`` and ``b``.  Each step points the larger neighbours of a
    node at its smallest one, then the smaller ones; the graph shrinks to one star per
    component in a number of steps that grows with the logarithm of its size.  Every step is
    written to the shared folder, so a lost executor repeats one step at most.
    """
    folder, step, last = work_dir(spark, "components"), 0, None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{folder}/step{step}")
        edges = spark.read.parquet(f"{folder}/step{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        last, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).distinct())
