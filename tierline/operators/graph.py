"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.sources.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint).

    ``component`` is the smallest node that can be reached. Each pass points
    every node and its neighbours at the smallest node next to it, which
    shortens all paths at once; the passes stop when every link already ends
    at its component. Minima are aggregates and links are joined back to
    them, so a node with a large share of all links is never gathered in one
    task. Null or self links are ignored; no links give no rows.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter((F.col("a") > F.col("b")) & F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct(),
        "links",
    )
    while True:
        # Larger neighbours move to the smallest node next to their centre.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("centre"), F.least("a", "low").alias("low")
        )
        large = (
            both.join(lowest, F.col("a") == F.col("centre"))
            .filter(F.col("b") > F.col("centre"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        large = written(large, "links")
        # Then each node and its smaller neighbours move to the smallest one.
        lowest = large.groupBy(F.col("a").alias("centre")).agg(
            F.min("b").alias("low"), F.max("b").alias("high")
        )
        small = (
            large.join(lowest, F.col("a") == F.col("centre"))
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .filter(F.col("a") > F.col("b"))
            .distinct()
        )
        edges = written(small, "links")
        # Stars: every node has one link, and no centre has a link of its own.
        nodes = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        centres = edges.select(F.col("b").alias("a")).distinct()
        open_ends = nodes.filter("n > 1").select("a").unionByName(nodes.join(centres, "a", "left_semi").select("a"))
        if open_ends.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
