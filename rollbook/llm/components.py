"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Smallest reachable node of every node that has a larger and a smaller end of a link.

    `links` has columns `a` and `b` (numbers; null ends and self-links are ignored). Returns
    `node`, `component` for every node that is not itself the smallest of its component.
    Every round joins neighbours with their smallest neighbour; no node's neighbours are ever
    gathered in one row, and each round is written so that lost executors cost one round. A caller's
    `scratch` takes the tables; of each search only its last two rounds stay there.
    """
    scratch = scratch or Scratch(links.sparkSession, "components")
    search, turn = scratch.tables, 0
    pairs = scratch.kept(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), f"search-{search}-0")
    while not _all_stars(pairs):
        both = pairs.union(pairs.select(F.col("to"), F.col("node")))
        smallest = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = (both.join(smallest, "node").where(F.col("to") > F.col("node"))
                  .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        turn = 1 - turn
        pairs = scratch.kept(
            larger.join(lowest, "node")
            .select(F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to")).alias("node"),
                    F.col("low").alias("to")).distinct(), f"search-{search}-{turn}")
    return pairs.select("node", F.col("to").alias("component"))


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node has one link, to a node without links of its own: its component's smallest."""
    ends = pairs.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        pairs.select("to", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty())
