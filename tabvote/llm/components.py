"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.session import ensure_checkpoint_dir


def _to_smallest(pairs: DataFrame, wider: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    ``pairs`` holds (a, b) in both directions for the wide step, where only
    neighbours above the node move, and with b < a for the narrow one, where
    all move.  The minimum is a partial aggregate and the join can split a
    busy node, so a node may have any number of neighbours.
    """
    low = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = pairs.join(low, "a")
    if wider:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            low.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) as (node, root), for every linked node.

    ``root`` is the smallest node reachable.  Self links are ignored; an empty
    table gives an empty one.  Each round is checkpointed to shared storage.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    current, before = current.checkpoint(), None
    while True:
        state = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            break
        before = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _to_smallest(both, True)
        current = _to_smallest(wide.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
