"""Mixes sources to target weights by balanced sampling with the cube method.

A document's expected number of copies is its source's target over the source's
size.  Whole copies are certain; the fraction is an inclusion probability.  The
probabilities are moved along directions that change neither the expected words
nor the expected documents until each is 0 or 1.  Blocks of documents do this side
by side and pass on at most two open ones each, so the last step is small.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvote.session import ensure_checkpoint_dir
from tabvote.sources.tables import read_table

WEIGHTS = (5, 2, 1)    # of the sources in code point order, repeating
SHARE = 1.5            # words in the mix for each word in the corpus
MOST_COPIES = 2        # of any source
BLOCK = 4096           # documents balanced in one task
_UNITS = "id long, source string, size long, p double, open boolean"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: the words the mix takes from each source.

    The mix is shared by weight; a source stops at ``MOST_COPIES`` times its size
    and the rest goes to the others by weight.  In order of size for its weight,
    the sources that stop come first, so running sums give the common level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("most", (MOST_COPIES * F.col("source_size")).cast("double"))
            .withColumn("need", F.col("most") / F.col("weight"))
            .withColumn("left", SHARE * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("common", F.min_by(F.when(F.col("need") >= F.col("level"), F.col("level")),
                                           F.when(F.col("need") >= F.col("level"), F.col("need"))).over(everything))
            .withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("common"), F.col("most"))))
            .select("source", "source_size", "target"))


def flight(p: list[float], size: list[int], luck: list[float]) -> list[int]:
    """Moves the probabilities ``p`` in place until at most two are strictly between 0 and 1; returns those.

    Of three documents, the moves that keep both sums form a line: each moves by
    the difference of the other two sizes.  The step goes to either end of the line
    with chances that keep every expectation.
    """
    active: list[int] = []
    for k in range(len(p)):
        if 0 < p[k] < 1:
            active.append(k)
        while len(active) == 3:
            a, b, c = active
            move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(move):
                move = (1, -1, 0)
            up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in zip(active, move) if m)
            down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in zip(active, move) if m)
            step = up if luck[k] * (up + down) < down else -down
            for i, m in zip(active, move):
                p[i] += step * m
                if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                    p[i] = float(round(p[i]))
            active = [i for i in active if 0 < p[i] < 1]
    return active


def land(p: list[float], size: list[int], active: list[int]) -> None:
    """Settles the last documents so that the words taken are as near the expected as they can be."""
    expected = sum(p[i] * size[i] for i in active)
    choices = [[n >> k & 1 for k in range(len(active))] for n in range(1 << len(active))]
    chosen = min(choices, key=lambda c: (abs(sum(x * size[i] for x, i in zip(c, active)) - expected), c))
    for i, x in zip(active, chosen):
        p[i] = float(x)


def _balance(table: pa.Table) -> pa.Table:
    table = table.sort_by([("id", "ascending"), ("size", "ascending")])
    size, p = table.column("size").to_pylist(), table.column("p").to_pylist()
    name = f"{table.column('source')[0].as_py()}/{table.column('block')[0].as_py()}/{len(p)}"
    random = np.random.default_rng(zlib.crc32(name.encode()))
    order = random.permutation(len(p)).tolist()
    moved, sizes = [p[i] for i in order], [size[i] for i in order]
    active = flight(moved, sizes, random.random(len(p)).tolist())
    if table.column("blocks")[0].as_py() == 1:
        land(moved, sizes, active)
    for i, x in zip(order, moved):
        p[i] = x
    return pa.table([table.column("id"), table.column("source"), table.column("size"), pa.array(p, pa.float64()),
                     pa.array([0 < x < 1 for x in p], pa.bool_())], ["id", "source", "size", "p", "open"])


def balanced_sample(units: DataFrame) -> DataFrame:
    """``units`` (id, source, size, p) with ``p`` settled to 0 or 1, balanced in each source.

    Each round leaves at most two open units a block, and the round in which a
    source fits one block settles it.  The same units give the same sample.
    """
    ensure_checkpoint_dir(units.sparkSession)
    settled, level = None, 0
    while True:
        blocks = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        dealt = (units.join(blocks.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
                 .withColumn("block", F.pmod(F.xxhash64("id", F.lit(level)), F.col("blocks")).cast("int"))
                 .select("id", "source", "size", "p", "block", "blocks"))
        done = dealt.groupBy("source", "block").applyInArrow(_balance, _UNITS).checkpoint()
        closed = done.where("NOT open").drop("open")
        settled = closed if settled is None else settled.union(closed)
        units, level = done.where("open").drop("open"), level + 1
        if units.isEmpty():
            return settled


def sample_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, size, source_size, target, copies) for every document.

    ``size`` is the number of words, 0 for a null text.  Rows with the same key
    and source are one document and share its copies.
    """
    units = (docs.select(F.col(key).cast("long").alias("id"), F.col(source).alias("source"),
                         F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
             .groupBy("id", "source").agg(F.sum("size").alias("size"))).checkpoint()
    targets = source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    share = targets.select(F.col("source").alias("__source"), "source_size", "target", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("share"))
    same = F.col("source").eqNullSafe(F.col("__source"))
    sample = balanced_sample(units.join(share, same).select(
        "id", "source", "size", (F.col("share") - F.floor("share")).alias("p")))
    return sample.join(share, same).select(
        F.col("id").alias(key), "source", "size", "source_size", "target",
        (F.floor("share") + F.col("p")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    ensure_checkpoint_dir(docs.sparkSession)
    copies = sample_copies(docs, key, text, source).where("copies > 0").select(
        F.col(key).alias("__id"), F.col("source").alias("__of"), "copies")
    return (docs.join(copies, docs[key].eqNullSafe(copies["__id"]) & docs[source].eqNullSafe(copies["__of"]))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document."""
    return sample_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
