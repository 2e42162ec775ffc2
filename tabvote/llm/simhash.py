"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits.  Two fingerprints are linked when few bits differ.
Candidates come from masks built so that any two fingerprints within the radius
agree on all bits of at least one mask; no link is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm.components import connected_components
from tabvote.session import ensure_checkpoint_dir
from tabvote.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CROWD = 1000    # fingerprints that may be compared with each other directly
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    starts = [0, *(ends[:len(last) - 1] + 1).tolist()]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(last), _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k:k + _CHUNK], last[k:k + _CHUNK])], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(marks, pa.int64())], ["id", "row", "mark"])


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits set in ``free``: any ``radius`` of them avoid one mask.

    Each bit gets a non-zero vector of radius + 1 binary digits; a mask holds the
    bits whose vector has an odd overlap with the mask's own.  ``radius`` vectors
    cannot span the space, so some mask is orthogonal to all of them.
    """
    size = 1 << (radius + 1)
    bits = [b for b in range(64) if free >> b & 1]
    own = {b: 1 + k % (size - 1) for k, b in enumerate(bits)}
    return [sum(1 << b for b in bits if (own[b] & v).bit_count() & 1) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with equal (mask, key), as few as connect what is close.

    Rows come sorted; a run that goes on in the next batch is carried over.
    """
    held = np.zeros((3, 0), np.int64)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        mask, key, mark = rows
        group = np.cumsum(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]) if len(mark) else mark
        left, right, lag = [], [], 1
        at = np.arange(len(mark) - 1)
        while len(at := at[at + lag < len(mark)]) and len(at := at[group[at] == group[at + lag]]):
            close = np.bitwise_count((mark[at] ^ mark[at + lag]).view(np.uint64)) <= radius
            left.append(at[close])
            right.append(at[close] + lag)
            lag += 1
        root = np.arange(len(mark))
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            while len(a) and (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
                root = root[root]
        moved = np.flatnonzero(root != np.arange(len(mark)))
        return pa.RecordBatch.from_arrays([pa.array(mark[moved]), pa.array(mark[root[moved]])], ["a", "b"])

    for batch in batches:
        rows = np.hstack([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
        if not rows.shape[1]:
            continue
        last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
        cut = int(np.argmax(last))
        held = rows[:, cut:]
        yield linked(rows[:, :cut])
    yield linked(held)


def close_fingerprints(marks: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of ``marks`` (column mark, distinct) within ``radius`` bits.

    Fingerprints that agree on a mask are compared with each other.  Where more
    than ``CROWD`` agree, the bits outside the mask get masks of their own, which
    splits the crowd and still keeps every close pair together somewhere.  Each
    split about halves the free bits, so a crowd ends by itself.
    """
    spark = marks.sparkSession
    masks = covering_masks((1 << 64) - 1, radius)
    rows = marks.select("mark", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    found, splits = None, 0
    while True:
        rows = rows.withColumn("key", F.col("mark").bitwiseAND(F.col("mask")))
        crowded = rows.groupBy("mask", "key").count().where(F.col("count") > CROWD).select("mask", "key").checkpoint()
        # After three splits fewer than nine bits are free, so at most 256 fingerprints can meet.
        crowds, splits = splits < 3 and not crowded.isEmpty(), splits + 1
        plain = rows.join(crowded, ["mask", "key"], "left_anti") if crowds else rows
        links = (plain.select("mask", "key", "mark").repartition("mask", "key")
                 .sortWithinPartitions("mask", "key", "mark")
                 .mapInArrow(partial(_bucket_links, radius=radius), "a long, b long"))
        found = links if found is None else found.union(links)
        if not crowds:
            return found.distinct()
        finer = [(_signed(m), _signed(m | s)) for m in masks for s in set(covering_masks(~m & ((1 << 64) - 1), radius))]
        masks = sorted({f % (1 << 64) for _, f in finer})
        # A constant number of masks, whatever the data: 15 x 15, then 15 x 15 x 15 for three bits.
        steps = spark.createDataFrame(finer, "mask long, finer long")
        rows = (rows.join(crowded, ["mask", "key"]).join(F.broadcast(steps), "mask")
                .select("mark", F.col("finer").alias("mask")).distinct())


def _grouped(docs: DataFrame, key: str, text: str, row: Column, shingle_words: int, max_distance: int) -> DataFrame:
    """(id, row, mark, root, component_id) for every row of ``docs``; ``root`` is one fingerprint of the group."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"), row.alias("row")).mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), "id long, row long, mark long").checkpoint()
    classes = marked.groupBy("mark").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(close_fingerprints(classes.select("mark"), max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn(
        "root", F.coalesce("root", "mark"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("mark", "root", "component_id"), "mark")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint: long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Null and wordless texts have fingerprint 0 and are linked like any
    other.  Repeated rows and keys each give a row.
    """
    return _grouped(docs, key, text, F.lit(0).cast("long"), shingle_words, max_distance).select(
        F.col("id").alias(key), F.col("mark").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest key.

    A null key counts as the largest.  Among rows with that key the smallest hash
    of the whole row decides, so the choice does not depend on the order of rows.
    """
    row = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind])
    first = (_grouped(docs, key, text, row, SHINGLE_WORDS, MAX_DISTANCE).where("id <=> component_id")
             .groupBy("root", "id", "row").agg(F.count("*").alias("n"))
             .groupBy("root", "id").agg(F.min("row").alias("row"), F.min_by("n", "row").alias("n")).checkpoint())
    rows = docs.withColumn("__row", row)
    if not first.where("n > 1").isEmpty():
        rows = rows.dropDuplicates([key, "__row"])
    return rows.join(first, rows[key].cast("long").eqNullSafe(first["id"]) & (rows["__row"] == first["row"]), "left_semi").drop("__row")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
