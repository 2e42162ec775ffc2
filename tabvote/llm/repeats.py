"""Removes word passages that an earlier document already has.

Each document is cut into fixed blocks of words.  Any passage of the minimum
length holds a whole block of every document it occurs in, so a block that meets
an equal window elsewhere marks where to look: only windows around such anchors
are compared at full length, and overlapping matches join into the longest exact
repeat.

Documents are dealt into shards.  Shards and ranges of the hash space exchange
sorted distinct hashes, so a passage costs one entry a shard however often it
occurs, and no pairs of documents are formed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm.words import Words, split_words, window_fits, window_hashes, word_hashes
from tabvote.sources.tables import read_table

MIN_WORDS = 13
SHARD_BYTES = 12 << 20   # text in one shard, which bounds what a task holds
_NO_ID = np.iinfo(np.int64).max
_MESSAGE = "part int, shard int, hashes binary, marks binary"
_NAMES = ["part", "shard", "hashes", "marks"]


def _pack(values: np.ndarray) -> bytes:
    """64-bit values as byte planes without the planes that are all zero."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    used = max([k + 1 for k in range(8) if planes[k].any()], default=1)
    return planes[:used].tobytes()


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.zeros((8, count), np.uint8)
    planes[:len(packed) // count] = np.frombuffer(packed, np.uint8).reshape(-1, count)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return len(values).to_bytes(4, "little") + _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed[4:], int.from_bytes(packed[:4], "little")), dtype=np.uint64)


def _messages(shard: int, values: np.ndarray, marks: np.ndarray, parts: int, bits: int) -> pa.Table:
    """Sorted hashes of ``bits`` bits with their marks, one row for each hash range."""
    edges = np.searchsorted(values, np.array([(k << bits) // parts for k in range(1, parts)], np.uint64))
    rows = [(p, shard, _pack_sorted(v), _pack(m)) for p, (v, m) in enumerate(zip(np.split(values, edges), np.split(marks, edges)))
            if len(v)]
    return _rows(rows)


def _rows(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], _NAMES)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``values``, and where each distinct value begins in it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(values) else order


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("id").fill_null(_NO_ID).to_numpy()


def _anchor_tags(words: Words, hashes: np.ndarray, block: int, bits: int) -> np.ndarray:
    return window_hashes(hashes, block) >> np.uint64(64 - bits)


def _send_anchors(table: pa.Table, block: int, parts: int, bits: int) -> pa.Table:
    """Distinct windows of a shard; mark 1: a fixed block of a document, 2: in several documents."""
    words = split_words(table.column("text"))
    tags = _anchor_tags(words, word_hashes(words), block, bits)
    fits = np.flatnonzero(window_fits(words, block))
    row = words.row[fits]
    fixed = (fits - words.first[row]) % block == 0
    tags, ids = tags[fits], _ids(table)[row]
    order, begin = _groups(tags)
    if not len(order):
        return _rows([])
    marks = np.logical_or.reduceat(fixed[order], begin).astype(np.uint64)
    marks += np.uint64(2) * (np.minimum.reduceat(ids[order], begin) != np.maximum.reduceat(ids[order], begin))
    return _messages(table.column("shard")[0].as_py(), tags[order][begin], marks, parts, bits)


def _meet(table: pa.Table):
    """All messages of one hash range: hashes, marks, the sender of each, and the groups of equal hashes."""
    shards = table.column("shard").to_pylist()
    values = [_unpack_sorted(x.as_py()) for x in table.column("hashes")]
    marks = [_unpack(x.as_py(), len(v)) for x, v in zip(table.column("marks"), values)]
    sender = np.repeat(np.arange(len(shards)), [len(v) for v in values])
    values, marks = np.concatenate(values), np.concatenate(marks)
    return shards, values, marks, sender, *_groups(values)


def _reply(shards: list[int], values: np.ndarray, sender: np.ndarray, chosen: np.ndarray) -> pa.Table:
    rows = []
    for k, shard in enumerate(shards):
        if len(own := np.sort(values[chosen & (sender == k)])):
            rows.append((0, shard, _pack_sorted(own), b""))
    return _rows(rows)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tells each shard which of its windows equal a fixed block and occur in several documents."""
    shards, values, marks, sender, order, begin = _meet(table)
    sizes = np.diff(np.r_[begin, len(order)])
    together = np.bitwise_or.reduceat(marks[order], begin)
    shared = (together & np.uint64(1) > 0) & ((sizes > 1) | (together & np.uint64(2) > 0))
    chosen = np.zeros(len(values), bool)
    chosen[order] = np.repeat(shared, sizes)
    return _reply(shards, values, sender, chosen)


def _member(values: np.ndarray, replies: pa.Table) -> np.ndarray:
    known = [_unpack_sorted(x.as_py()) for x in replies.column("hashes")]
    known = np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64)
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _near_anchor(hits: np.ndarray, span: int, count: int) -> np.ndarray:
    """For each full-length window, whether one of the ``span`` blocks in it is a hit."""
    sums = np.r_[0, np.cumsum(hits)]
    return (sums[span:span + count] - sums[:count]) > 0


def _send_windows(docs: pa.Table, replies: pa.Table, block: int, size: int, parts: int, bits: int) -> pa.Table:
    """Full-length windows of a shard that hold an anchor, with the smallest id that has each."""
    if not docs.num_rows or not replies.num_rows:
        return _rows([])
    words = split_words(docs.column("text"))
    hashes = word_hashes(words)
    hits = _member(_anchor_tags(words, hashes, block, bits), replies)
    full = window_hashes(hashes, size)
    chosen = np.flatnonzero(_near_anchor(hits, size - block + 1, len(full)) & window_fits(words, size))
    values, ids = full[chosen], _ids(docs)[words.row[chosen]]
    order, begin = _groups(values)
    if not len(order):
        return _rows([])
    first = np.minimum.reduceat(ids[order], begin)
    return _messages(docs.column("shard")[0].as_py(), values[order][begin], first.view(np.uint64), parts, 64)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Tells each shard which of its windows another shard has in a document with a smaller id."""
    shards, values, marks, sender, order, begin = _meet(table)
    ids = marks.view(np.int64)
    first = np.repeat(np.minimum.reduceat(ids[order], begin), np.diff(np.r_[begin, len(order)]))
    chosen = np.zeros(len(values), bool)
    chosen[order] = first < ids[order]
    return _reply(shards, values, sender, chosen)


def _cut(docs: pa.Table, replies: pa.Table, size: int) -> pa.Table:
    """Removes the words that repeated windows of a shard cover."""
    words = split_words(docs.column("text"))
    ids = _ids(docs)
    full = window_hashes(word_hashes(words), size)
    fits = np.flatnonzero(window_fits(words, size))
    full, own = full[fits], ids[words.row[fits]]
    order, begin = _groups(full)
    again = _member(full, replies)
    if len(order):
        first = np.repeat(np.minimum.reduceat(own[order], begin), np.diff(np.r_[begin, len(order)]))
        again[order] |= first < own[order]
    steps = np.zeros(len(words.starts) + 1, np.int64)
    steps[fits[again]] += 1
    steps[fits[again] + size] -= 1
    kept = np.cumsum(steps)[:-1] == 0
    total = np.r_[0, np.cumsum(kept)]
    n_kept = total[words.first[1:]] - total[words.first[:-1]]
    # Copy the kept words and, but for each document's last one, the white space after them.
    starts, ends = words.starts[kept], words.ends[kept].copy()
    more = np.ones(len(ends), bool)
    more[np.cumsum(n_kept)[n_kept > 0] - 1] = False
    ends[more] += 1
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[:-1] > 0
    data = words.data.copy()
    data[ends[more] - 1] = 32
    places = np.r_[0, np.cumsum(inside)][words.offsets]
    text = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[inside]))
    return pa.table({"id": docs.column("id"), "n_words": words.counts.astype(np.int64),
                     "n_removed": (words.counts - n_kept).astype(np.int64), "kept_text": text.cast(pa.string())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes if it lies in ``min_words`` consecutive words that also stand in
    a document with a smaller key; repeats are judged on the texts as they came.
    ``kept_text`` joins the other words by one space.  Null texts have no words, a
    null key counts as the largest, and rows with equal keys never remove each
    other's words.  Words are compared by 64-bit hashes of whole windows.
    """
    block = (min_words + 1) // 2   # any min_words words hold a whole fixed block of this length
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / SHARD_BYTES))
    bits = min(64, max(40, math.ceil(math.log2(size + 2)) + 10))   # few windows share a tag by chance
    shards = source.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int")).repartition(parts, "shard")
    by_shard = shards.groupBy("shard")

    anchors = by_shard.applyInArrow(lambda t: _send_anchors(t, block, parts, bits), _MESSAGE)
    shared = anchors.groupBy("part").applyInArrow(_shared_anchors, _MESSAGE)
    windows = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(
        lambda docs, replies: _send_windows(docs, replies, block, min_words, parts, bits), _MESSAGE)
    earlier = windows.groupBy("part").applyInArrow(_earlier_windows, _MESSAGE)
    return by_shard.cogroup(earlier.groupBy("shard")).applyInArrow(
        lambda docs, replies: _cut(docs, replies, min_words), "id long, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are cut."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
