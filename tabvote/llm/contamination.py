"""Finds benchmark items inside documents.

A document is matched by windows as long as each item.  SimHash fingerprints of
the windows are looked up in a multi-index over bit blocks, which returns every
item within the radius, and candidates are then compared exactly by the weighted
overlap of their word shingles.  A similar window always shares a shingle with its
item, so windows without one are skipped unseen.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm.words import split_words, window_fits, window_hashes, word_hashes
from tabvote.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 24          # fingerprint bits in which a window at the least similarity may differ
BLOCK_ITEMS = 20_000  # items looked for in one pass over the documents
_FILTER_BITS = 20


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start on."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    votes = sums[starts + size] - sums[starts]
    return np.packbits(2 * votes > size, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: each shingle weighs as often as it occurs."""
    both = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return both / (sum(a.values()) + sum(b.values()) - both)


class ItemIndex:
    """Items by shingle, and fingerprints of equally long items by bit block."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [i for i, _ in items]
        words = split_words(pa.array([t for _, t in items], pa.string()))
        hashes, self.length = word_hashes(words, lower=True), words.counts
        self.bags, self.lengths_of = [], defaultdict(set)
        by_length: dict[int, list[int]] = defaultdict(list)
        marks = np.zeros(len(items), np.uint64)
        for k, n in enumerate(self.length):
            shingles = window_hashes(hashes[words.first[k]:words.first[k + 1]], min(SHINGLE_WORDS, n)) if n else hashes[:0]
            self.bags.append(Counter(shingles.tolist()))
            if n:
                by_length[int(n)].append(k)
                marks[k] = _fingerprints(shingles, np.zeros(1, np.int64), len(shingles))[0]
                for s in self.bags[k]:
                    self.lengths_of[s].add(int(n))
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.marks = {n: (np.array(own), marks[own]) for n, own in by_length.items()}
        self.known = {k: np.array(sorted(s for n, own in by_length.items() if min(SHINGLE_WORDS, n) == k
                                         for i in own for s in self.bags[i]), np.uint64)
                      for k in {min(SHINGLE_WORDS, n) for n in by_length}}
        self.filters = {}
        for k, known in self.known.items():
            self.filters[k] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[k][known >> np.uint64(64 - _FILTER_BITS)] = True

    def near(self, length: int, marks: np.ndarray) -> np.ndarray:
        """Pairs (window, item) of fingerprints within ``RADIUS`` bits.

        Of RADIUS + 1 blocks, one holds none of the differing bits, so looking up
        each block's value finds every such pair.
        """
        items, own = self.marks[length]
        found = []
        for shift, mask in self.blocks:
            values = own >> shift & mask
            order = np.argsort(values)
            wanted = marks >> shift & mask
            low, high = (np.searchsorted(values[order], wanted, side) for side in ("left", "right"))
            window = np.repeat(np.arange(len(marks)), high - low)
            place = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]
            found.append(window * len(items) + order[place])
        window, item = np.divmod(np.unique(np.concatenate(found)), len(items))
        close = np.bitwise_count(marks[window] ^ own[item]) <= RADIUS
        return np.stack([window[close], items[item[close]]], axis=1)

    def matches(self, texts) -> list[tuple[int, int, int, float]]:
        """(row, item id, first word, similarity) of the best window for each row and item found."""
        words = split_words(texts)
        hashes, row = word_hashes(words, lower=True), words.row
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for k, known in self.known.items():
            shingles = window_hashes(hashes, k)
            hits = np.flatnonzero(self.filters[k][shingles >> np.uint64(64 - _FILTER_BITS)])
            hits = hits[np.isin(shingles[hits], known) & window_fits(words, k)[hits]]
            for r, own in zip(*_by_row(row[hits], hits)):
                first, count = int(words.first[r]), int(words.counts[r])
                places = defaultdict(list)
                for p in own.tolist():
                    for n in self.lengths_of[int(shingles[p])]:
                        places[n].append(p - first)
                for n, at in places.items():
                    if min(SHINGLE_WORDS, n) == k:
                        self._compare(shingles[first:first + count - k + 1], np.array(at), n, k, r, best)
        return [(r, self.ids[i], start, score) for (r, i), (score, start) in best.items()]

    def _compare(self, shingles: np.ndarray, places: np.ndarray, length: int, k: int, row: int, best: dict) -> None:
        """Compares all windows of an item's length that hold one of the shared shingles at ``places``."""
        size = min(length - k + 1, len(shingles))
        starts = np.unique(np.clip(places[:, None] - np.arange(size), 0, len(shingles) - size))
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
            for part in np.array_split(run, -(-len(run) // 4096)):
                near = shingles[part[0]:part[-1] + size]
                for window, item in self.near(length, _fingerprints(near, part - part[0], size)).tolist():
                    start = int(part[window])
                    score = similarity(Counter(shingles[start:start + size].tolist()), self.bags[item])
                    if score >= MIN_SIMILARITY and score > best.get((row, item), (0.0, 0))[0]:
                        best[row, item] = (score, start)


def _by_row(rows: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    if not len(rows):
        return [], []
    cuts = np.flatnonzero(np.diff(rows)) + 1
    return rows[np.r_[0, cuts]].tolist(), np.split(values, cuts)


def item_indexes(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """The benchmark as indexes of about ``BLOCK_ITEMS`` items each."""
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    for b in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == b).select(key, text).collect()
        yield ItemIndex([(r[0], r[1]) for r in own])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, word_start, similarity): each item found in each document, with its best window.

    Letters A-Z match in either case.  Items and documents without words match
    nothing; an item longer than a document is compared with all of it.  Repeated
    rows each give their matches.
    """
    def search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.matches(batch.column(1))
            keys = batch.column(0).take(pa.array([m[0] for m in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([m[1] for m in found], pa.int64()), pa.array([m[2] for m in found], pa.int64()),
                 pa.array([m[3] for m in found], pa.float64())], ["key", "item_id", "word_start", "similarity"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    out = None
    for index in item_indexes(benchmark):
        found = source.mapInArrow(lambda b, index=index: search(b, index),
                                  "key long, item_id long, word_start long, similarity double")
        out = found if out is None else out.union(found)
    return out.withColumnRenamed("key", key)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` in which no benchmark item is found; nothing is shuffled."""
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.ones(batch.num_rows, bool)
            kept[[m[0] for m in index.matches(batch.column(place))]] = False
            yield batch.filter(pa.array(kept))

    for index in item_indexes(benchmark):
        docs = docs.mapInArrow(lambda b, index=index: clean(b, index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each pair."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
