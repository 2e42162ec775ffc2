"""Groups spelling variants: each word's commoner neighbours at one edit, and the form it leads to.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  The vocabulary is searched as a sorted list: neighbours in the list
share a prefix, so the rows of the edit matrix for that prefix serve all words
under it, only the three cells beside the diagonal can stay within one edit, and
a range whose prefix is already two edits away is skipped whole.

A single edit leaves one half of a word intact, so each word is looked up among
those that share its first half, and, in a list of reversed words, its last half.
The list is cut into blocks in sorted order; a word goes to the blocks where its
half occurs, hence a prefix that many words share is spread over many tasks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.session import ensure_checkpoint_dir

MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2                # a form is at least so many times as common as the word
BLOCK_WORDS = 50_000     # words in one block of the sorted list, about
CHUNK = 20_000           # words looked up at a time
COUNTED = 300_000        # distinct words a task counts before it passes them on
_BOUND = 64              # characters of a block's first word that the routing sees
_LAST = "\U0010ffff"
_FORWARD, _BACKWARD = "<", ">"
_FOUND = ["word", "n_near", "form_n", "form"]
_LETTERS = re.compile("[a-zÀ-ÿ]+")


def _count(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on():
        long_enough = [(w, n) for w, n in counts.items() if len(w) >= min_length]
        words, numbers = zip(*long_enough) if long_enough else ((), ())
        return pa.record_batch([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:   # lower() of bytes changes A-Z alone
                counts.update(_LETTERS.findall(text.as_py().encode().lower().decode()))
            if len(counts) > COUNTED:
                yield passed_on()
                counts.clear()
    yield passed_on()


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
               min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z lower-cased, with their occurrences in all texts."""
    return (docs.select(text).mapInArrow(lambda b: _count(b, min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, each followed by zeros, with every word's start and length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 4) - lengths - 4
    return np.frombuffer(("\0\0\0\0".join(words) + "\0\0\0\0").encode("utf-32-le"), np.uint32), starts, lengths


def _shared(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """How many characters, ``most`` at most, agree from ``at`` in ``a`` and ``bt`` in ``b`` on."""
    out = np.zeros(len(at), np.int64)
    alive, depth = np.flatnonzero(most > 0), 0
    while len(alive):
        alive = alive[a[at[alive] + depth * step] == b[bt[alive] + depth * step]]
        depth += 1
        out[alive] = depth
        alive = alive[most[alive] > depth]
    return out


def _prefix(key: str) -> int:
    """Length of the part of a key that any near key of its list has too."""
    length = len(key) - 1
    return 1 + (length // 2 if key[0] == _FORWARD else length - length // 2)


def _word(key: str) -> str:
    return key[1:] if key[0] == _FORWARD else key[:0:-1]


class SortedWords:
    """A sorted list of distinct keys with counts, searched for all keys within one edit of a query.

    A key is a word after one mark, or the word reversed after another.
    """

    def __init__(self, keys: list[str], counts: list[int]):
        self.keys, self.counts = keys, np.array(counts, np.int64)
        self.words = [_word(k) for k in keys]
        self.rank = np.zeros(len(keys), np.int64)
        self.rank[sorted(range(len(keys)), key=self.words.__getitem__)] = np.arange(len(keys))
        self.codes, self.starts, self.lengths = _codes(keys)
        shared = np.zeros(len(keys), np.int64)
        shared[1:] = _shared(self.codes, self.starts[:-1], self.codes, self.starts[1:],
                             np.minimum(self.lengths[:-1], self.lengths[1:]))
        # The places in the list, by the depth at which neighbours differ first.
        self.splits = np.argsort(shared, kind="stable")
        self.depths = np.searchsorted(shared[self.splits], np.arange(self.lengths.max(initial=0) + 3))

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(query, key) index pairs at one edit; a pair that both lists could give comes from the forward one."""
        prefixes = np.fromiter(map(_prefix, queries), np.int64, len(queries))
        codes, starts, lengths = _codes(queries)
        low = np.array([bisect_left(self.keys, q[:p]) for q, p in zip(queries, prefixes)], np.int64)
        high = np.array([bisect_right(self.keys, q[:p] + _LAST) for q, p in zip(queries, prefixes)], np.int64)
        waiting = np.argsort(prefixes, kind="stable")
        waiting = waiting[(low < high)[waiting]]
        begins = prefixes[waiting]
        found, depth, taken = [], int(begins[0]) if len(begins) else 0, 0
        # A range of keys with a common prefix, and three cells of the matrix row that this prefix gives.
        q, lo, hi = (np.zeros(0, np.int64) for _ in range(3))
        left, middle, right = (np.zeros(0, np.int8) for _ in range(3))
        while taken < len(waiting) or len(q):
            upto = int(np.searchsorted(begins, depth, "right"))
            if upto > taken:
                new, taken = waiting[taken:upto], upto
                q, lo, hi = np.append(q, new), np.append(lo, low[new]), np.append(hi, high[new])
                one = np.ones(len(new), np.int8)
                left, middle, right = np.append(left, one), np.append(middle, one - 1), np.append(right, one)
            # A key that ends here comes first in its range.
            ended = self.lengths[lo] == depth
            longer = lengths[q] - depth
            cost = np.select([longer == -1, longer == 0, longer == 1], [left, middle, right], 2)
            hit = ended & (cost == 1)
            found.append((q[hit], lo[hit]))
            lo = lo + ended
            # One range for each next character.
            splits = self.splits[self.depths[depth]:self.depths[depth + 1]]
            first, last = np.searchsorted(splits, lo, "right"), np.searchsorted(splits, hi, "left")
            n = np.where(lo < hi, last - first + 1, 0)
            parent = np.repeat(np.arange(len(q)), n)
            place = np.arange(len(parent)) - np.repeat(np.cumsum(n) - n, n)
            padded = np.append(splits, 0)
            into = first[parent] + place
            begin = np.where(place == 0, lo[parent], padded[into - 1])
            end = np.where(place == n[parent] - 1, hi[parent], padded[np.minimum(into, len(splits))])
            letter, q = self.codes[self.starts[begin] + depth], q[parent]
            at = starts[q] + depth
            left, middle, right = left[parent], middle[parent], right[parent]
            left = np.minimum(middle + 1, left + (codes[at - 1] != letter))
            middle = np.minimum(np.minimum(right, left) + 1, middle + (codes[at] != letter))
            right = np.minimum(middle + 1, right + (codes[at + 1] != letter))
            alive = np.minimum(np.minimum(left, middle), right) <= 1
            q, lo, hi = q[alive], begin[alive], end[alive]
            left, middle, right = (np.minimum(c[alive], 2).astype(np.int8) for c in (left, middle, right))
            depth += 1
            if not len(q) and taken < len(waiting):
                depth = max(depth, int(begins[taken]))
        q, k = (np.concatenate([pair[side] for pair in found] or [np.zeros(0, np.int64)]) for side in (0, 1))
        half = (np.maximum(lengths[q], self.lengths[k]) - 1) // 2
        back = codes[starts[q]] == ord(_BACKWARD)
        same = np.zeros(len(q), np.int64)
        for rows, step in ((~back, 1), (back, -1)):   # a reversed word begins at the key's end
            a, b = (starts[q] + 1, self.starts[k] + 1) if step == 1 else (
                starts[q] + lengths[q] - 1, self.starts[k] + self.lengths[k] - 1)
            same[rows] = _shared(codes, a[rows], self.codes, b[rows], half[rows], step)
        keep = (same == half) != back
        return q[keep], k[keep]

    def best_near(self, queries: list[str]) -> pa.RecordBatch:
        """(word, n_near, form_n, form) of the queries with near words here: how many, and the commonest."""
        q, k = self.near(queries)
        order = np.lexsort((self.rank[k], -self.counts[k], q))
        q, k = q[order], k[order]
        first = np.flatnonzero(np.diff(q, prepend=-1))
        return pa.record_batch([
            pa.array([_word(queries[i]) for i in q[first]], pa.string()), pa.array(np.diff(np.append(first, len(q))), pa.int64()),
            pa.array(self.counts[k[first]]), pa.array([self.words[i] for i in k[first]], pa.string())], _FOUND)


def _within_one(prefix: str, key: str) -> bool:
    """If words that begin with ``prefix`` may be at most one edit from ``key``."""
    same = len(commonprefix([prefix, key]))
    rest = prefix[same:]
    return (not rest or key.startswith(rest[1:], same + 1) or key.startswith(rest[1:], same)
            or key.startswith(rest, same + 1))


def _route(batches: Iterator[pa.RecordBatch], numbers: list[int], firsts: list[str]) -> Iterator[pa.RecordBatch]:
    """Each key to its own block as a member, and to every other block that may hold near keys."""
    place = {b: i for i, b in enumerate(numbers)}
    common = [commonprefix(pair) for pair in zip(firsts, firsts[1:])] + [""]
    for batch in batches:
        out = []
        for block, key, n in zip(*[c.to_pylist() for c in batch.columns]):
            own, start = place[block], key[:_prefix(key)]
            out.append((own, True, key, n))
            low, high = max(0, bisect_left(firsts, start[:_BOUND]) - 1), bisect_right(firsts, start + _LAST)
            if high - low > 1:
                out += [(b, False, key, n) for b in range(low, high) if b != own and _within_one(common[b], key)]
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["block", "member", "key", "n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of one block's members, which come first and sorted, and of the other words sent to it."""
    keys, counts, block = [], [], None
    for batch in batches:
        members = batch.filter(batch.column("member"))
        keys += members.column("key").to_pylist()
        counts += members.column("n").to_pylist()
        others = batch.column("key").slice(len(members)).to_pylist()
        if others:
            block = block or SortedWords(keys, counts)
        for at in range(0, len(others), CHUNK):
            yield block.best_near(others[at:at + CHUNK])
    block = block or SortedWords(keys, counts)
    for at in range(0, len(keys), CHUNK):
        yield block.best_near(keys[at:at + CHUNK])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of each word of ``words`` (word, n; distinct) that has near words.

    ``form`` is the near word with the largest n, the smallest in code-point order on ties.
    """
    ensure_checkpoint_dir(words.sparkSession)
    keys = F.array(F.concat(F.lit(_FORWARD), "word"), F.concat(F.lit(_BACKWARD), F.reverse("word")))
    listed = (words.select(F.explode(keys).alias("key"), "n")
              .repartitionByRange(max(1, -(-2 * words.count() // BLOCK_WORDS)), "key")
              .select(F.spark_partition_id().alias("block"), "key", "n").checkpoint())
    # One short string for each block reaches the driver.
    bounds = listed.groupBy("block").agg(F.substring(F.min("key"), 1, _BOUND).alias("first")).orderBy("block").collect()
    numbers, firsts = [r["block"] for r in bounds], [r["first"] for r in bounds]
    found = (listed.mapInArrow(lambda b: _route(b, numbers, firsts), "block long, member boolean, key string, n long")
             .repartitionById(max(1, len(numbers)), F.col("block").cast("int")).sortWithinPartitions(F.desc("member"), "key")
             .mapInArrow(_search, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each round doubles the steps taken, so a few rounds reach every end."""
    current = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while current.where("moved").limit(1).count():
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        current = (current.join(ahead, "root", "left")
                   .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint())
    return current.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of at least ``min_length`` letters and ``min_count`` occurrences.

    ``form`` is the commonest near word if it is at least ``ratio`` times as common, else null;
    ``root`` is where the forms lead.  Null and empty texts have no words; a repeated row counts
    again; other columns are ignored; an empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = vocabulary(docs, text, min_length, min_count).checkpoint()
    near = words.join(near_words(words), "word", "left")
    enough = F.col("form_n") >= ratio * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("form")).alias("form"),
                       F.when(enough, F.col("form_n")).alias("form_n")).checkpoint()
    return (near.join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
