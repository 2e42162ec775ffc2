"""Aligns the tokens of two tokenizers over the same texts and counts which ids go together.

Both tokenizers encode the whole text.  Where tokens of both end at the same byte
and the next token of both starts with a space, the text is cut: the ids between
two cuts are a window.  A text is mostly common words, so a window is aligned once
and its groups and links are remembered by its ids.

How many documents link two ids is counted over the whole corpus.  Documents are
handled in blocks of bounded size: a block reports each of its id pairs once, and
is sent the counts of these pairs alone, so no task holds the table of all pairs.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvote.llm.records import PieceEncoder
from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table

BLOCK_BYTES = 2 << 20      # text in one block, about
ROWS_HELD = 8              # blocks, of some megabytes each, that a file's writer or reader holds at a time
MEMORY = 200_000           # windows whose alignment a worker remembers
CACHE_WORDS = 300_000      # words whose ids a worker remembers
_BLOCK = ("block long, pairs array<long>, docs array<int>, links binary, link_ends binary, windows binary, key array<long>, "
          "n_a array<long>, n_b array<long>, window_end array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>")
_RESULT = "key long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
_MARKS = ",|;\n"            # after an id: next in the group, the other tokenizer's, next group, end of window
_aligners: dict[tuple[str, str], Aligner] = {}


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, which writes bytes that are not printable as characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    value = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(map(value.__getitem__, token))
    return tokens


def piece_tokens(model) -> list[bytes]:
    """Bytes of each id of a piece model."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode()
            for k in range(model.vocab_size()) for p in [model.id_to_piece(k)]]


def align(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
          window_ends: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Aligns ids that end at the given bytes, in windows that end at the given bytes.

    Returns each window's groups as text and their number, an id pair (a * 2**32 + b) for each
    overlap of two tokens, and the number of overlaps in each window.
    """
    ends = _distinct(np.append(a_ends, b_ends))   # an overlap of two tokens ends where the first of them does
    links = a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)]
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # Ids in the order of the text: by group, then those of the first tokenizer before the other's.
    part = np.append(2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1)
    order = np.argsort(part, kind="stable")
    ids, part = np.append(a, b)[order].tolist(), part[order]
    closes = np.isin(shared, window_ends, assume_unique=True)[part // 2]
    mark = np.where(part == np.append(part[1:], -1), 0, np.where(part % 2 == 0, 1, np.where(closes, 3, 2)))
    text = "".join([f"{i}{_MARKS[m]}" for i, m in zip(ids, mark.tolist())])
    in_each = lambda values: np.diff(np.searchsorted(values, window_ends, "right"), prepend=0)
    return text.split("\n")[:-1], in_each(shared), links, in_each(ends)


class WordEncoder:
    """Encodes texts with a piece model and remembers the ids of words seen before.

    No piece of the model holds a space after another character, so the ids of a text are those
    of its words in turn.  Texts with other than single spaces between words are encoded whole.
    """

    def __init__(self, model):
        if any("▁" in model.id_to_piece(k).lstrip("▁") for k in range(model.vocab_size())) or model.vocab_size() > 1 << 16:
            raise ValueError("a piece of the model goes on after a space, or it has too many")
        self.model, self.known = model, {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("H", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as two bytes each."""
        words = [None if "  " in t or t[:1] in ("", " ") or t[-1] == " " else t.split(" ") for t in texts]
        fresh = list(set().union(*filter(None, words)) - self.known.keys())
        self.known.update(zip(fresh, self._encode(fresh)))
        whole = iter(self._encode([t for t, own in zip(texts, words) if own is None]))
        encoded = [next(whole) if own is None else b"".join(map(self.known.__getitem__, own)) for own in words]
        if len(self.known) > CACHE_WORDS:   # common words came early
            for word in fresh:
                del self.known[word]
        return encoded


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class Aligner:
    """Encodes and aligns blocks of texts; keeps its tokenizers and remembered windows from block to block."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        self.first = PieceEncoder(first, CACHE_WORDS)
        self.first.tokenizer.encode_special_tokens = True   # their strings in a text are text
        model = SentencePieceProcessor(model_file=second)
        self.second = WordEncoder(model)
        self.tokens = byte_level_tokens(self.first.tokenizer.get_vocab()), piece_tokens(model)
        self.spelled = [np.frombuffer(b"".join(tokens), np.uint8) for tokens in self.tokens]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in self.tokens]
        self.begins = [np.cumsum(sizes) - sizes for sizes in self.sizes]
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.shown: list[str] = []
        self.n_groups, self.links, self.ends = array("q"), array("q"), array("q", [0])

    def _forget(self) -> None:
        """Leaves the first ``MEMORY`` windows; common ones came early."""
        while len(self.known) > MEMORY:
            self.known.popitem()
        del self.shown[MEMORY:], self.n_groups[MEMORY:], self.ends[MEMORY + 1:], self.links[self.ends[-1]:]

    def _encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers; none where the tokens do not spell the text."""
        spaced, none, encoded = [" " + t for t in texts], np.zeros(0, np.uint16), ([], [])
        for k in range(0, len(texts), 256):
            part = spaced[k:k + 256]
            a = [np.frombuffer(ids, self.first.kind) for ids in self.first.encode(part)]
            b = [np.frombuffer(ids, np.uint16) for ids in self.second.encode(texts[k:k + 256])]
            whole = "".join(part).encode()
            right = "" not in texts[k:k + 256] and all(self._bytes(side, np.concatenate(ids)) == whole for side, ids in enumerate((a, b)))
            for i, text in enumerate([] if right else part):
                if text == " " or any(self._bytes(side, ids) != text.encode() for side, ids in enumerate((a[i], b[i]))):
                    a[i] = b[i] = none
            encoded[0].extend(a)
            encoded[1].extend(b)
        return encoded

    def _bytes(self, side: int, ids: np.ndarray) -> bytes:
        return self.spelled[side][_ranges(self.begins[side][ids], self.sizes[side][ids])].tobytes()

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each window of the texts, and the tokens of ``a`` up to its end."""
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        token = np.full(int(a_ends[-1]) + 1, -1, np.int32)
        token[b_ends] = np.arange(len(b))
        a_cut = np.flatnonzero(token[a_ends] >= 0)
        b_cut = token[a_ends[a_cut]]
        opens = [np.append(spaced[ids[1:]], True) for spaced, ids in zip(self.spaced, (a, b))]
        cut = opens[0][a_cut] & opens[1][b_cut]
        a_cut, b_cut = a_cut[cut] + 1, b_cut[cut] + 1
        a_bytes, b_bytes, known, numbers, fresh = a.tobytes(), b.tobytes(), self.known, [], []
        a_at, b_at = a.itemsize * np.append(0, a_cut), b.itemsize * np.append(0, b_cut.astype(np.int64))
        for k in range(0, len(a_cut), 50_000):
            i, j = a_at[k:k + 50_001].tolist(), b_at[k:k + 50_001].tolist()
            windows = [(a_bytes[w:x], b_bytes[y:z]) for w, x, y, z in zip(i, i[1:], j, j[1:])]
            new = [w for w in dict.fromkeys(windows) if w not in known]
            known.update(zip(new, range(len(known), len(known) + len(new))))
            fresh += new
            numbers += map(known.__getitem__, windows)
        if fresh:
            self._learn(fresh)
        return np.array(numbers, np.int64), a_cut

    def _learn(self, windows: list[tuple[bytes, bytes]]) -> None:
        kind = np.dtype(self.first.kind)
        a, b = (np.frombuffer(b"".join(side), k) for side, k in zip(zip(*windows), (kind, np.uint16)))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        window_ends = a_ends[np.cumsum([len(w) // kind.itemsize for w, _ in windows]) - 1]
        shown, n_groups, links, n_links = align(a, b, a_ends, b_ends, window_ends)
        self.shown += shown
        self.n_groups.frombytes(n_groups.tobytes())
        self.ends.frombytes((len(self.links) + np.cumsum(n_links)).tobytes())
        self.links.frombytes(links.tobytes())

    def block(self, texts: list[str]) -> dict:
        """The columns of one block but its number and keys."""
        self._forget()
        a, b = self._encode(texts)
        n_a = np.array([len(x) for x in a])
        windows, upto = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if n_a.any():
            windows, upto = self._windows(np.concatenate(a), np.concatenate(b))
        window_end = np.searchsorted(upto, np.cumsum(n_a), "right")
        digests = [sha256(";".join([self.shown[w] for w in windows[i:j].tolist()]).encode()).hexdigest() if j > i else ""
                   for i, j in zip(np.append(0, window_end[:-1]), window_end)]
        # Links of the distinct windows, with ids of the block's own pair list.
        used, local = np.unique(windows, return_inverse=True)
        ends, groups = np.frombuffer(self.ends, np.int64), np.array(self.n_groups, np.int64)
        sizes = ends[used + 1] - ends[used]
        pairs, links = np.unique(np.frombuffer(self.links, np.int64)[_ranges(ends[used], sizes)] if len(used) else np.zeros(0, np.int64),
                                 return_inverse=True)
        link_ends = np.cumsum(sizes)
        # Every pair once for each document that links it.
        doc = np.repeat(np.arange(len(texts)), np.diff(window_end, prepend=0))
        apart = _distinct(doc * max(1, len(used)) + local)
        doc, window = np.divmod(apart, max(1, len(used)))
        each = np.repeat(doc, sizes[window]) * max(1, len(pairs)) + links[_ranges((link_ends - sizes)[window], sizes[window])]
        docs = np.bincount(_distinct(each) % max(1, len(pairs)), minlength=len(pairs))
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[window_end], prepend=0)
        return {"pairs": pairs, "docs": docs.astype(np.int32), "links": links.astype(np.int32).tobytes(), "link_ends": link_ends.tobytes(),
                "windows": local.astype(np.int32).tobytes(), "n_a": n_a, "n_b": np.array([len(x) for x in b]), "window_end": window_end,
                "n_groups": total(groups[windows]), "n_links": total(sizes[local]), "groups_sha256": digests}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indexes of ranges that begin at ``starts``, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _blocks(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if (first, second) not in _aligners:
            _aligners[first, second] = Aligner(first, second)
        aligner = _aligners[first, second]
        keys, texts = batch.column(0), batch.column(1)
        sizes = np.cumsum([0 if t is None else t for t in pc.binary_length(texts).to_pylist()]) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(keys)]
        for i, j in zip(edges, edges[1:]):
            if j > i:
                columns = {"block": number, **aligner.block([t or "" for t in texts[i:j].to_pylist()]), "key": keys[i:j].to_pylist()}
                number += 1
                schema = pa.schema([(c, _ARROW[t]) for c, t in (x.split(" ") for x in _BLOCK.split(", "))])
                yield pa.record_batch([pa.array([columns[f.name]], f.type) for f in schema], schema=schema)


_ARROW = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
          "array<string>": pa.list_(pa.string())}


def _totals(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Rows of one block's documents, with the corpus-wide counts of its pairs summed over their links."""
    row = {name: block.column(name)[0] for name in block.column_names}
    links, windows = (np.frombuffer(row[c].as_py(), np.int32) for c in ("links", "windows"))
    link_ends = np.frombuffer(row["link_ends"].as_py(), np.int64)
    window_end = np.array(row["window_end"].as_py())
    place = counts.column("place").to_numpy()
    sums = {}
    for name in ("n", "best"):
        value = np.zeros(len(place), np.int64)
        value[place] = counts.column(name).to_numpy()
        window = np.diff(np.append(0, np.cumsum(value[links]))[link_ends], prepend=0)
        sums[name] = np.diff(np.append(0, np.cumsum(window[windows]))[window_end], prepend=0)
    listed = lambda c: row[c].values
    return pa.table([listed("key"), listed("n_a"), listed("n_b"), listed("n_groups"), listed("n_links"), pa.array(sums["best"]), pa.array(sums["n"]),
                     listed("groups_sha256")], [c.split(" ")[0] for c in _RESULT.split(", ")])


def align_tokenizers(docs: DataFrame, first: str, second: str, folder: str | None = None, key: str = "doc_id",
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligns a byte-level tokenizer, whose file is ``first``, with a piece model, ``second``, over all texts.

    Returns a row for each document (the key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256) and the table of id pairs (a, b, n documents, best: no other b is linked with a
    in more).  The first tokenizer reads a space before the text, as the second adds one.  Texts
    that are null, empty or not spelled by their tokens have zeros, an empty digest and no pairs.
    Repeated rows count again; other columns are ignored.  ``folder`` must be new.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "token-alignment")
    (docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(lambda b: _blocks(b, first, second), _BLOCK)
     .write.option("parquet.block.row.count.limit", ROWS_HELD).parquet(folder, compression="zstd"))
    blocks = spark.read.schema(_BLOCK).parquet(folder)
    uses = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "use")).select("block", "place", "use.*")
    # An id has at most as many partners as the other vocabulary has ids.
    of_first = Window.partitionBy("a")
    pairs = (uses.groupBy("pairs").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pairs", 32))
             .withColumn("best", F.col("n") == F.max("n").over(of_first)))
    counts = uses.join(pairs, "pairs").select(F.col("block").alias("of"), "place", "n", F.col("best").cast("int").alias("best"))
    rows = (blocks.drop("pairs", "docs").groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_totals, _RESULT)
            .withColumnRenamed("key", key))
    return rows, pairs.select("a", F.col("pairs").bitwiseAND(F.lit(2 ** 32 - 1)).alias("b"), "n", "best")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Token, group and link counts of every document under the two public tokenizers, and a digest of its groups."""
    path = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"), os.path.join(path, "byte_bpe_50k.json"),
                            os.path.join(path, "piece_bpe_32k.model"))[0]
