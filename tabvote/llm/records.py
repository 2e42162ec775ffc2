"""Token ids as length-delimited binary records with an offset index.

A record is framed as: payload length (8 bytes), masked checksum of these bytes
(4), payload, masked checksum of the payload (4), all little-endian.  The payload
is the document key (8 bytes, signed), the bytes per id (1) and the ids.  The
checksum is CRC-32, rotated right by 15 bits plus a constant, so that a checksum
stored inside a payload does not check itself.  The index has one row a record
and lets a training job read records in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvote.llm.files import file_store, qualified
from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table

END_ID = 0
FILE_BYTES = 24 << 20       # text that goes into one file, about
CACHE_PIECES = 1_000_000      # pieces of text whose ids a worker remembers
TEXTS = 2048                # that are encoded together, so that a word they share is looked up once
_MASK = 0xA282EAD8
_NO_KEY = -2 ** 63          # stands for a null key
_HEAD = struct.Struct("<QI")
_INDEX = "file string, key long, offset long, length long, n_tokens long, part int, before long"
# White space in which a cut before a space could change the pieces the tokenizer sees.
_UNSAFE = re.compile(r"\s\x20(?:\s|$)")
# Letters, marks, and perhaps the next line's first word with its marks.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
_PLAIN = re.compile(f"({_LETTERS})({_MARKS})(?:\n({_LETTERS})({_MARKS}))?")
# A byte-level vocabulary writes bytes that are not printable as characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LEVEL = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - _SHOWN))}
_SPACE = chr(_BYTE_LEVEL[32])
_encoders: dict[str, PieceEncoder] = {}


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))])


def read_record(data: bytes) -> tuple[int, np.ndarray]:
    """Key and ids of one framed record; raises ValueError if it is damaged."""
    length, check = _HEAD.unpack_from(data)
    payload = data[_HEAD.size:_HEAD.size + length]
    if check != masked_checksum(data[:8]) or len(data) != _HEAD.size + length + 4 \
            or struct.unpack_from("<I", data, _HEAD.size + length)[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return struct.unpack_from("<q", payload)[0], np.frombuffer(payload, f"<u{payload[8]}", offset=9)


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words between single spaces, the place there of each word of the texts in
    turn, and where each text's words begin."""
    parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    words = parts.values.dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), parts.offsets.to_numpy()


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    A byte-level tokenizer starts a new pre-token at every single space before a
    word, so the ids of a text are those of its space-led pieces in turn.  Texts
    with white space that this does not hold for are encoded in one go.
    """

    def __init__(self, path: str, most: int = CACHE_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.code = "H" if self.kind == "<u2" else "I"
        self.known: dict[str, bytes] = {}
        self.most = most
        self.line_break = self._encode(["\n"])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """Ids of letters after at most one space, or of marks.  These are one pre-token, so the model needs no pre-tokenizer."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LEVEL)
        elif word[:1] == " ":
            word = _SPACE + word[1:]
        return array(self.code, [t.id for t in self.model.tokenize(word)]).tobytes()

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of new pieces.  Most are a word, with marks or a line break and the next line's first word; each of these is a pre-token."""
        codes, others = {}, []
        for piece in pieces:
            if not (plain := _PLAIN.fullmatch(piece)):
                others.append(piece)
                continue
            word, mark, following, last = plain.groups("")
            ids = codes.get(word) or self.known.get(word)
            if ids is None:
                ids = codes[word] = self._word(" " + word)
            if mark:
                ids += self._word(mark)
            if following:
                ids += self.line_break + self._word(following) + self._word(last)
            codes[piece] = ids
        codes.update(zip(others, self._encode([" " + p for p in others])))
        return codes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian bytes."""
        whole = [_UNSAFE.search(t) is not None for t in texts]
        pieces, places, begins = split_words(["" if w else t for t, w in zip(texts, whole)])
        known = self.known
        codes = self._learn([p for p in pieces if p not in known])
        known.update(codes)
        heads = self._encode([t if w else t.partition(" ")[0] for t, w in zip(texts, whole)])
        ids = [known[p] for p in pieces]
        encoded = [head + b"".join([ids[k] for k in places[i + 1:j].tolist()]) for head, i, j in zip(heads, begins, begins[1:])]
        if len(known) > self.most:   # common pieces came early, so the late ones go
            for p in codes:
                del known[p]
        return encoded


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, folder: str) -> Iterator[pa.RecordBatch]:
    """One file for each attempt of a task; only files that the committed index names count."""
    part = TaskContext.get().partitionId()
    name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.rec"
    encoder, end = _encoder(tokenizer), None
    end = np.array([END_ID], encoder.kind).tobytes()
    width, offset, before, out = np.dtype(encoder.kind).itemsize, 0, 0, None
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = []
        for k in range(0, len(texts), TEXTS):
            for key, ids in zip(keys[k:k + TEXTS], encoder.encode(texts[k:k + TEXTS])):
                record = frame(struct.pack("<qB", key, width) + ids + end)
                if out is None:
                    store, path = file_store(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path)
                out.write(record)
                n = len(ids) // width + 1
                rows.append((name, key, offset, len(record), n, part, before))
                offset, before = offset + len(record), before + n
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)][:5] + [
                pa.array([r[5] for r in rows], pa.int32()), pa.array([r[6] for r in rows], pa.int64())],
                ["file", "key", "offset", "length", "n_tokens", "part", "before"])
    if out is not None:
        out.close()


def write_records(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes ``docs`` in ascending key order and returns the index (file, key, offset, length, n_tokens, start).

    ``start`` counts the ids of all records before.  Every row gives a record, a
    repeated row one each; a null text has only the end id.  Null keys come first, stored as -2**63.
    Files go to ``folder``/data and the index to ``folder``/index, which must be new.
    """
    spark, folder = docs.sparkSession, qualified(docs.sparkSession, folder)
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = source.repartitionByRange(max(1, -(-size // FILE_BYTES)), "key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(lambda b: _write(b, tokenizer, f"{folder}/data"), _INDEX).write.parquet(f"{folder}/index")
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    # One row a file: the ids in all files before.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "earlier", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return index.join(files, "part").select("file", "key", "offset", "length", "n_tokens",
                                            (F.col("earlier") + F.col("before")).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, source = None, None
    for batch in batches:
        rows = []
        for file, offset, length, start in zip(*[c.to_pylist() for c in batch.columns]):
            if file != name:
                store, path = file_store(file)
                name, source = file, store.open_input_file(path)
            key, ids = read_record(source.read_at(length, offset))
            rows.append((None if key == _NO_KEY else key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * 4)],
                                         ["key", "start", "n_tokens", "ids_crc32"])


def read_records(index: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of the records ``index`` names, read and checked from the files."""
    return index.select("file", "offset", "length", "start").mapInArrow(
        _read, "key long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_records(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Writes ``docs`` as records under a new folder, then reads each record back."""
    spark = docs.sparkSession
    index = write_records(docs, folder or fresh_dir(spark, "token-records"),
                          tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_records(index).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids."""
    return tokenize_to_records(read_table(spark, folder, "documents"))
