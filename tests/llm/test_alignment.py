"""Token alignment of made-up texts against a direct comparison of byte ranges."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabvote.llm import alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = ["The quick brown fox — naïve café 漢字 12345", "The quick  brown\n\nfox\t ", None, "", " ", "▁ marked", "a<|endoftext|>b </s> <0x41>",
         "The quick brown fox", "unbelievable untranslatable words, words", "\x00 \r\n 👩‍👩‍👧", "word " * 3000, "The quick brown fox"]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES)
    a, b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
    a.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level_tokens(a.get_vocab()), alignment.piece_tokens(b)
    rows, counts = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [b"".join(t[i] for i in x) for t, x in zip((a_bytes, b_bytes), ids)]
        if not text or spelled != [(" " + text).encode()] * 2:
            ids = [], []
        spans = []
        for own, table in zip(ids, (a_bytes, b_bytes)):
            at, out = 0, []
            for i in own:
                out.append((at, at + len(table[i]), i))
                at = out[-1][1]
            spans.append(out)
        links, low = [], 0
        for x0, x1, i in spans[0]:
            while low < len(spans[1]) and spans[1][low][1] <= x0:
                low += 1
            k = low
            while k < len(spans[1]) and spans[1][k][0] < x1:
                links.append((i, spans[1][k][2]))
                k += 1
        groups, start = [], 0
        for end in sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if s >= start and e <= end) for side in spans))
            start = end
        counts.update(set(links))
        rows.append((ids, groups, links))
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(n, top.get(i, 0))
    return [(len(ids[0]), len(ids[1]), len(groups), len(links), sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for ids, groups, links in rows], counts


@pytest.mark.parametrize("block, memory", [(4 << 20, 200_000), (40, 5)])
def test_alignment(spark, monkeypatch, tmp_path, block, memory):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "MEMORY", memory)
    want, counts = expected(TEXTS)
    table = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(TEXTS)], "doc_id long, text string, n int, block int").repartition(3)
    rows, pairs = alignment.align_tokenizers(table, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES), str(tmp_path / "out"))
    assert [tuple(r)[1:] for r in sorted(rows.collect())] == want
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    rows, pairs = alignment.align_tokenizers(empty, "", "", str(tmp_path / "out"))
    assert rows.count() == 0 and pairs.count() == 0


def test_files_of_blocks_are_written_and_read_a_few_at_a_time(spark, tmp_path):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)   # each document becomes a block
    try:
        table = spark.createDataFrame([(k, f"text {k}") for k in range(20)], "doc_id long, text string").coalesce(1)
        rows, _ = alignment.align_tokenizers(table, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES), str(tmp_path / "out"))
        assert rows.count() == 20
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "out").glob("*.parquet")]
    held = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert sum(held) == 20 and max(held) <= alignment.ROWS_HELD


def test_pieces_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    from tabvote.llm.records import PieceEncoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    rng, tokenizer = random.Random(4), Tokenizer.from_file(path)
    # Made-up texts of parts that a tokenizer cuts in different ways.
    parts = ["a", "é", "B", ".", ",", "\n", " ", "  ", " ", " ", "1", "'s", "***", "`~[", "word", "ª", "漢", "́", "<|endoftext|>", "Ж", "÷", "ß", "\t", "Don't"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder = PieceEncoder(path, most=500)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for size in (300, 5000):
        got = [ids for k in range(0, len(texts), size) for ids in encoder.encode(texts[k:k + size])]
        assert [np.frombuffer(ids, encoder.kind).tolist() for ids in got] == want


def test_a_new_word_is_read_by_the_model_alone():
    from tabvote.llm.records import PieceEncoder
    encoder, asked = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])), []
    encode, encoder._encode = encoder._encode, lambda texts: asked.extend(texts) or encode(texts)
    encoder.encode(["The quick, brown\nfox; 12"])
    assert [t for t in asked if t] == [" 12", "The"]
