"""Made-up pages written as archives and read back."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tabvote.llm import warc

PAGES = [(1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2\r\nX: y", "<p>one</p>"), (3, None, None), (4, "u", ""),
         (5, "http://b.example/", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"), (6, "é", "é\n" * 50_000), (None, "n", "<p>one</p>"),
         (None, "n", "alone"), (7, "r", "row"), (7, "r", "row")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "pages")
    table = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, digest string, first int")
    warc.write_warc(table.repartition(3), folder, compression="none")
    return folder


def test_round_trip(spark, archive):
    rows = warc.read_warc(spark, archive).collect()
    got = sorted((r.record_id if "page" in r.record_id else "", r.record_type, r.payload_digest, r.payload_length, r.refers_to or "",
                  None if r.payload is None else bytes(r.payload)) for r in rows)
    want = []
    for key, _, text in PAGES:
        first = max((k for k, _, t in PAGES if (t or "") == (text or "") and k is not None), default=None)
        again = key != first
        want.append((f"<urn:page:{key}>" if key else "", "revisit" if again else "response", f"sha1:{digest(text)}", len((text or "").encode()),
                     f"<urn:page:{first}>" if again else "", None if again else (text or "").encode()))
    assert got == sorted(want)
    assert {r.target_uri for r in rows if r.record_id == "<urn:page:2>"} == {"http://a.example/2%0D%0AX: y"}


def test_filters_reach_the_source(spark, archive):
    table = warc.read_warc(spark, archive, payloads=False)
    some = table.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://b") & (F.col("payload_length") > 5))
    assert [(r.record_id, r.payload) for r in some.collect()] == [("<urn:page:5>", None)]
    reader = warc.WarcReader(archive, True)
    tests = [warc.EqualTo(("record_type",), "revisit"), warc.IsNotNull(("payload",))]
    assert list(reader.pushFilters(tests)) == tests[1:]
    kept = [row for part in reader.partitions() for batch in reader.read(part) for row in batch.column("record_type").to_pylist()]
    assert kept == ["revisit"] * 3


def test_small_payloads_are_all_stored(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "tiny"), (2, "u", "tiny")], "page_id long, url string, html string")
    warc.write_warc(table, str(tmp_path / "a"), least_bytes=5)
    assert [r.record_type for r in warc.read_warc(spark, str(tmp_path / "a")).collect()] == ["response"] * 2
    warc.write_warc(table.limit(0), str(tmp_path / "b"))
    assert warc.read_warc(spark, str(tmp_path / "b")).count() == 0


def test_compressed_and_broken_archives(spark, archive, tmp_path):
    import glob
    data = b"".join(open(f, "rb").read() for f in glob.glob(archive + "/part*"))
    (tmp_path / "all.warc.gz").write_bytes(gzip.compress(data[:len(data) // 2]) + gzip.compress(data[len(data) // 2:]))
    assert warc.read_warc(spark, str(tmp_path / "all.warc.gz")).count() == len(PAGES)
    (tmp_path / "cut.warc").write_bytes(data[:-30])
    with pytest.raises(Exception, match="ends inside"):
        warc.read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_page_records(spark, tmp_path):
    spark.createDataFrame([p for p in PAGES if p[0] != 7], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got[1] == (10, digest("<p>one</p>"), "revisit", 2) and got[2] == (10, digest("<p>one</p>"), "response", None)
    assert got[3] == (0, digest(""), "revisit", 4) and got[6] == (150_000, digest("é\n" * 50_000), "response", None)
