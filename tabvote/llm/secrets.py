"""Secret scan over versioned texts, with a ledger of what was scanned before.

Every version of every path is addressed by the SHA-256 of its text.  The ledger
holds one row for each text and rule version already scanned; only texts it lacks
are read by the rules, once each, and findings are joined back to all their paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table

RULE_VERSION = "1"
BASE_KINDS = ("assign", "access", "hex")
# kind, pattern, group that holds the secret, its least length; in the order that breaks ties.
RULES = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
]
KINDS = [kind for kind, *_ in RULES]
_COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in RULES]
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_secrets(text: str) -> list[dict]:
    """Spans of all rules in code points, by start and then by the order of ``RULES``."""
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(_COMPILED)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [dict(zip(("start", "rank", "kind", "end"), x)) for x in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    for batch in batches:
        found = [find_secrets(t.as_py() or "") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["blob", "spans"])


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text",
                  rule_version: str = RULE_VERSION) -> DataFrame:
    """(path, blob, spans) for every row of ``versions``; a null text counts as empty.

    ``ledger`` is a folder of the caller that this job only adds to.  A second
    call with the same texts and rules scans nothing; a new rule version scans all
    texts again.  A run that is cut off leaves no partial entry, as Spark commits
    its files together.  Repeated rows each get their findings.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(F.col(path).alias("__path"), F.unhex(F.sha2(content, 256)).alias("blob"))
    known = spark.createDataFrame([], f"blob binary, spans {_SPANS}, rule_version string")
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        known = spark.read.schema(known.schema).parquet(ledger)
    known = known.where(F.col("rule_version") == rule_version)
    # One path stands for each unseen text; joining on the path keeps a text with many copies from filling a task.
    unseen = (addressed.groupBy("blob").agg(F.min("__path").alias("__path"))
              .join(known.select("blob"), "blob", "left_anti"))
    texts = versions.select(F.col(path).alias("__path"), content.alias("__text")).join(
        unseen.withColumnRenamed("__path", "__first"), F.col("__path").eqNullSafe(F.col("__first")))
    texts = texts.where(F.unhex(F.sha2("__text", 256)) == F.col("blob")).select("blob", "__text")
    (texts.mapInArrow(_scan, f"blob binary, spans {_SPANS}")
     .withColumn("rule_version", F.lit(rule_version)).write.mode("append").parquet(ledger))
    found = (spark.read.schema(known.schema).parquet(ledger).where(F.col("rule_version") == rule_version)
             .select("blob", "spans").dropDuplicates(["blob"]))
    return addressed.join(found, "blob").select(F.col("__path").alias(path), "blob", "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = scan_versions(docs, ledger or fresh_dir(spark, "secret-ledger"), path="doc_id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
