"""Quality filter: word and line rules, then a hashed n-gram likelihood ratio.

Everything is a column expression, so whole texts stay in the JVM.  A document
passes when it meets the base rules and its n-grams are, on average, not much
less likely under the trusted documents than under the corpus at large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.sources.tables import read_table

BUCKETS = 1 << 17            # hashed n-grams share this many counters
THRESHOLD = -0.15            # lowest mean log-likelihood ratio of a kept document
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRUSTED = 50_000         # trusted documents that define the target, the first by hash


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def windows_of(hashes: Column, size: int) -> Column:
    """Hash of the ``size`` words from each word on, for every full window."""
    return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0))),
                       lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)]))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, though ``use`` names it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once.

    Windows are sorted by hash and position, so that equal ones are neighbours.
    """
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    keys = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at"))))
    repeated = _bound(keys, lambda ks: F.filter(ks, lambda k, i: same(k, F.get(ks, i + 1)) | same(k, F.get(ks, i - 1))))
    places = F.sort_array(F.transform(repeated, lambda k: k["at"]))
    return _bound(places, lambda ps: F.aggregate(
        F.transform(ps, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(ps, i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda a, n: a + n))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts the base rules use, and ``base_failed``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found more than once).  A null text counts as empty.
    Existing columns of these names are replaced.
    The hash of each word is left in ``__hashes``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = (docs
                .withColumn("__words", words_of(F.col(text)))
                .withColumn("__lines", lines)
                .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
                .withColumn("__windows", windows_of(F.col("__hashes"), 3)))
    windows = F.col("__windows")
    n_words, repeated = F.size("__words").cast("long"), F.coalesce(
        F.when(F.size(F.array_distinct(windows)) < F.size(windows), _repeated_words(windows)), F.lit(0).cast("long"))
    return (measured
            .withColumns({
                "n_words": n_words,
                "word_chars": F.length(F.array_join("__words", "")).cast("long"),
                "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": repeated})
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .drop("__words", "__lines", "__windows"))


def ngram_hashes(hashes: Column) -> Column:
    """Hash of every word and of every pair of neighbouring words."""
    return F.concat(hashes, windows_of(hashes, 2))


def _bucket(h: Column) -> Column:
    return h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """Log ratio of trusted to corpus probability for every bucket.

    Counts cover all of ``docs``.  ``trusted`` holds keys of good documents, of which
    ``MAX_TRUSTED`` at most define the target; so their keys can go to every task, and
    no text is shuffled.  The target is smoothed towards the corpus by a fixed
    count, so a bucket it lacks gets a finite ratio, and few trusted words, which
    lack most buckets by chance, cannot say much against a document.
    """
    good = (trusted.select(F.col(key).alias("__key")).where("__key IS NOT NULL").distinct()
            .orderBy(F.xxhash64("__key"), "__key").limit(MAX_TRUSTED).withColumn("__good", F.lit(1)))
    flagged = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text")).join(F.broadcast(good), "__key", "left").select(
        "__good", F.transform(words_of(F.col("__text")), lambda w: F.xxhash64(w)).alias("__hashes"))
    counts = (flagged.select("__good", F.explode(ngram_hashes(F.col("__hashes"))).alias("ngram"))
              .groupBy(_bucket(F.col("ngram")).alias("bucket")).agg(F.count("*").alias("n"), F.count("__good").alias("good"))).collect()
    total, good = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        share = r["n"] / total
        ratios[r["bucket"]] = math.log((r["good"] + BUCKETS * share) / (good + BUCKETS) / share)
    return ratios


def score_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the measures of :func:`text_measures`, ``quality`` and ``kept``.

    ``quality`` is the mean log ratio over a document's n-grams (0 without
    words); ``kept`` holds unless a base rule failed or ``quality`` is below
    ``THRESHOLD``.  With no trusted documents every ratio is 0.  Repeated rows
    are scored alike.
    """
    ratios = ",".join(f"{x:.3f}" for x in likelihood_ratios(docs, trusted, key, text))
    table = F.split(F.lit(ratios), ",").cast("array<float>")
    total = F.aggregate(ngram_hashes(F.col("__hashes")), F.lit(0.0), lambda a, h: a + F.get(table, _bucket(h)))
    measured = text_measures(docs, text)
    return (measured
            .withColumn("quality", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= THRESHOLD))
            .drop("__hashes"))


def keep_good(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that :func:`score_quality` keeps."""
    # A condition on a row id stays above the projection that computes the score; a
    # pushed-down filter would repeat the word expressions wherever it names them.
    scored = score_quality(docs, trusted, key, text).withColumn("__row", F.monotonically_increasing_id())
    return scored.where(F.col("kept") & (F.col("__row") >= 0)).select(*docs.columns)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the documents labelled as good."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, trusted_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
