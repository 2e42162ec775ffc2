"""Held-out folds and bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for a fixed fifth of the keys, which no classifier may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, key: str = "doc_id", text: str = "text") -> pa.Table:
    """(text, label) of at most ``per_label`` documents of each label, the first by hash.

    ``labels`` has the key and ``label``; held-out keys and null labels are left out.
    Only keys are ranked, and only the chosen documents' texts are fetched.
    """
    usable = labels.where(F.col("label").isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    chosen = None
    for row in usable.select("label").distinct().collect():
        own = (usable.where(F.col("label") == row["label"]).select(key, "label")
               .orderBy(F.xxhash64(key), key).limit(per_label))
        chosen = own if chosen is None else chosen.union(own)
    if chosen is None:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())})
    return docs.select(key, text).join(F.broadcast(chosen), key).orderBy(key).select(F.col(text).alias("text"), "label").toArrow()
