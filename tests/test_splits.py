"""Splits found without sorting the rows agree with a direct sort."""

from collections import Counter
from hashlib import md5

import pytest

from tabvote.operators.ordering import id_split, shuffled_split


def _key(i):
    return md5(f"42:{i}".encode()).hexdigest()


@pytest.mark.parametrize("split, order", [(shuffled_split, lambda i: (_key(i), i)), (id_split, lambda i: i)])
@pytest.mark.parametrize("ratio", [0.0, 0.35, 0.8, 1.0])
def test_the_first_rows_train_and_nothing_is_sorted(spark, split, order, ratio):
    ids = {"a": [*range(-3000, 3000), *(2 ** 62 + k for k in range(500))], "b": [5, 6, 7], "c": [9], "d": [4] * 7 + [8] * 3}
    rows = spark.createDataFrame([(i, d) for d, own in ids.items() for i in own], "specimen_id long, dataset string").repartition(4)
    result = split(rows, train_ratio=ratio) if split is id_split else split(rows, 42, ratio)
    want = Counter()
    for d, own in ids.items():
        for k, i in enumerate(sorted(own, key=order)):
            want[d, i, "train" if k < len(own) * round(ratio * 100) // 100 else "test"] += 1
    assert Counter((r.dataset, r.specimen_id, r.split) for r in result.collect()) == want
    unique = split(rows.where("dataset != 'd'"), train_ratio=ratio)
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan
