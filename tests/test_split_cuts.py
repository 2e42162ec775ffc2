"""The first test row of many splits against a direct sort of the shuffle keys."""

from hashlib import md5

import numpy as np

from tabvote.functions.hashing import OrderKeys


def _key(seed, i):
    return md5(f"{seed}:{i}".encode()).hexdigest()


def test_keys_of_many_ids():
    ids = np.array([0, 7, -3, 2 ** 63 - 1, -2 ** 63, 1234567])
    for seed in (42, -2 ** 63):
        assert ["".join(f"{w:08x}" for w in row) for row in OrderKeys(ids).words(seed).tolist()] == [_key(seed, i) for i in ids.tolist()]
