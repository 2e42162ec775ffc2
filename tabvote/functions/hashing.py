"""Repeatable randomness from md5 hashes.

Spark's ``rand`` depends on partitioning, so every random choice in the
library is a hash of explicit parts instead:

    u(parts) = (int(first 8 hex digits of md5(parts joined by ':')) + 0.5) / 2**32

which lies strictly inside (0, 1) and is the same on any cluster layout.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def _as_col(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hashed_uniform(*parts) -> Column:
    """u(parts) as a DOUBLE column; parts are literals or columns."""
    digest = F.md5(F.concat_ws(":", *[_as_col(p) for p in parts]))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (head + F.lit(0.5)) / F.lit(TWO_32)


def hashed_uniform_py(*parts) -> float:
    """The same u(parts) computed in Python, for driver-side model init."""
    text = ":".join(str(p) for p in parts)
    head = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
    return (head + 0.5) / TWO_32


def order_key(seed, id_col: str | Column = "specimen_id") -> Column:
    """Lower-case md5 hex of '<seed>:<id>', the shuffle order of rows."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat_ws(":", _as_col(seed), ident.cast("string")))


_MD5_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_MD5_ADDED = [int(abs(math.sin(i + 1)) * 2 ** 32) for i in range(64)]
_MD5_TURNS = [t for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for t in four * 4]
_MD5_WORD = [i if i < 16 else (5 * i + 1) % 16 if i < 32 else (3 * i + 5) % 16 if i < 48 else 7 * i % 16 for i in range(64)]


class OrderKeys:
    """The keys of :func:`order_key` for many ids at once, for jobs that need them under many seeds."""

    def __init__(self, ids: np.ndarray):
        texts = ids.astype(np.int64).astype("S20")
        lengths = np.char.str_len(texts)
        self.size = len(ids)
        self.parts = [(np.flatnonzero(lengths == n), int(n)) for n in np.unique(lengths)]
        self.digits = [np.ascontiguousarray(texts.view(np.uint8).reshape(-1, 20)[at, :n]) for at, n in self.parts]

    def words(self, seed) -> np.ndarray:
        """Four unsigned 32-bit numbers for each id; their hex digits in turn are its key."""
        out = np.empty((self.size, 4), np.uint32)
        head = f"{seed}:".encode()
        for (at, length), digits in zip(self.parts, self.digits):
            end = len(head) + length   # at most 41 bytes, so a text is one block
            block = np.zeros((len(at), 64), np.uint8)
            block[:, :len(head)] = np.frombuffer(head, np.uint8)
            block[:, len(head):end] = digits
            block[:, end] = 0x80
            words = list(np.ascontiguousarray(block[:, :end // 4 * 4 + 4].view("<u4").T)) + [0] * 16
            words[14:16] = 8 * end, 0
            state = [np.full(len(at), v, np.uint32) for v in _MD5_START]
            a, b, c, d = state
            for i in range(64):
                f = (d ^ (b & (c ^ d)) if i < 16 else c ^ (d & (b ^ c)) if i < 32 else b ^ c ^ d if i < 48 else c ^ (b | ~d))
                word = words[_MD5_WORD[i]]
                f += a
                if isinstance(word, int):
                    f += np.uint32((word + _MD5_ADDED[i]) & 0xFFFFFFFF)
                else:
                    f += word
                    f += np.uint32(_MD5_ADDED[i])
                turned = f << np.uint32(_MD5_TURNS[i])
                f >>= np.uint32(32 - _MD5_TURNS[i])
                turned |= f
                turned += b
                a, b, c, d = d, turned, b, c
            out[at] = np.column_stack([x + y for x, y in zip(state, (a, b, c, d))]).byteswap()
        return out


def hashed_uniforms(ids: np.ndarray, head: str) -> np.ndarray:
    """:func:`hashed_uniform` of ``head`` and each id, for many ids at once."""
    return (OrderKeys(ids).words(head)[:, 0] + 0.5) / TWO_32
