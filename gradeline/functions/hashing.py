"""Partition-independent randomness derived from md5.

``rand(seed)`` depends on how rows are partitioned, so every draw here is a
pure function of its inputs: the first 15 hex digits (60 bits) of
``md5("SEED:SALT:ID")`` read as an integer. ``key / 2**60`` is a uniform draw
in [0, 1).
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS = 60
KEY_SPAN = float(2 ** KEY_BITS)


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def hash_key(*parts) -> Column:
    """60-bit integer key of the parts joined with ':' (strings or Columns)."""
    cols = [_text(p) if not isinstance(p, (int, float)) else F.lit(str(p)) for p in parts]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_uniform(*parts) -> Column:
    """Uniform double in [0, 1) from :func:`hash_key`."""
    return hash_key(*parts).cast("double") / F.lit(KEY_SPAN)


# The constants and turns of md5 (RFC 1321), and the numbers hashed at a time.
SINES = [int(abs(math.sin(k + 1)) * 2 ** 32) for k in range(64)]
TURNS = [[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]]
KEYS_AT_ONCE = 1 << 14


def seeded_keys(seed: int, salt: int | str, ids: np.ndarray) -> np.ndarray:
    """:func:`hash_key` of "SEED:SALT:ID" for every one of ``ids``, on arrays inside a task."""
    ids = np.asarray(ids, dtype=np.int64)
    head = f"{seed}:{salt}:".encode()
    keys = np.empty(len(ids), dtype=np.int64)
    digits = np.searchsorted(10 ** np.arange(1, 19), ids, side="right") + 1
    digits[ids < 0] = 0
    for size in np.unique(digits).tolist():
        places = np.flatnonzero(digits == size)
        if not size or len(head) + size > 55:  # a sign, or more than one block
            keys[places] = [int(hashlib.md5(head + b"%d" % i).hexdigest()[:15], 16) for i in ids[places].tolist()]
            continue
        for start in range(0, len(places), KEYS_AT_ONCE):
            at = places[start:start + KEYS_AT_ONCE]
            first, second = _md5_start(_md5_words(head, ids[at], size))
            keys[at] = first.byteswap().astype(np.int64) << 28 | second.byteswap() >> np.uint32(4)
    return keys


def key_order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in rising order; equal keys keep theirs."""
    order = np.argsort(keys)
    found = keys[order]
    return np.argsort(keys, kind="stable") if (found[1:] == found[:-1]).any() else order


def _md5_words(head: bytes, ids: np.ndarray, size: int) -> np.ndarray:
    """The block of 16 words that md5 makes of ``head`` and each id of ``size`` digits."""
    text = np.zeros((64, len(ids)), dtype=np.uint8)
    text[:len(head)] = np.frombuffer(head, dtype=np.uint8)[:, None]
    end = len(head) + size
    for k in range(end - 1, len(head) - 1, -1):
        rest = ids // 10
        text[k] = ids - 10 * rest + ord("0")
        ids = rest
    text[end] = 128
    text[56:58] = np.frombuffer((8 * end).to_bytes(2, "little"), dtype=np.uint8)[:, None]
    b = text.reshape(16, 4, -1).astype(np.uint32)
    return b[:, 0] | b[:, 1] << 8 | b[:, 2] << 16 | b[:, 3] << 24


def _md5_start(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two words of the md5 of each column's block."""
    start = [np.uint32(w) for w in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]
    a, b, c, d = (np.full(words.shape[1], w) for w in start)
    f, high = np.empty((2, words.shape[1]), dtype=np.uint32)
    for k in range(64):
        if k < 16:
            at, f = k, np.bitwise_xor(np.bitwise_and(np.bitwise_xor(c, d, out=f), b, out=f), d, out=f)
        elif k < 32:
            at, f = 5 * k + 1, np.bitwise_xor(np.bitwise_and(np.bitwise_xor(b, c, out=f), d, out=f), c, out=f)
        elif k < 48:
            at, f = 3 * k + 5, np.bitwise_xor(np.bitwise_xor(b, c, out=f), d, out=f)
        else:
            at, f = 7 * k, np.bitwise_xor(np.bitwise_or(np.invert(d, out=f), b, out=f), c, out=f)
        f += a
        f += words[at % 16]
        f += np.uint32(SINES[k])
        turn = TURNS[k // 16][k % 4]
        np.left_shift(f, np.uint32(turn), out=high)
        f >>= np.uint32(32 - turn)
        f |= high
        f += b
        a, b, c, d, f = d, f, b, c, a
    return a + start[0], b + start[1]
