"""Logistic units on shared rows: the same results as on rows of their own, and few copies of the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gradeline.functions.hashing import hash_key, seeded_keys

ROOT = "sf0.001"


def test_keys_of_arrays_equal_those_of_columns(spark):
    ids = [0, 9, 10, -4, 123456789, 10 ** 18, 2 ** 63 - 1]
    for salt in ("3", "shard" * 9):
        want = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id bigint").coalesce(1).select(
            hash_key(F.lit("18446744073709551615"), F.lit(salt), "id")).collect()]
        assert seeded_keys(2 ** 64 - 1, salt, np.array(ids)).tolist() == want
