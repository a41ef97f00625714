"""Every job that has a SQL statement returns the same rows as that statement.

Both run over the same Parquet tables: the small scale, the mid scale and
the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from gradeline.plans import reference_sql, sql_names
from gradeline.plans.catalog import JOBS

from .conftest import assert_same, data_dir, duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = JOBS[name](spark, root)
    assert_same(df, duck(root), reference_sql(name))
