"""Every job that has a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from shoplens.jobs import JOBS
from shoplens.plans.sql import available, sql_text
from tests.compare import duck_rows, same_rows

CHECKED = [n for n in available() if n in JOBS]


# "odd" is a small copy of the tables with nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    rows, cols = duck_rows(data_dir, sql_text(name))
    assert list(df.columns) == cols
    ok, why = same_rows(df, rows, cols)
    assert ok, why
