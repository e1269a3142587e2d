"""Each query against its plain-SQL statement run on DuckDB, over the tables with odd rows."""

import os

import pytest

from barscope.plans import (
    bars, cube, listings,
)
from barscope.plans import duckdb_sql as sql
from tests.compare import duckdb_rows


def test_estimated_counts_are_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.monthly_breadth_cube(spark, folder).collect()}
    want = {r[:3]: r[3:] for r in duckdb_rows(folder, sql.MONTHLY_BREADTH_CUBE_SQL)[1]}
    assert got.keys() == want.keys()
    for key, (bars_, *counts) in want.items():
        assert got[key][0] == bars_
        assert all(abs(estimate - exact) <= 0.05 * exact for estimate, exact in zip(got[key][1:], counts))
