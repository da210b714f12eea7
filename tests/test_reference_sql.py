"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same raw and built tables: on a small scale and on the odd tables
(NULLs, repeated rows, repeated keys, blank and case-variant values)."""

from __future__ import annotations

import os

import pytest

from snowcart import catalog
from snowcart.context import context_for
from snowcart.reference_sql import SAME_AS, reference_sql
from tests.conftest import duck, same_rows

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


def built_tables(spark, data_dir):
    """DuckDB with the raw tables, the stored warehouse and the stored marts."""
    con, ctx = duck(data_dir), context_for(spark, data_dir)
    ctx.marts()
    for kind in ("warehouse", "marts"):
        root = f"{ctx.root}/{kind}".removeprefix("file:")
        for name in os.listdir(root):
            if name.startswith(("dim_", "fact_", "report_")):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in getattr(catalog, name if hasattr(catalog, name) else SAME_AS[name])(spark, data_dir).collect()]
    want = built_tables(spark, data_dir).sql(SQL[name]).fetchall()
    assert same_rows(got, want), f"{name} differs on {folder}: {len(got)} rows vs {len(want)}"
