"""Reference SQL for DuckDB, used to test the Spark jobs independently.

Each entry computes what the job of the same name returns.  Some read only the
raw tables (``mock_data`` and friends); the others also read warehouse tables
and marts, all registered as views under their names.  How those are built, and
jobs whose answer is approximate, model-based or a side effect, is tested by
hand-worked cases and by the jobs' laws instead.
"""

from __future__ import annotations

import re

from snowcart.plans import blocks_sql, marts_sql, profiling_sql, warehouse_sql

# Operator names whose job is one of the named jobs above.
SAME_AS = {
    "filter_partition_key": "time_report_for_year",
    "top_k": "top_products",
    "join_snowflake_chain": "fact_sales_wide",
    "join_anti_orphans": "check_foreign_keys",
    "keyed_upsert_sink": "product_report_upsert",
    "full_refresh": "product_report_full_refresh",
}


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    out: dict[str, str] = {}
    for module in (warehouse_sql, marts_sql, profiling_sql, blocks_sql):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.endswith("CTES_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    for alias, name in SAME_AS.items():
        out[alias] = out[name]
    return out


def raw_table_sql() -> dict[str, str]:
    """The entries that read nothing but raw tables."""
    return {name: sql for name, sql in reference_sql().items() if not re.search(r"\b(dim|fact|report)_\w+", sql)}
