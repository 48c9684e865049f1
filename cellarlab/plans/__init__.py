"""Composed jobs and reports over a folder of lab and lifecycle tables.

Every public function takes ``(spark, tables_dir)``, where ``tables_dir``
holds the tables as ``<name>.parquet``, and returns a DataFrame.
"""

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    """Reference SQL (DuckDB dialect, tables as views) stating what query ``name`` returns."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
