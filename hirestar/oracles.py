"""DuckDB SQL, stating independently what some queries return.

Each statement reads the input tables as views named like them and computes
the same rows as the Spark query of the same name.
"""

from __future__ import annotations


def oracle_queries() -> dict:
    return {
    }
