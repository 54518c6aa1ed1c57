"""DuckDB SQL that states what some queries return, gathered by query name.

The SQL constants live beside the jobs they describe (``*_sql`` modules). They
read the tables as views under their own names."""

from __future__ import annotations

from brandpulse.plans import builds_sql, landing_sql, loading_sql, warehouse_sql


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (warehouse_sql, landing_sql, loading_sql, builds_sql):
        out.update(module.ORACLES)
    return out
