"""Reference SQL of the jobs, by job name, for testing them with DuckDB.

The SQL reads the raw tables as views named after them and states each job's
result independently of the Spark code.
"""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from .plans import clicks_sql, http_sql, logins_sql, payments_sql, sales_sql, words_sql
    out: dict[str, str] = {}
    for mod in (http_sql, logins_sql, clicks_sql, payments_sql, sales_sql, words_sql):
        out.update(mod.ORACLES)
    return out
