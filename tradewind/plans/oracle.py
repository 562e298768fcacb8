"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

The SQL runs over the raw tables registered as views under their names. A
shared prelude rebuilds the cleaned and loaded tables; each query's file
then states its result over them. The SQL files sit beside this module.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Prelude plus the query's SQL, as one statement."""
    prelude = (SQL_DIR / "warehouse_tables.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude.rstrip()}\n{body.strip().rstrip(';')}\n"


def oracle_queries() -> dict[str, str]:
    """Every query with reference SQL, by name."""
    if not SQL_DIR.exists():
        return {}
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "warehouse_tables")
    return {n: reference_sql(n) for n in names}
