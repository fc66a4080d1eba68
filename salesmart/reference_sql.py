"""Reference SQL (DuckDB dialect) stating what several queries return.

The SQL files live beside the code they check (``salesmart/plans/sql`` and
``salesmart/streaming/sql``), one per query, named after it.
They read the staging table ``pet_sales_flat`` and may use the star tables
(``dim_customer`` ... ``fact_sales``) and the joined ``sales`` view, which
``star_ctes.sql`` defines; ``loaded_ctes.sql`` defines the star after all batches.  ``AVG2(col)`` stands for the report average: the
mean rounded half away from zero to six places, then to two, computed in
integers so that no floating point is involved.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
SQL_DIRS = (SQL_DIR, Path(__file__).parent / "streaming" / "sql")
_AVG2 = re.compile(r"AVG2\((\w+)\)")


def _avg2(column: str) -> str:
    a = f"(CAST(sum({column}) * 100 AS HUGEINT) * 10000)"
    n = f"count({column})"
    q6 = f"(sign({a}) * ((abs({a}) * 2 + {n}) // (2 * {n})))"
    q2 = f"(sign({q6}) * ((abs({q6}) * 2 + 10000) // 20000))"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({q2} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(13,2)) END)"


def expand(sql: str) -> str:
    """Replace ``AVG2(col)`` with its integer formula."""
    return _AVG2.sub(lambda m: _avg2(m.group(1)), sql)


def shared_ctes(body: str) -> str:
    """The tables that ``body`` may read; those named loaded_* also hold the later export batches."""
    parts = [SQL_DIR / "star_ctes.sql", *([SQL_DIR / "loaded_ctes.sql"] if "loaded_" in body else [])]
    return ",\n".join(part.read_text().rstrip() for part in parts)


def _file(name: str) -> Path:
    for folder in SQL_DIRS:
        if (folder / f"{name}.sql").exists():
            return folder / f"{name}.sql"
    raise KeyError(name)


def query_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    body = expand(_file(name).read_text())
    return f"WITH {shared_ctes(body)}\nSELECT * FROM (\n{body}\n) AS q"


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql") if not p.stem.endswith("_ctes"))
    return {name: query_sql(name) for name in names}
