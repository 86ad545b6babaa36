"""Expected-result SQL for the warehouse tables and reports, written for DuckDB.

Each ``sql/<name>.sql`` file states in plain SQL what one table or report returns, reading the
raw extracts by their table names and the intermediate tables (bronze, silver, gold) by
theirs. :func:`expected_sql` turns one file into a self-contained query by prepending the
intermediate tables it names, recursively, as common table expressions. The tests run these
queries over the same Parquet extracts and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Streaming jobs converge on the table of a batch job once their input is consumed.
SAME_AS = {
    "stream_bronze_order_lines": "bronze_order_line",
    "stream_bronze_order_headers": "bronze_order_header",
    "stream_order_line_upsert": "order_line_latest_versions",
    "stream_order_header_upsert": "order_header_latest_versions",
    "stream_late_order_line_alerts": "late_order_lines",
    "stream_order_line_quarantine": "order_line_quarantine",
    "stream_sales_by_territory_month": "sales_by_territory_month",
    "fact_sales_current_versions": "stream_fact_sales_upsert",
}


def available() -> list[str]:
    """Names that have expected-result SQL."""
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(SAME_AS))


@cache
def sql_text(name: str) -> str:
    return (SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text()


def _named(text: str, candidates: list[str]) -> list[str]:
    code = re.sub(r"--[^\n]*", "", text)
    code = re.sub(r"'[^']*'", "''", code)
    return [c for c in candidates if re.search(rf"\b(?:FROM|JOIN)\s+{re.escape(c)}\b", code, re.IGNORECASE)]


def expected_sql(name: str) -> str:
    """A self-contained DuckDB query for ``name`` over the raw extracts."""
    files = [p.stem for p in SQL_DIR.glob("*.sql")]
    target = SAME_AS.get(name, name)
    order: list[str] = []

    def visit(n: str, seen: tuple[str, ...]) -> None:
        for dep in _named(sql_text(n), [f for f in files if f != n]):
            if dep in seen:
                raise ValueError(f"circular dependency through {dep}")
            if dep not in order:
                visit(dep, (*seen, dep))
                order.append(dep)

    visit(target, (target,))
    body = sql_text(target)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
