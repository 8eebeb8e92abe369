"""Check SQL for the queries, in the DuckDB dialect.

Each ``sql/<query>.sql`` file states what its query returns, independently
of the Spark plan, over the input tables registered as views under their
own names; ``sql/panel_views.sql`` holds the definitions the statements
share (parsed lines, the panel, leaves, report rows). The tests run both and
compare. Queries with no exact statement (sketches, graph components, name
matching, streams) have none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "panel_views"


def compose(body: str, shared: str) -> str:
    """Prefix a statement with the shared definitions as common table expressions."""
    text = body.strip()
    if text[:4].upper() == "WITH":
        return f"WITH {shared.strip()},\n{text[4:].lstrip()}"
    return f"WITH {shared.strip()}\n{text}"


def load_queries(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Every check statement, keyed by query name."""
    shared = (sql_dir / f"{SHARED}.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    return {p.stem: compose(p.read_text(), shared)
            for p in sorted(sql_dir.glob("*.sql")) if p.stem != SHARED}


QUERIES: dict[str, str] = load_queries()
