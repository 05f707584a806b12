"""SQL (DuckDB dialect) stating what each query returns, used to check the Spark jobs.

``sql/common.sql`` holds shared common table expressions (parsed code lists,
staged arrivals, the fact); each ``sql/<query>.sql`` holds the rest of one
query and is run over the raw tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def query_sql(name: str, directory: Path = SQL_DIR) -> str:
    """The complete checking SQL of query ``name``: the shared expressions, then its own text from ``directory``."""
    common = (SQL_DIR / "common.sql").read_text().strip()
    body = (Path(directory) / f"{name}.sql").read_text().strip().rstrip(";")
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {common}{joiner}{body}"


def oracle_queries(directory: Path = SQL_DIR) -> dict[str, str]:
    """Every query with a checking SQL file in ``directory``."""
    return {p.stem: query_sql(p.stem, directory) for p in sorted(Path(directory).glob("*.sql")) if p.stem != "common"}
