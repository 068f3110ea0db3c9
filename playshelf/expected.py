"""DuckDB reference queries that define the expected job output.

Each ``.sql`` file is stored next to its job and references the input tables by name. A header line
such as ``-- uses: holdings, current_documents`` declares the other SQL files it reads as tables.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expected_sql(name: str) -> str:
    """Build a self-contained query from a SQL file, inlining its dependencies as CTEs."""
    files, ctes = sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        header = sql.splitlines()[0]
        if header.startswith(USES_DIRECTIVE):
            for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
