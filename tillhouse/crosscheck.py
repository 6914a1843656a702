"""DuckDB reference queries for validating job output against a second engine.

Each package stores its statements in ``sql/<name>.sql``. A statement reads the input tables and
may depend on the helper statements listed in its ``-- uses:`` line.
"""

import re
from pathlib import Path

from tillhouse.functions.text import WHITE_SPACE_CODE_POINTS

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_WHITE_SPACE_SQL = " || ".join(
    f"chr({code_point})" for code_point in WHITE_SPACE_CODE_POINTS
)


def list_statement_names() -> set[str]:
    """Return the names of all statements, including helpers."""
    return set(_SQL_FILES)


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies inlined as CTEs."""
    statements: dict[str, str] = {}

    def resolve_statement(statement_name: str) -> None:
        if statement_name not in statements:
            sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    resolve_statement(dependency)
            statements[statement_name] = sql.replace("$white_space", _WHITE_SPACE_SQL)

    resolve_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
