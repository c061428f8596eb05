"""Independent statements, in DuckDB's SQL, of what the queries return. Tests compare the two.

A statement lies in the ``sql`` folder beside its query. ``$name`` in it stands for the shared part
``plans/sql/parts/name.sql``, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_SPECS_DIR = Path(__file__).parent / "plans" / "sql"


def load_sql_spec(name: str, *folders: Path) -> str:
    """The complete statement ``name``, over the input tables as views.

    Statements and parts are looked up in ``folders`` before the library's own.
    """
    places = (folder / f"{name}.sql" for folder in folders)
    text = next(filter(Path.exists, places), SQL_SPECS_DIR / f"{name}.sql").read_text(
        encoding="utf-8"
    )

    def subquery(part: re.Match) -> str:
        return "(\n" + load_sql_spec(f"parts/{part[1]}", *folders) + ")"

    return re.sub(r"\$([a-z_]+)", subquery, text)
