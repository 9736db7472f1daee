"""What the queries must return, stated a second time in plain SQL for DuckDB.

Each file in `sql/` is one statement over the export's tables. It may select from any other file
by that file's name. The tests run both versions and compare them.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_expected_sql(*folders: Path) -> dict[str, str]:
    """Map each file's name to a statement that stands alone, with the files it uses as CTEs."""
    files = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders or (SQL_FOLDER,)
        for path in folder.rglob("*.sql")
    }
    uses = {
        name: sorted(set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text)) & files.keys())
        for name, text in files.items()
    }
    needs: dict[str, list[str]] = {}
    for name in TopologicalSorter(uses).static_order():
        needs[name] = [
            *dict.fromkeys(part for used in uses[name] for part in needs[used]),
            name,
        ]

    def statement(name: str) -> str:
        parts = ",\n".join(f"{part} AS (\n{files[part]})" for part in needs[name])
        return f"WITH {parts}\nSELECT * FROM {name}"

    return {name: statement(name) for name in files}
