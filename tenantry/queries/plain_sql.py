"""The reports restated in plain DuckDB SQL, written for clarity and not for scale.

Each file is one SELECT. A line ``-- uses: a, b`` names the other files that it reads as tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def find_sql_files(*more_folders: Path) -> dict[str, Path]:
    """The SQL files by name."""
    return {
        file.stem: file
        for folder in (SQL_FOLDER, *more_folders)
        for file in folder.glob("*.sql")
    }


def statement(name: str, *more_folders: Path) -> str:
    """The named SQL as one statement, with everything that it uses as common table expressions."""
    available = find_sql_files(*more_folders)
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        text = available[step].read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for used in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add(used.strip())
        steps.setdefault(step, text)

    add(name)
    definitions = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
