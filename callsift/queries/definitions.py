"""Reference implementations in DuckDB SQL, used to validate query results independently.

Each file in ``sql/`` is one ``SELECT`` over the input tables. It may reference other files' results
by name, and declares those dependencies in a line that starts with ``-- uses:``.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


class SqlDefinitions:
    """Registry of the SQL files in this package and in any additional folders."""

    def __init__(self, *folders: Path):
        folders = (Path(__file__).parent / "sql", *folders)
        self._files = {
            file.stem: file for folder in folders for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Build a self-contained statement for ``name``, with its dependencies as CTEs."""
        ctes = [
            f"{cte} AS (\n{self._text(cte)})"
            for cte in dict.fromkeys(self._steps(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def _steps(self, name: str) -> list[str]:
        lines = [
            line
            for line in self._text(name).splitlines()
            if line.startswith(_USES_PREFIX)
        ]
        dependencies = [
            dep.strip()
            for line in lines
            for dep in line.removeprefix(_USES_PREFIX).split(",")
        ]
        return [step for dep in dependencies for step in self._steps(dep)] + [name]
