"""Reference DuckDB SQL for validating query results on a single machine.

Each statement is stored next to its query as ``<package>/sql/<name>.sql``. It references the input
tables by name and declares dependencies on other statements in ``-- uses:`` lines.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_portable_sql(name: str) -> str:
    """Load the SQL statement ``name``, including all of its dependencies."""
    return with_dependencies(_read_sql(name))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    body = _read_sql(name)
                    collect_dependencies(body)
                    dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_sql(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL for {name!r}")
