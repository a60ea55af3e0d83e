"""Reference queries in DuckDB SQL that define the expected results of the Spark jobs.

Each query is a file `sql/<name>.sql` next to the code it specifies. A `-- uses: a, b` line includes other queries
as CTEs, and the `fold(column)` macro normalizes a code by uppercasing it and stripping accents and trailing spaces.
"""

import re
from pathlib import Path

_LIBRARY_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_FOLD_PATTERN = re.compile(r"\bfold\(([\w.]+)\)")


def find_spec_files(*extra_roots: Path) -> dict[str, Path]:
    """Map each reference query's name to its file, searching the library and `extra_roots`."""
    return {
        path.stem: path
        for root in (_LIBRARY_ROOT, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def expected_sql(name: str, *extra_roots: Path) -> str:
    """Build the reference query `name` with its dependencies as CTEs, searching the library and `extra_roots`."""
    spec_files = find_spec_files(*extra_roots)
    statements: dict[str, str] = {}

    def include(spec_name: str) -> None:
        sql = spec_files[spec_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                include(dependency)
        statements.setdefault(
            spec_name, _FOLD_PATTERN.sub(r"upper(strip_accents(rtrim(\1, ' ')))", sql)
        )

    include(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
