"""Reference SQL definitions of the built-in jobs, in the DuckDB dialect. Tests compare job output against them.

Each file in ``sql/`` defines one relation. A ``-- needs: a, b`` line declares the relations it depends on.
"""

from __future__ import annotations

import re
from importlib import resources

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_SQL_DIR = resources.files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``. Fitted models and sketches have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a query for a relation, with its dependencies as CTEs. Expects views named after the source tables."""
    relations: dict[str, str] = {}

    def add_relation(relation: str) -> None:
        if relation not in relations:
            query = (_SQL_DIR / f"{relation}.sql").read_text(encoding="utf-8")
            for line in _DEPENDENCY_PATTERN.findall(query):
                for dependency in line.split(", "):
                    add_relation(dependency)
            relations[relation] = query

    add_relation(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{query})" for relation, query in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
