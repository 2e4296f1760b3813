"""Reference SQL definitions of the queries.

Each subject area stores them in its `sql` directory, one file per result. They run on DuckDB against views named
after the source tables, favour clarity over speed, and serve as an independent test oracle.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(FROM|JOIN) (\w+)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def is_defined(name: str) -> bool:
    return name in _files()


def build_sql(name: str) -> str:
    """Build a self-contained statement from the named SQL file, inlining referenced definitions as subqueries."""

    def inline_relation(match: re.Match) -> str:
        keyword, relation = match.groups()
        return (
            f"{keyword} (\n{build_sql(relation)})"
            if is_defined(relation)
            else match.group()
        )

    return _RELATION.sub(inline_relation, _files()[name].read_text(encoding="utf-8"))
