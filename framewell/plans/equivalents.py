"""Reference implementations of the plans as DuckDB SQL over a snapshot's tables.

The queries favour simplicity over scalability, so each serves as a precise specification of a plan
and as an independent check of its results. A `$name` placeholder expands to the contents of
`sql/parts/{name}.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files("framewell.plans") / "sql"


def _expand_placeholders(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return "\n" + _expand_placeholders(
            (_SQL_DIR / "parts" / f"{match[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"\$([a-z_]+)", load_fragment, sql)


def list_plans_with_sql() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def get_equivalent_sql(plan_name: str) -> str:
    """Return the reference query that produces the same rows as the given plan."""
    return _expand_placeholders((_SQL_DIR / f"{plan_name}.sql").read_text("utf-8"))
