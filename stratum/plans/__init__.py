"""Named models of each project, built from the operators and functions."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _raw_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a model, with ``{other}`` placeholders inlined as subqueries."""
    text = "\n".join(line for line in _raw_sql(name).splitlines() if not line.lstrip().startswith("--"))
    while "{" in text:
        start = text.index("{")
        end = text.index("}", start)
        inner = text[start + 1:end]
        text = text[:start] + reference_sql(inner).rstrip().rstrip(";") + text[end + 1:]
    return text


def sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
