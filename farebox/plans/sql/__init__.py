"""DuckDB statements that state what the reports return.

``landing_outcomes.sql`` restates the cleaning rules independently of the
Spark expressions (quote segments instead of regular expressions, calendar
arithmetic instead of interval arithmetic); each other file is the final
``SELECT`` of one report over the views ``ridership_lines``,
``cleaned_lines`` and ``station_complexes``.  They serve as test oracles.
"""

from __future__ import annotations

from importlib import resources

BASE = "landing_outcomes"


def names() -> list[str]:
    """Names of the reports with a statement."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != BASE)


def statement(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    pkg = resources.files(__name__)
    base = (pkg / f"{BASE}.sql").read_text(encoding="utf-8").rstrip()
    body = (pkg / f"{name}.sql").read_text(encoding="utf-8").strip()
    if body.upper().startswith("WITH "):
        # The body's own named subqueries continue the base's list.
        body = "," + body[4:]
    return f"{base}\n{body}\n"
