"""Plain SQL statements of the models and reports, for checking the Spark plans.

Each ``.sql`` file in the package states one table as a single SELECT over the
landed tables (``lap_timing``, ``race_results``, ``race_calendar``) or over
other statements named in its ``-- uses:`` line. ``statement(name)`` returns a
self-contained query that defines every table it depends on as a common table
expression, ready to run in any SQL engine with those tables as views. The
tests run these statements in DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    found: dict[str, Path] = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        if path.stem in found:
            raise ValueError(f"two statements named {path.stem}")
        found[path.stem] = path
    return found


def names() -> list[str]:
    """Names of all statements."""
    return sorted(_files())


def text(name: str) -> str:
    return _files()[name].read_text()


def uses(name: str) -> list[str]:
    m = _USES.search(text(name))
    if not m:
        return []
    return [u.strip() for u in m.group(1).split(",") if u.strip()]


def _order(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"cycle through {name}")
    for dep in uses(name):
        _order(dep, seen, stack + (name,))
    seen.append(name)


def statement(name: str) -> str:
    """A self-contained query for ``name`` with its dependencies as CTEs."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _strip(text(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(text(d))}\n)" for d in deps)
    if re.match(r"^\s*WITH\s", body, re.IGNORECASE):
        body = re.sub(r"^\s*WITH\s", "", body, count=1, flags=re.IGNORECASE)
        return f"WITH {ctes},\n{body}"
    return f"WITH {ctes}\n{body}"


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
