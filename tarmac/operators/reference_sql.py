"""DuckDB statements of what the queries return, used to test them.

Each ``<name>.sql`` file beside this module states one query over the raw
tables registered as views under their own names.  A file may start with
``-- needs: a, b`` to use the results of other statements; those are
placed in front of it as common table expressions, in dependency order.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _dirs(extra: tuple[Path, ...]) -> tuple[Path, ...]:
    return (SQL_DIR, *extra)


def names(extra: tuple[Path, ...] = ()) -> list[str]:
    """Queries with a statement; files starting with ``_`` are shared parts."""
    return sorted({p.stem for d in _dirs(extra) for p in d.glob("*.sql") if not p.stem.startswith("_")})


def _body(name: str, extra: tuple[Path, ...] = ()) -> str:
    for d in reversed(_dirs(extra)):
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text().strip().rstrip(";")
    raise KeyError(f"no statement named {name}")


def _needs(name: str, extra: tuple[Path, ...]) -> list[str]:
    m = NEEDS.search(_body(name, extra))
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _order(name: str, seen: list[str], extra: tuple[Path, ...]) -> None:
    for dep in _needs(name, extra):
        if dep not in seen:
            _order(dep, seen, extra)
    if name not in seen:
        seen.append(name)


def statement(name: str, extra: tuple[Path, ...] = ()) -> str:
    """The full DuckDB statement for ``name``, with its dependencies inlined.

    ``extra`` adds folders of statements that may use the ones here.
    """
    order: list[str] = []
    _order(name, order, extra)
    deps = order[:-1]
    if not deps:
        return _body(name, extra)
    ctes = ",\n".join(f"{d} AS (\n{_body(d, extra)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name, extra)}\n)"


def all_queries(extra: tuple[Path, ...] = ()) -> dict[str, str]:
    return {n: statement(n, extra) for n in names(extra)}
