"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

Each ``<name>.sql`` file sits beside the code of the query it states. A
file may begin with ``-- requires: a, b``; those queries become common table
expressions in front of it, so the reference for a report can build on the
reference for its base datasets. Parameters are written ``{name}`` and
filled in by :func:`render`.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def _find(name: str) -> str:
    for folder, _dirs, files in os.walk(_ROOT):
        if f"{name}.sql" in files:
            return os.path.join(folder, f"{name}.sql")
    raise KeyError(f"no reference SQL named {name}")


def available() -> list[str]:
    names = []
    for _folder, _dirs, files in os.walk(_ROOT):
        names += [f[:-4] for f in files if f.endswith(".sql")]
    return sorted(names)


def _load(name: str) -> tuple[list[str], str]:
    with open(_find(name), encoding="utf-8") as fh:
        text = fh.read()
    requires: list[str] = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            requires += [r.strip() for r in line.split(":", 1)[1].split(",") if r.strip()]
        elif line.startswith("--"):
            continue
        else:
            body_lines.append(line)
    return requires, "\n".join(body_lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    requires, _ = _load(name)
    for dep in requires:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


# Parameters a base query needs when it is embedded in another one.
BASE_DEFAULTS = {"include_developing": False, "top": 10}


def render(name: str, **params) -> str:
    """The self-contained SQL of ``name`` with its parameters filled in."""
    params = {**BASE_DEFAULTS, **params}
    if "day" in params:
        # A base query over a period covers that day alone.
        params = {"period_start": params["day"], "period_end": params["day"], **params}
    deps: list[str] = []
    _order(name, deps)
    _, body = _load(name)
    ctes = [f"{dep} AS (\n{_load(dep)[1]}\n)" for dep in deps]
    if ctes:
        head = "WITH RECURSIVE " + ",\n".join(ctes)
        if body[:4].upper() == "WITH":
            rest = body[4:].lstrip()
            if rest[:9].upper() == "RECURSIVE":
                rest = rest[9:]
            sql = head + ",\n" + rest
        else:
            sql = head + "\n" + body
    else:
        sql = body
    return sql.format(**params)
