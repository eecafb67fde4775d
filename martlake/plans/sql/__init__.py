"""Reference SQL (DuckDB dialect) stating what each job returns.

One file per job, named for the job. A file may use other jobs' results as
tables; its first line then reads ``-- needs: a, b``. ``expanded(name)``
returns a self-contained statement with those results inlined as a WITH
chain, over the raw input tables registered under their own names.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def needs(name: str) -> list[str]:
    first = text(name).lstrip().splitlines()[0]
    if first.startswith("-- needs:"):
        return [n.strip() for n in first.split(":", 1)[1].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in needs(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def _body(name: str) -> str:
    lines = [ln for ln in text(name).strip().splitlines() if not ln.startswith("-- needs:")]
    return "\n".join(lines).rstrip().rstrip(";")


def expanded(name: str) -> str:
    deps = _order(name, [])
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    main = _body(name)
    if main.lstrip()[:4].upper() == "WITH":
        return f"WITH {ctes},\n{main.lstrip()[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
