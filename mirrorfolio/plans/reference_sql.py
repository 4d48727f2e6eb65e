"""Reference SQL of queries whose result plain SQL can state, used to test the Spark jobs.

Each query is DuckDB SQL over the landed tables registered as views under their own names. The
texts live in ``reference_sql/*.sql`` beside this module, one file per query, named for what it
computes. A file may read the result of other reference queries by name; its first line then
says so (``-- needs: a, b``) and ``reference_queries`` puts those queries in front as common
table expressions, so every returned text runs on its own. Files whose name starts with ``_``
hold shared intermediate steps: they can be needed but are not queries themselves.
"""

from __future__ import annotations

from importlib import resources

_NEEDS = "-- needs:"


def _bodies() -> dict[str, str]:
    folder = resources.files("mirrorfolio.plans") / "reference_sql"
    out = {}
    if folder.is_dir():
        for item in sorted(folder.iterdir(), key=lambda x: x.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out


def _needs(body: str) -> list[str]:
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if not first.startswith(_NEEDS):
        return []
    return [n.strip() for n in first[len(_NEEDS):].split(",") if n.strip()]


def _ordered_needs(name: str, bodies: dict[str, str], seen: list[str]) -> list[str]:
    for dep in _needs(bodies[name]):
        if dep not in seen:
            _ordered_needs(dep, bodies, seen)
            seen.append(dep)
    return seen


def reference_queries() -> dict[str, str]:
    """Query name -> self-contained SQL text, for every ``.sql`` file shipped with the package."""
    bodies = _bodies()
    out = {}
    for name, body in bodies.items():
        if name.startswith("_"):
            continue
        deps = _ordered_needs(name, bodies, [])
        if not deps:
            out[name] = body
            continue
        ctes = ",\n".join(f"{d} AS (\n{bodies[d].strip()}\n)" for d in deps)
        query = _without_comments(body)
        if query[:5].upper() == "WITH ":
            out[name] = f"WITH {ctes},\n{query[5:]}"
        else:
            out[name] = f"WITH {ctes}\n{query}"
    return out


def _without_comments(body: str) -> str:
    """The SQL text without its leading comment lines."""
    lines = body.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()
