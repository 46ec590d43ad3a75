"""Reference SQL definitions of the query results, in DuckDB's dialect, for documentation and testing.

A statement references input tables by name. It may also depend on other statements, which it declares in a
``-- uses:`` header. An ``-- as:`` header sets the statement's CTE alias, shadowing the input of that name for
the statements listed after it. Statements in an ``-- embeds:`` header are inlined with their own copies of their
dependencies, so the same step can run again later against a shadowed input.
"""

import re
from pathlib import Path


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions, including those used only as intermediate steps."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/*.sql"))


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that depends only on the input tables."""
    ctes = [
        f"{_get_alias(step)} AS MATERIALIZED (\n{_with_embedded_ctes(step)}\n)"
        for step in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {_get_alias(name)}"


def _read_statement(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def _with_embedded_ctes(name: str) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{build_definition_sql(cte_name)}\n)"
        for cte_name in _parse_header(name, "embeds")
    )
    return f"WITH {ctes}\n{_read_statement(name)}" if ctes else _read_statement(name)


def _parse_header(name: str, keyword: str) -> list[str]:
    return re.findall(
        r"\w+",
        " ".join(
            re.findall(f"^-- {keyword}:(.*)$", _read_statement(name), re.MULTILINE)
        ),
    )


def _get_alias(name: str) -> str:
    return next(iter(_parse_header(name, "as")), name)


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    return [
        *dict.fromkeys(
            step
            for dep in _parse_header(name, "uses")
            for step in _resolve_dependencies(dep)
        ),
        name,
    ]
