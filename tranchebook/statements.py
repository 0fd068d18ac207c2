"""Reference SQL statements for validating query results with DuckDB.

Each statement is stored under its query's name in the ``sql`` folder of the query's package. It is
written for clarity rather than scale, and expects the input tables as views. Two comment
directives let statements build on each other:

* ``-- uses: a, b`` makes the statements ``a`` and ``b`` available as CTEs.
* ``-- set: scope = profile = 'accounts'`` overrides a ``$setting``, including in dependencies.
"""

import re
from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# The business rules of the strategy report, as SQL fragments.
_DEFAULT_SETTINGS = {
    "scope": "profile = 'strategy'",
    "view": "'All Portfolios'",
    "trim_ratings": "false",
    "lot_column": "yield_rate",
    "position_attributes": "manager, wal, implied_dm, vintage, collateral_type, tranche_rating",
    "paydown_types": "'Paydown', 'Call', 'Other'",
    "sales_by_description": "true",
}


def exists(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return name in _FILES


def render_statement(name: str, **settings: str) -> str:
    """Render ``name`` as self-contained SQL, with ``settings`` overriding its own."""
    sql_by_name = _collect_dependencies(name, {})
    declared_settings = dict(
        re.findall(r"^-- set: (\w+) = (.+)$", sql_by_name[name], re.MULTILINE)
    )
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    template = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    return template.safe_substitute(_DEFAULT_SETTINGS | declared_settings | settings)


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    """Add the SQL for ``name`` to ``sql_by_name``, after all of its transitive dependencies."""
    if name not in sql_by_name:
        sql = _FILES[name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                _collect_dependencies(dependency, sql_by_name)
        sql_by_name[name] = sql
    return sql_by_name
