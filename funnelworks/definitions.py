"""Reference SQL definitions, in DuckDB's dialect, that the tests compare the queries against.

Each lives in the ``sql`` directory of the query's package and assumes the default launch.
``${other}`` in a file is a placeholder for the result of the definition named ``other``. The files
are not installed with the package, so this module works only in a source checkout.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_definitions(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named definition as a subquery."""
    template = Template(statement)
    subqueries = {name: f"({definition(name)})" for name in template.get_identifiers()}
    return template.safe_substitute(subqueries)


@cache
def definition(name: str) -> str:
    """Return the named definition as self-contained SQL over views named after source tables."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))
