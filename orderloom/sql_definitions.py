"""Reference SQL definitions that the tests use to validate the Spark results.

Each definition is a file in the `sql` directory next to its Spark implementation. The queries run
in DuckDB on the input tables and are not designed to scale. `$name` references the file `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with its definition, in parentheses."""
    template = Template(sql)
    names = template.get_identifiers()
    return template.substitute({name: f"({load_definition(name)})" for name in names})
