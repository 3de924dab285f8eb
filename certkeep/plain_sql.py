"""Reference SQL queries for validating job output with DuckDB.

Each domain package keeps its queries in its ``sql`` folder. Queries read the input tables by name
and assume the jobs' default arguments. A ``${name}`` placeholder expands to another query.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the query ``name``, recursively expanding its placeholders."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_sql(match[1]),
        SQL_FILES[name].read_text("utf-8"),
    )
