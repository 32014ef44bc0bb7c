"""DuckDB reference queries that the tests use to verify job results.

Each query is stored next to the job's module as ``<job>.sql`` and assumes the job's default
parameters. It reads the landing tables by name through the shared CTEs in ``terms.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_PATH = Path(__file__).with_name("terms.sql")

NUMBER_MACRO_PATTERN = re.compile(r"\bnumber\(([\w\[\]]+)\)")
NUMBER_SQL_TEMPLATE = (
    r"IF({0} SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' "
    "AND abs(try_cast({0} AS DOUBLE)) < 1e9, try_cast({0} AS DOUBLE), NULL)"
)


def get_sql_path(job: Callable) -> Path:
    """Return the path to the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Load the job's reference query as an executable SQL statement."""
    return with_shared_definitions(get_sql_path(job).read_text())


def with_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs and expand ``number()`` macros so a query runs on landing tables."""
    statement = (
        f"WITH RECURSIVE\n{SHARED_SQL_PATH.read_text()}SELECT * FROM (\n{query}\n)"
    )
    return NUMBER_MACRO_PATTERN.sub(
        lambda match: NUMBER_SQL_TEMPLATE.format(match[1]), statement
    )
