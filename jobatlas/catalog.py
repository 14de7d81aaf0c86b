"""Registry of named queries and the DuckDB reference SQL that defines their expected results.

Each statement is stored in the `sql` folder next to its query and references the shared rules in
`definitions.sql` through `$name` placeholders.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "analytics", "streaming", "learning")


def queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"jobatlas.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load self-contained SQL for each deterministic query. It expects views named after the tables."""
    folders = [files(f"jobatlas.{package}") / "sql" for package in _QUERY_PACKAGES]
    return {
        sql_file.name.removesuffix(".sql"): expand_sql(sql_file.read_text("utf-8"))
        for folder in folders
        if folder.is_dir()
        for sql_file in folder.iterdir()
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each `$name` placeholder with its definition."""
    return re.sub(
        r"\$(\w+)",
        lambda match: expand_sql(_load_sql_definitions()[match[1]].strip()),
        sql,
    )


@cache
def _load_sql_definitions() -> dict[str, str]:
    text = (files("jobatlas") / "definitions.sql").read_text("utf-8")
    return dict(re.findall(r"^-- \$(\w+):.*\n((?:.+\n)+)", text, re.MULTILINE))
