"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns one flat DataFrame.

Queries that write tables use a new scratch workspace. Where a result can be expressed in plain SQL, `sql/`
contains a DuckDB reference statement of the same name, and the tests compare the query's output against it.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def reference_sql(name: str) -> str:
    """Return a query's DuckDB SQL, prepending the CTEs from `sql/shared/` listed in its `-- uses:` comments."""
    sql_dir = files(__name__) / "sql"
    statement = (sql_dir / f"{name}.sql").read_text()
    cte_names = [
        cte_name
        for line in _USES_PATTERN.findall(statement)
        for cte_name in line.split(", ")
    ]
    cte_sql = ",\n".join(
        (sql_dir / "shared" / f"{cte_name}.sql").read_text().strip()
        for cte_name in cte_names
    )
    return (
        f"WITH RECURSIVE\n{cte_sql}\nSELECT * FROM (\n{statement})"
        if cte_names
        else statement
    )
