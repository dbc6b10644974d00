"""Registry of built-in queries: the public functions of each ``queries`` module, called as (spark, folder)."""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.learning import queries as learning
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if its result is approximate or comes from an ML model.

    Statements live in the ``sql`` folder of the query's package. They are written for DuckDB over views named after
    the input tables and share no code with the Spark jobs; the tests compare the two.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


# Reports also accept a ``RawSource`` in place of the folder.
REPORTS = discover_queries(models, quality, analytics, learning)
QUERIES = discover_queries(plans, streaming) | REPORTS
