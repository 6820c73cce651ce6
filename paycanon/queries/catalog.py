"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.functions.times import to_utc
from paycanon.queries import (
    customers,
    editions,
    feeds,
    finance,
    lifecycle,
    loads,
    marts,
    migration,
    monitoring,
    predictions,
    quarantine,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feeds,
    loads,
    upkeep,
    migration,
    marts,
    monitoring,
    quarantine,
    lifecycle,
    finance,
    customers,
    predictions,
    editions,
    streams,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    """Run the named query, passing ``run_time`` in UTC if the query accepts it."""
    query = QUERIES[name]
    kwargs = (
        {"run_time": to_utc(run_time)}
        if "run_time" in inspect.signature(query).parameters
        else {}
    )
    return query(spark, data_dir, **kwargs)
