"""Named queries over a dataset directory of Parquet tables.

Every query takes a SparkSession and the directory, and returns a DataFrame. Queries that wrap a job
run it in full, write its outputs to the application's scratch directory, and return the result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from delayline.queries import (
    delays,
    history,
    ingest,
    models,
    network,
    quality,
    reports,
    service,
    streams,
    vehicles,
    warehouse,
)

QUERY_MODULES = (
    ingest,
    streams,
    warehouse,
    reports,
    quality,
    delays,
    history,
    service,
    vehicles,
    network,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``QUERY_MODULES``, keyed by name in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
