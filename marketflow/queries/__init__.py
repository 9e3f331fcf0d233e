"""Expose each operator and job as a query function taking a SparkSession and an input folder.

Queries that run a job write to a new scratch folder and return the job's stored output.
The files in ``sql/`` contain equivalent DuckDB SQL used to validate the query results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketflow.queries import (
    analytics,
    capitalisation,
    indexes,
    logs,
    models,
    streams,
    submissions,
    trades,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        trades,
        capitalisation,
        indexes,
        logs,
        submissions,
        analytics,
        streams,
        models,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
