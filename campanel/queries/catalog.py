"""Registry of all query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campanel.queries import (
    audits,
    decisions,
    features,
    imputation,
    ingestion,
    linkage,
    maintenance,
    panels,
    reports,
    streams,
)
from campanel.sources.extracts import Data

Query = Callable[[SparkSession, Data], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        panels,
        features,
        decisions,
        imputation,
        ingestion,
        audits,
        reports,
        linkage,
        maintenance,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
