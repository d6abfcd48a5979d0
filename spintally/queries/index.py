"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spintally.queries import (
    audience,
    audits,
    ingest,
    maintenance,
    operations,
    predictions,
    rankings,
    rollover,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        rollover,
        operations,
        ingest,
        maintenance,
        audits,
        rankings,
        audience,
        predictions,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
