"""Named query registry and argument parsing.

A named query is a function that takes a SparkSession and a directory of input tables and returns a DataFrame.
Queries that write tables take the warehouse root directory as ``output``.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Mapping
from dataclasses import is_dataclass, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame

from petalake.dashboards import queries as dashboards
from petalake.layers import queries as layers
from petalake.logs import queries as logs
from petalake.models import queries as models
from petalake.monitoring import queries as monitoring
from petalake.plans import queries as plans
from petalake.quality import queries as quality
from petalake.registry import queries as registry
from petalake.reports import queries as reports
from petalake.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        layers,
        quality,
        models,
        registry,
        reports,
        logs,
        dashboards,
        monitoring,
        plans,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def parse_query_arguments(query: Query, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Parse strings into keyword arguments for ``query``.

    Dates and timestamps use ISO format, durations are in seconds, and other non-string values are JSON.
    """
    parameters = inspect.signature(query).parameters
    optional_names = [
        name
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    ]
    if unknown_names := sorted(raw_args.keys() - optional_names):
        raise ValueError(
            f"{query.__name__} has no parameters {unknown_names}; it has {optional_names}"
        )
    return {
        name: _parse_value(raw_value, parameters[name])
        for name, raw_value in raw_args.items()
    }


def _parse_value(raw_value: str, parameter: inspect.Parameter) -> Any:
    default = parameter.default
    if parameter.annotation in ("str", "str | None"):
        return raw_value
    try:
        if isinstance(default, date):
            return type(default).fromisoformat(raw_value)
        if isinstance(default, timedelta):
            return timedelta(seconds=float(raw_value))
        return (
            replace(default, **json.loads(raw_value))
            if is_dataclass(default)
            else json.loads(raw_value)
        )
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"Cannot read {raw_value!r} as {parameter.name}: {error}"
        ) from error
