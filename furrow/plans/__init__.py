"""Ready-to-run jobs over a directory of input tables.

A plan is a function that takes a SparkSession and that directory and returns a DataFrame. Its keyword-only
parameters are its settings. Its `Deployment` can override the location of any input or output. Plans that
write output read it back and return it. Quoted names refer to outputs in the work directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return every plan in this package, sorted by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(__path__, f"{__name__}.")
    ]
    plans = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return dict(sorted(plans.items()))


def get_default_settings(plan: Plan) -> dict[str, Any]:
    """Return a plan's settings and their default values."""
    parameters = inspect.signature(plan).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return the DuckDB query equivalent to the plan under default settings, if its package contains one."""
    sql_file = (
        resources.files(plan.__module__.rpartition(".")[0]) / f"{plan.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
