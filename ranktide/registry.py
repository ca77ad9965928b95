"""Registry of queries and jobs: the public functions whose required parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from ranktide.jobs import catalog as catalog_job
from ranktide.jobs import intelligence, monitoring, reports, training
from ranktide.plans import (
    board,
    catalog,
    categories,
    channels,
    collection,
    lifecycle,
    markets,
    momentum,
    prediction,
    quality,
    runs,
)
from ranktide.streaming import replay

_MODULES = (
    *(
        collection,
        momentum,
        lifecycle,
        board,
        channels,
        categories,
        markets,
        quality,
        runs,
        prediction,
        catalog,
    ),
)


def discover_entry_points(
    modules: Iterable[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs defined in ``modules``, keyed by function name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_entry_point(member)
    }


def _is_entry_point(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_names = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required_names == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
