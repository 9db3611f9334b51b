"""Discovery of query functions by their signature, `(spark, data_dir, ...)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from faunalake import jobs, learning, plans, streaming


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that require only `spark` and `data_dir`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, jobs, streaming, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    return [
        parameter.name
        for parameter in inspect.signature(function).parameters.values()
        if parameter.default is parameter.empty
        and parameter.kind != parameter.VAR_KEYWORD
    ]
