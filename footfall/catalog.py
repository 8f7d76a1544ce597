"""Query discovery and job settings. A query is a public function with the signature ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from footfall import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(module_info.name)
        for package in (streaming, plans)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_default_settings(job: Callable) -> dict[str, object]:
    """Return the parameter defaults of a query or streaming job, excluding those that are ``None``."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default not in (None, param.empty)
    }


def parse_settings(job: Callable, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job keyword arguments, converting each to the type of its default."""
    defaults = get_default_settings(job)
    raw_values = dict(assignment.split("=", 1) for assignment in assignments)
    if unknown := raw_values.keys() - defaults.keys():
        raise ValueError(
            f"unknown settings {sorted(unknown)}; {job.__name__} has {sorted(defaults)}"
        )
    return {
        name: _parse_setting_value(defaults[name], text)
        for name, text in raw_values.items()
    }


def describe_job(job: Callable) -> str:
    """Return the job's default settings in ``parse_settings`` format, followed by its first docstring line."""
    settings = " ".join(
        f"{name}={_written(value)}" for name, value in get_default_settings(job).items()
    )
    return f"{f' ({settings})' if settings else ''}: {job.__doc__.splitlines()[0]}"


def _parse_setting_value(default: object, text: str) -> object:
    match default:
        case tuple():
            return tuple(
                _parse_setting_value(default[0], part) for part in text.split(",")
            )
        case timedelta():
            return timedelta(seconds=float(text.removesuffix("s")))
        case date():
            return date.fromisoformat(text)
        case _:
            return type(default)(text)


def _written(value: object) -> str:
    match value:
        case tuple():
            return ",".join(map(_written, value))
        case timedelta():
            return f"{value.total_seconds():g}s"
        case _:
            return str(value)
