"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadlag.queries import delay, feed, files, maps, matching, network, service

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (files, feed, network, matching, delay, service, maps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
