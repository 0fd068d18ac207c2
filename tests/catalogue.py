"""Registry of predefined queries, keyed by name."""

import inspect
from importlib import import_module

_PACKAGES = ("plans", "jobs", "sources", "analytics", "quality", "models", "streaming")

QUERIES = {
    name: function
    for module in [
        import_module(f"tranchebook.{package}.queries") for package in _PACKAGES
    ]
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
