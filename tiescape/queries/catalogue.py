"""Lookup of the built-in analyses by name, for the CLI."""

import inspect
from collections.abc import Callable

from tiescape.queries import (
    communities,
    denoising,
    edge_lists,
    embedding,
    layouts,
    maps,
    saved_graph,
    vectors,
)

_MODULES = (
    edge_lists,
    denoising,
    saved_graph,
    communities,
    embedding,
    vectors,
    layouts,
    maps,
)


def get_analyses() -> dict[str, Callable]:
    """Return the public functions defined in the analysis modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
