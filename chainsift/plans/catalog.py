"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from chainsift.sources.tables import Data

Query = Callable[[SparkSession, Data], DataFrame]

AREAS = (
    "extract",
    "audit",
    "wallets",
    "traffic",
    "discovery",
    "messages",
    "features",
    "lookalikes",
    "training",
    "clusters",
    "requests",
    "verdicts",
    "risk",
    "streams",
    "drills",
    "system",
)


def queries(*areas: str) -> dict[str, Query]:
    """Return the public functions of the given modules in this package (default: all modules)."""
    modules = [import_module(f"{__package__}.{area}") for area in areas or AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statements() -> dict[str, str]:
    """Return each query's reference SQL, if any, from the constant with its uppercase name."""
    statements = {}
    for area in AREAS:
        if find_spec(f"{__package__}.{area}_sql"):
            constants = vars(import_module(f"{__package__}.{area}_sql"))
            statements |= {name: constants.get(name.upper()) for name in queries(area)}
    return {name: sql for name, sql in statements.items() if sql}
