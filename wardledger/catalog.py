"""Registry of named queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardledger.audits import queries as audits
from wardledger.insights import queries as insights
from wardledger.models import queries as models
from wardledger.plans import queries as plans
from wardledger.streaming import queries as streaming

# Each query takes a SparkSession, a directory of input tables and any optional arguments.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, streaming, audits, insights, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
