"""The working ledger used by the intake, returns and billing jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formtally.sources.tables import read_table

WORKING_TABLES = (
    "contacts",
    "billables",
    "clients",
    "projects",
    "types",
    "orders",
    "parts",
    "batches",
)

# Primary keys of the tables that jobs modify.
PRIMARY_KEYS = {"orders": "idorders", "parts": "idpieces", "batches": "idbatches"}


class Ledger:
    """The eight tables of the legacy schema, each loaded lazily on first access.

    A client has projects, each paid for by a billable. A project has form types and orders, an order has parts of one
    form type each, and a part has batches: scan files or paper bundles.
    """

    contacts: DataFrame
    billables: DataFrame
    clients: DataFrame
    projects: DataFrame
    types: DataFrame
    orders: DataFrame
    parts: DataFrame
    batches: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in WORKING_TABLES:
            raise AttributeError(name)
        setattr(self, name, self._open_table(name))
        return getattr(self, name)


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the ledger from the ``legacy_*`` table dumps in ``data_dir``."""
    return Ledger(lambda name: read_table(spark, data_dir, f"legacy_{name}"))
