"""Input, warehouse and output locations for a job."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from formtally.ledger import PRIMARY_KEYS, WORKING_TABLES, Ledger, read_ledger
from formtally.runtime import resolve_hadoop_path, new_scratch_path
from formtally.sources.inbox import Inbox, open_inbox
from formtally.sources.outbox import WAREHOUSE, Outbox
from formtally.sources.store import TableStore, Transaction
from formtally.sources.tables import read_table

# Default business date. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2024, 11, 1)


class Workspace:
    """A job's input directory and output root.

    Tables are stored under ``<root>/formtally-warehouse``; the rest of the root holds the files sent to the vendor and
    to clients. The input directory is read-only: a ledger table is copied to the warehouse on first write, and later
    jobs with the same root use that copy.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, output_root: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = resolve_hadoop_path(
            spark, output_root or new_scratch_path(spark, "output")
        )[1].toString()
        self.warehouse = f"{self.root}/{WAREHOUSE}"
        self.outbox = Outbox(self.root)

    def input(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def inbox(self, inbox_dir: str | None = None) -> Inbox:
        """Open the received files under ``inbox_dir``, defaulting to those in the input file table."""
        return open_inbox(self.spark, self.data_dir, inbox_dir)

    @cached_property
    def tables(self) -> TableStore:
        """The store for the working ledger and the journal, quarantine and report tables committed with it."""
        seeds = {name: partial(self.input, f"legacy_{name}") for name in WORKING_TABLES}
        # The legacy parts table has no batch_count column, so initialize it to 0 in the stored table.
        seeds["parts"] = lambda: self.input("legacy_parts").selectExpr(
            "*", "0L AS batch_count"
        )
        return TableStore(self.spark, f"{self.warehouse}/tables", seeds)

    def ledger(self) -> Ledger:
        """Return the working ledger as of the latest commit."""
        return Ledger(self.tables.read)

    def add_to_ledger(self, txn: Transaction, name: str, df: DataFrame) -> None:
        """Append rows to a ledger table."""
        txn.append(name, df)

    def update_ledger(self, txn: Transaction, name: str, df: DataFrame) -> None:
        """Upsert rows into a ledger table by primary key."""
        txn.upsert(name, df, PRIMARY_KEYS[name])

    def area(self, name: str) -> TableStore:
        """Return a separate table store in the warehouse, such as the staging area or a snapshot."""
        return TableStore(self.spark, f"{self.warehouse}/{name}")


def load_current_ledger(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> Ledger:
    """Load the latest committed ledger from ``output_root`` if given, otherwise from the input directory."""
    return (
        Workspace(spark, data_dir, output_root).ledger()
        if output_root
        else read_ledger(spark, data_dir)
    )
