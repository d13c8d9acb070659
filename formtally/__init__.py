"""Spark jobs for a paper-form data-entry service: intake, returns, quality checks, billing and ledger migration."""

__version__ = "0.2.0"
