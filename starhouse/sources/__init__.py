"""Readers of the source tables and the incremental extract."""

from starhouse.sources.readers import (
    SchemaMismatchError,
    read_declared,
    scan_master,
    scan_master_changes,
    scan_transactions,
    source_path,
)

__all__ = [
    "SchemaMismatchError",
    "read_declared",
    "scan_master",
    "scan_master_changes",
    "scan_transactions",
    "source_path",
]
