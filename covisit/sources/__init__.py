"""Readers and writers: the tables, the view topic and snapshot storage."""

from covisit.sources.snapshots import SnapshotStore, state_root
from covisit.sources.tables import read_table

__all__ = [
    "SnapshotStore",
    "state_root",
    "read_table",
]
