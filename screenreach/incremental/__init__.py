"""Incrementally update stored tables without reprocessing earlier batches.

Each merge applies one numbered batch to a table under ``output``. Batches may arrive out of order,
and merges are idempotent: a batch resent under the same number is skipped.
"""

from screenreach.incremental.merges import (
    merge_calls,
    merge_exams,
    merge_socio,
    store_homes,
    stored_profiles,
)
from screenreach.incremental.store import RecordStore

__all__ = [
    "RecordStore",
    "merge_calls",
    "merge_exams",
    "merge_socio",
    "store_homes",
    "stored_profiles",
]
