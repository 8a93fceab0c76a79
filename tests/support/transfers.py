"""Measure the size of the batches a job sends to Python workers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from auditlake.sources import objects

# A synthetic 100 KB record. ``N_FILES`` of them give each of four tasks twice ``FEW_FILES_BYTES``.
LONG_RECORD = {"username": "ann", "note": "x" * 100_000}
N_FILES = 240
FEW_FILES_BYTES = 3_000_000


@contextmanager
def few_files_at_once(notes: Path) -> Iterator[None]:
    """Assert that the block sends ``N_FILES`` large records to Python in size-bounded batches."""
    notes.mkdir()
    original_fn = objects._a_few_ahead
    metrics_dir = str(notes)

    def record_batch_size(pool, func, columns):
        n_bytes = sum(column.nbytes for column in columns)
        Path(metrics_dir, f"{n_bytes}-{uuid.uuid4().hex}").touch()
        return original_fn(pool, func, columns)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(objects, "_a_few_ahead", record_batch_size)
        yield
    batch_sizes = [
        int(marker_file.name.partition("-")[0]) for marker_file in notes.iterdir()
    ]
    assert sum(batch_sizes) > N_FILES * len(LONG_RECORD["note"])
    assert max(batch_sizes) < FEW_FILES_BYTES
