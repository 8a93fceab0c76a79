"""Write and read small directories of gzip files without Spark."""

from __future__ import annotations

import gzip
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

PREFIX = "AuditLogs/000011110000/Trail/"


def envelope(*records: dict) -> str:
    return json.dumps({"Records": list(records)})


def put(root: Path, key: str, content: str | bytes) -> Path:
    """Write ``content`` to ``root / key``. Strings are gzipped; bytes are written unchanged."""
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(content.encode()) if isinstance(content, str) else content
    )
    return path


def put_flat_file(directory: Path, name: str, *records: dict) -> Path:
    return put(
        directory,
        f"{name}.gz",
        "".join(json.dumps(record) + "\n" for record in records),
    )


def read_records(directory: Path) -> dict[str, list[dict]]:
    """Return the records of each flat file, keyed by file name."""
    return {
        file.name: [
            json.loads(line) for line in gzip.decompress(file.read_bytes()).splitlines()
        ]
        for file in directory.rglob("*")
        if file.is_file()
    }


def make_keyed_lines(spark, *records: dict | str, file: str = "f"):
    """Build a DataFrame of keyed lines for one flat file from records or raw strings."""
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    rows = [(f"{file}:{line_no}", line) for line_no, line in enumerate(lines)]
    return spark.createDataFrame(rows, "_row_key string, line string")


def collect_non_null_cells(df, *ignored_columns: str) -> list[dict]:
    """Collect each row's non-null values as a dict, ordered by row key."""
    excluded_columns = {"_row_key", "batch_id", *ignored_columns}
    return [
        {
            name: value
            for name, value in row.asDict().items()
            if value is not None and name not in excluded_columns
        }
        for row in sorted(df.collect(), key=lambda row: row["_row_key"])
    ]


def file_mtimes(directory: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under ``directory``."""
    return {
        file: file.stat().st_mtime_ns
        for file in directory.rglob(pattern)
        if file.is_file()
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving size and mtime, to verify they are not read."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def write_all(contents: Iterable[bytes]) -> None:
        for (file, (_, mtime)), content in zip(originals.items(), contents):
            file.write_bytes(content)
            os.utime(file, ns=(mtime, mtime))

    write_all(bytes(len(content)) for content, _ in originals.values())
    yield
    write_all(content for content, _ in originals.values())
