"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditlake.session import build_session
from auditlake.workspace import scratch_database
from tests.support import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session. Its time zone deliberately has a DST transition in the test data."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    return session


@pytest.fixture(scope="session")
def given_tables() -> str:
    """Return the realistic dataset's path. TEST_SCALE selects the subdirectory of TEST_DATA_DIR."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory) -> str:
    """Generate small synthetic tables of edge cases. TEST_SEED sets the random seed."""
    data_dir = tmp_path_factory.mktemp("made-up")
    made_up.write_tables(data_dir, seed=int(os.environ.get("TEST_SEED", "1")))
    return str(data_dir)


@pytest.fixture(params=["given", "made_up"])
def tables(request) -> str:
    """Parametrize a test over the provided and synthetic datasets."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="session")
def wide_tables(tmp_path_factory) -> str:
    """Generate logs with 6,000 tag keys on day one, deep nesting, and fields added later."""
    values = [1, "s", 1.5, True, [{"k": 1}, [2], "e"], {"in": "x", "l": []}, {}, None]
    nested: object = {"end": [1]}
    for _ in range(40):
        nested = {"d": nested}
    records_by_day = {
        1: [
            {
                "eventID": f"e{n}",
                "tags": {f"t{k}": values[k % 8] for k in range(n, 6000, 20)},
            }
            for n in range(20)
        ],
        2: [
            {
                "tags": {"t0": "other kind", "t5": 5, "t1": {}},
                "deep": nested,
                "l": [{"m": nested}],
            }
        ],
        4: [{"apiVersion": 2, "tlsDetails": {"tlsVersion": "v"}, "tags": {"new": 1}}],
    }
    return write_flat_lines(tmp_path_factory.mktemp("wide"), records_by_day)


@pytest.fixture(scope="session")
def crowded_tables(tmp_path_factory) -> str:
    """Generate logs with 4,200 fields in three large objects, and a regular field added later."""

    def make_fields(prefix: str, count: int) -> dict:
        return {f"{prefix}{n}": n for n in range(count)}

    request = {
        "tags": make_fields("t", 2100),
        "mixed": 1,
        "items": [7],
        **make_fields("q", 300),
    }
    first = {
        "eventName": "Put",
        "requestParameters": request,
        "responseElements": make_fields("r", 1800),
    }
    second = {
        "eventName": "Get",
        "requestParameters": {"mixed": "one", "tags": {"t0": [[8], {}]}},
    }
    later = {
        "eventName": "Get",
        "eventSource": "s",
        "tlsDetails": {"tlsVersion": "1.3"},
    }
    return write_flat_lines(
        tmp_path_factory.mktemp("crowded"), {1: [first, second], 4: [later]}
    )


@pytest.fixture
def name(spark) -> str:
    """Return an unused catalog table name."""
    return f"{scratch_database(spark)}.trail"


def write_flat_lines(data_dir: Path, records_by_day: dict[int, list[dict]]) -> str:
    """Write records, keyed by day of April 2024, to the ``flat_lines`` table in ``data_dir``."""
    rows = [
        (f"flatfiles/{day}", line_no, datetime(2024, 4, day), json.dumps(record))
        for day, records in records_by_day.items()
        for line_no, record in enumerate(records)
    ]
    keys, line_numbers, timestamps, lines = zip(*rows)
    columns = {"flat_key": keys, "line_no": pa.array(line_numbers, pa.int32())}
    table = pa.table({**columns, "written_at": timestamps, "line": lines})
    pq.write_table(table, data_dir / "flat_lines.parquet")
    return str(data_dir)
