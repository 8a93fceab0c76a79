"""Expected flattening, choice resolution and array splitting output for ``plain.flat_records``."""

from __future__ import annotations

from tests.support import plain

Records = list[tuple[dict, dict]]


def all_nodes(records: Records) -> list[tuple]:
    """Return every JSON node as a (source row, path steps, value) tuple."""
    return [
        (row, steps, value)
        for row, record in records
        for steps, value in plain.nodes(record)
    ]


def place(row: dict) -> tuple[str, int]:
    return row["flat_key"], row["line_no"]


def flat_cells(records: Records) -> list[tuple]:
    return [
        (*place(row), plain.path(steps), plain.kind(value), *plain.cell(value))
        for row, steps, value in all_nodes(records)
        if plain.kind(value) in plain.SCALAR_KINDS and not plain.in_array(steps)
    ]


def choice_values(records: Records) -> list[tuple]:
    types_by_path = plain.kinds_by_path(record for _, record in records)
    return [
        (*place(row), plain.location(steps), plain.kind(value), *plain.cell(value))
        for row, steps, value in all_nodes(records)
        if value is not None and len(types_by_path[plain.path(steps)]) > 1
    ]


def child_rows(records: Records) -> list[tuple]:
    return [
        (
            *place(row),
            plain.path(steps),
            "/".join(str(step) for step in steps if isinstance(step, int)),
            plain.kind(value),
            plain.n_values(value),
            plain.at(value),
        )
        for row, steps, value in all_nodes(records)
        if isinstance(steps[-1], int)
    ]
