"""Test which fields get columns, and that the budget never affects values. Records are synthetic."""

import json
import random

import pytest

from auditlake.operators.budget import UNLIMITED_BUDGET, ColumnBudget, discover_schema
from auditlake.operators.census import describe_types, find_fields
from auditlake.operators.choice import resolve_choices, typed_path
from auditlake.operators.schema import path_of
from auditlake.plans import child_tables, convert, crawl
from auditlake.plans.flat_table import FlatTable
from auditlake.reports import values
from auditlake.sources.tables import read_table
from tests.support import listings, plain
from tests.support.buckets import (
    collect_non_null_cells,
    make_keyed_lines,
    put_flat_file,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.fixtures import write_flat_lines

SMALL_BUDGET = ColumnBudget(fields=4, min_rare_keys=3)


def open_paths(schema):
    return sorted(path_of(keys) for keys, _ in schema.open_fields())


def random_value(rng, depth):
    """Generate a random JSON value with common and rare keys at any depth, including in arrays."""
    kind = rng.choice(["object"] * 3 + ["array", "scalar"]) if depth else "scalar"
    if kind == "object":
        keys = ["a", *(f"k{rng.randrange(40)}" for _ in range(2))]
        return {
            key: random_value(rng, depth - 1) for key in keys if rng.random() < 0.85
        }
    if kind == "array":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice([1, 1.5, "s", True, None, {}, []])


def reconstruct_values(root_df, children, sparse_df):
    """Rebuild each record's scalars and arrays by location, using only the tables' join keys."""
    elements_by_key = {}
    for child in children:
        for row in child.rows.collect():
            cells = [
                (path_of((*child.keys, *leaf.keys)), leaf.kind, row[column])
                for column, leaf in child.columns.items()
            ]
            elements_by_key.setdefault((row["id"], path_of(child.keys)), []).append(
                (row, cells)
            )
    for row in sparse_df.collect():
        elements_by_key.setdefault((row["id"], row["path"]), []).append((row, []))

    def iter_values(row, cells, path, location):
        sparse_items = row.asDict().get("_sparse", {}).items()
        cells = cells + [
            (cell_path, cell.kind, cell.asDict().get(cell.kind, cell.string))
            for cell_path, cell in sparse_items
        ]
        for cell_path, kind, value in cells:
            cell_location = location + cell_path.removeprefix(path)
            if kind == "array" and value:
                elements = elements_by_key.pop((value, f"{cell_path}[]"), [])
                yield cell_location, sorted(
                    (element["index"], element["kind"]) for element, _ in elements
                )
                for element, element_cells in elements:
                    yield from iter_values(
                        element,
                        element_cells,
                        f"{cell_path}[]",
                        f"{cell_location}[{element['index']}]",
                    )
            elif value is not None:
                yield cell_location, value

    records = []
    for row in sorted(
        root_df.collect(), key=lambda row: int(row["_row_key"].rpartition(":")[2])
    ):
        records.append(dict(iter_values(row, root_cells(row), "", "")))
    assert not elements_by_key
    return records


def root_cells(row):
    type_names = {"struct", "array", *plain.SCALAR_KINDS}
    return [
        (
            ".".join(
                segment for segment in column.split(".") if segment not in type_names
            ),
            "array" if value == row["_row_key"] else "scalar",
            value,
        )
        for column, value in row.asDict().items()
        if not column.startswith("_")
    ]


def by_location(record):
    return {
        plain.location(segments): (
            [
                (n, plain.kind(plain.parse(json.dumps(item))))
                for n, item in enumerate(value)
            ]
            if isinstance(value, list)
            else value
        )
        for segments, value in plain.nodes(record)
        if value is not None and not isinstance(value, dict)
    }


def test_budget_collapses_rarest_keys_first_and_keeps_regular_fields(spark):
    records = [
        {
            f"top{n}": 1,
            "ordinary": {f"f{k}": k for k in range(30)},
            "tags": {"team": "a", f"once{n}": 1, f"again{n}": 1},
            "labels": {f"twice{n // 2}": 1},
        }
        for n in range(16)
    ]
    lines_df = make_keyed_lines(spark, *records)
    for n_fields, expected_paths in ((90, []), (70, ["tags"]), (1, ["labels", "tags"])):
        schema = discover_schema(lines_df, ColumnBudget(n_fields, min_rare_keys=5))
        assert open_paths(schema) == expected_paths
        assert (
            len(schema.members) == 19 and len(schema.members["ordinary"].members) == 30
        )
    assert list(schema.members["tags"].members) == ["team"]


def test_open_object_has_named_fields_and_overflow_map(spark, tmp_path, name):
    records = [{"tags": {"team": n or "none", f"t{n}": {"in": [n]}}} for n in range(4)]
    lines_df = make_keyed_lines(spark, *records)
    typed_df = resolve_choices(
        lines_df, discover_schema(lines_df, SMALL_BUDGET)
    ).select("record.tags.*")
    assert typed_df.columns == ["team", "~rest"]
    assert collect_rows(
        typed_df.selectExpr("team.long", "team.string", "map_keys(`~rest`)")
    ) == [
        (None, "none", ["t0"]),
        *((n, None, [f"t{n}"]) for n in (1, 2, 3)),
    ]

    put_flat_file(tmp_path, "f", *records)
    schema = crawl.crawl_flat_folder(spark, str(tmp_path), name, SMALL_BUDGET)
    team_expr = typed_path(schema, ["tags", "team"], "long")
    items_expr = typed_path(schema, ["tags", "t2", "in"], "array")
    assert collect_rows(
        spark.sql(f"SELECT {team_expr} FROM {name} WHERE size({items_expr}) = 1")
    ) == [(2,)]


def test_sparse_keys_stay_in_map_and_new_common_keys_get_columns(spark, tmp_path, name):
    table = FlatTable(spark, str(tmp_path), SMALL_BUDGET)
    table.append(
        make_keyed_lines(spark, *({"tags": {f"t{n}": n}} for n in range(6)), file="1"),
        "1",
    )
    new_records = [
        {"eventName": "Get", "tags": {"t0": 7, "team": "a", f"u{n}": n}}
        for n in range(4)
    ]
    table.append(make_keyed_lines(spark, *new_records, file="2"), "2")
    table.publish(name)
    assert [leaf.name for leaf in table.layout().leaves()] == ["tags.team", "eventName"]
    last_row = collect_non_null_cells(spark.table(name))[-1]
    assert (last_row["eventName"], last_row["tags.team"]) == ("Get", "a")
    assert {path: cell.long for path, cell in last_row["_sparse"].items()} == {
        "tags.t0": 7,
        "tags.u3": 3,
    }
    mapped_keys_df = spark.read.parquet(str(tmp_path / "_layout" / "mapped_keys"))
    assert mapped_keys_df.count() == mapped_keys_df.distinct().count() == 10


def test_wide_objects_get_a_column_per_field_in_view_and_table(spark, tmp_path, name):
    request = {
        "eventName": "Put",
        "requestParameters": {f"q{n}": n for n in range(1100)},
    }
    response = {
        "eventName": "Get",
        "responseElements": {f"r{n}": n for n in range(1000)},
    }
    expected = [("Get", None, 999), ("Put", 1099, None)]

    put_flat_file(tmp_path / "flat", "f", request, response)
    crawl.crawl_flat_folder(spark, str(tmp_path / "flat"), f"{name}_flat")
    columns = "eventName, requestParameters.q1099, responseElements.r999"
    assert (
        sorted(collect_rows(spark.sql(f"SELECT {columns} FROM {name}_flat")))
        == expected
    )

    table = FlatTable(spark, str(tmp_path / "table"))
    table.append(make_keyed_lines(spark, request, response), "1")
    table.publish(name)
    columns = "eventName, `requestParameters.q1099`, `responseElements.r999`"
    assert sorted(collect_rows(spark.sql(f"SELECT {columns} FROM {name}"))) == expected
    assert len(table.layout().leaves()) == 2101 and not table.layout().has_sparse


def test_regular_fields_keep_columns_when_budget_is_exceeded(
    spark, crowded_tables, tmp_path, name
):
    lines_df = convert.keyed_flat_lines(spark, crowded_tables)
    budget = ColumnBudget(fields=2000)
    table = FlatTable(spark, str(tmp_path), budget)
    for day in (1, 4):
        table.append(lines_df.filter(f"day(written_at) = {day}"), str(day))
    table.publish(name)
    assert open_paths(table.layout().schema) == [
        "requestParameters.tags",
        "responseElements",
    ]
    assert "requestParameters.tags.t0.array" in spark.table(name).columns
    columns = (
        "eventName, `requestParameters.q7`, `tlsDetails.tlsVersion`, size(_sparse)"
    )
    assert collect_rows(
        spark.sql(f"SELECT {columns} FROM {name} ORDER BY _row_key")
    ) == [
        ("Put", 7, None, 3899),
        ("Get", None, None, 0),
        ("Get", None, "1.3", 0),
    ]
    child_rows_df = child_tables.relationalize_arrays(spark, crowded_tables, budget)
    assert_same_rows(
        collect_rows(child_rows_df),
        listings.child_rows(plain.flat_records(crowded_tables)),
    )


@pytest.mark.parametrize(
    ("seed", "depth", "budget"),
    [
        (1, 3, SMALL_BUDGET),
        (2, 3, ColumnBudget(1, 1)),
        (3, 2, ColumnBudget(60, 2)),
        (4, 1, UNLIMITED_BUDGET),
    ],
)
def test_random_schemas_produce_same_rows_for_any_budget(
    spark, tmp_path, seed, depth, budget
):
    rng = random.Random(seed)
    random_records = [
        {"x": random_value(rng, depth), "l": [random_value(rng, depth)]}
        for _ in range(25)
    ]
    folder = write_flat_lines(tmp_path, {1: random_records})
    key_columns = ["flat_key", "line_no"]
    lines_df = read_table(spark, folder, "flat_lines")
    records = plain.flat_records(folder)
    assert_same_rows(
        collect_rows(values.flat_cells(lines_df, key_columns, budget)),
        listings.flat_cells(records),
    )
    choice_values_df = values.choice_values(lines_df, key_columns, budget)
    assert_same_rows(collect_rows(choice_values_df), listings.choice_values(records))
    child_rows_df = child_tables.relationalize_arrays(spark, folder, budget)
    assert_same_rows(collect_rows(child_rows_df), listings.child_rows(records))


def test_joins_restore_arrays_in_maps_and_at_any_depth(spark, tmp_path):
    rng = random.Random(5)
    nested_value = [1, [{"end": []}]]
    for _ in range(23):
        nested_value = {"d": nested_value}
    records = [
        {"x": random_value(rng, 3), "l": [random_value(rng, 3)]} for _ in range(25)
    ]
    records.append({"at": nested_value, "below": {"d": {"d": nested_value}}})
    lines_df = make_keyed_lines(spark, *records)
    root_df, children = child_tables.write_all_tables(
        lines_df, str(tmp_path), SMALL_BUDGET
    )
    sparse_df = child_tables.read_sparse_table(spark, str(tmp_path))
    assert any("_sparse" in child.rows.columns for child in children)
    assert reconstruct_values(root_df, children, sparse_df) == list(
        map(by_location, records)
    )


def test_type_descriptions_are_not_truncated(spark):
    records = [
        {"o": {"": [], "a": [[None], {"é": 1}, 2], "a0": {}, "B": None}},
        {"o": [1.5]},
    ]
    lines_df = make_keyed_lines(spark, *records, '{"d":' * 40 + "[]" + "}" * 40)
    parsed_records = [plain.parse(row.line) for row in lines_df.collect()]
    values_by_key = plain.group_by_key(
        member for record in parsed_records for member in record.items()
    )
    expected = {
        key: plain.infer_type(field_values)
        for key, field_values in values_by_key.items()
    }
    assert dict(describe_types(find_fields(lines_df)).collect()) == expected

    fields_df = spark.range(-1, 210_000).selectExpr(
        "IF(id < 0, array('tags'), array('tags', 't' || id)) AS keys",
        "array(IF(id < 0, 'struct', 'long')) AS kinds",
    )
    members = ",".join(f"{key}:long" for key in sorted(f"t{n}" for n in range(210_000)))
    assert collect_rows(describe_types(fields_df)) == [("tags", f"struct<{members}>")]
