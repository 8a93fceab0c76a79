"""Tests for type resolution, flattening, schema evolution and publishing of flat tables."""

import pytest

from auditlake.operators.budget import ColumnBudget, discover_schema
from auditlake.operators.census import profile_paths
from auditlake.operators.choice import resolve_choices
from auditlake.operators.relational import ROW_KEY, relationalize, root_table
from auditlake.plans import convert, parquet_crawl
from auditlake.plans.child_tables import read_sparse_table, write_all_tables
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.profiles import profile_columns
from auditlake.sources import catalog
from tests.support.buckets import (
    PREFIX,
    envelope,
    file_mtimes,
    collect_non_null_cells,
    make_keyed_lines,
    put,
    unreadable,
)
from tests.support.compare import collect_rows

SMALL_BUDGET = ColumnBudget(fields=6, min_rare_keys=5)


@pytest.fixture
def table(spark, tmp_path):
    return FlatTable(spark, str(tmp_path / "table"))


def split(spark, *records):
    lines_df = make_keyed_lines(spark, *records)
    schema = discover_schema(lines_df)
    return relationalize(resolve_choices(lines_df, schema), schema)


def test_root_columns_have_single_type_and_unique_names(spark):
    root_df = split(
        spark,
        {
            "a": 1,
            "b": 1,
            "c": "s",
            "d": 1,
            "n": None,
            "e": {},
            "": 1,
            "maxItems": 1,
            "x.y": 1,
        },
        {
            "a": "1",
            "b": 1.5,
            "c": {"k": True},
            "d": None,
            "maxitems": 2,
            "x": {"y": 2},
            "`'": 3,
        },
    )["trail"]
    assert dict(root_df.dtypes)["n"] == "string" and "e" not in root_df.columns
    assert collect_non_null_cells(root_df) == [
        {
            "a.long": 1,
            "b.long": 1,
            "c.string": "s",
            "d": 1,
            "~empty": 1,
            "maxItems": 1,
            "x~y": 1,
        },
        {
            "a.string": "1",
            "b.double": 1.5,
            "c.struct.k": True,
            "maxitems~2": 2,
            "x.y": 2,
            "`'": 3,
        },
    ]


def test_flattening_json_text_matches_flattening_typed_records(spark, made_up_tables):
    lines_df = convert.keyed_flat_lines(spark, made_up_tables)
    schema = discover_schema(lines_df, reserved=[ROW_KEY])
    column_names = {leaf.identity: leaf.name for leaf in schema.leaves()}
    direct_df = root_table(lines_df, schema, [ROW_KEY], column_names)
    two_step_df = relationalize(resolve_choices(lines_df, schema), schema)["trail"]
    assert direct_df.dtypes == two_step_df.dtypes
    assert collect_non_null_cells(direct_df) == collect_non_null_cells(two_step_df)


def test_arrays_become_join_keys_and_child_tables(spark):
    tables = split(
        spark, {"l": [7, None, "x"]}, {"l": []}, {"l": None}, {"l": [[1], [2, 3]]}
    )
    assert collect_non_null_cells(tables["trail"]) == [
        {"l": "f:0"},
        {"l": "f:1"},
        {},
        {"l": "f:3"},
    ]
    assert tables["trail_l"].columns == [
        "id",
        "index",
        "kind",
        "l.val.array",
        "l.val.long",
        "l.val.string",
    ]
    assert sorted(collect_rows(tables["trail_l"])) == [
        ("f:0", 0, "long", None, 7, None),
        ("f:0", 1, "null", None, None, None),
        ("f:0", 2, "string", None, None, "x"),
        ("f:3", 0, "array", "f:3/0", None, None),
        ("f:3", 1, "array", "f:3/1", None, None),
    ]
    assert sorted(collect_rows(tables["trail_l.val.array"].drop("kind"))) == [
        ("f:3/0", 0, 1),
        ("f:3/1", 0, 2),
        ("f:3/1", 1, 3),
    ]


def test_joining_written_child_tables_to_parents_restores_arrays(spark, tmp_path):
    records = [
        {"r": [{"id": 1, "tags": ["a", "a", None]}, {}, None, {"tags": []}]},
        {"r": []},
    ]
    root_df, (resources, tags) = write_all_tables(
        make_keyed_lines(spark, *records).repartition(3), str(tmp_path)
    )

    def get_elements(child, join_key):
        return sorted(
            (row for row in child.rows.collect() if row["id"] == join_key),
            key=lambda row: row["index"],
        )

    def reconstruct_resource(row):
        tags_key = row["r.val.tags"]
        members = {
            "id": row["r.val.id"],
            "tags": tags_key
            and [tag["r.val.tags.val"] for tag in get_elements(tags, tags_key)],
        }
        return (
            None
            if row["kind"] == "null"
            else {k: v for k, v in members.items() if v is not None}
        )

    assert [
        {
            "r": [
                reconstruct_resource(row) for row in get_elements(resources, cells["r"])
            ]
        }
        for cells in collect_non_null_cells(root_df)
    ] == records
    assert {path.name for path in tmp_path.iterdir()} == {
        "trail",
        "trail_r",
        "trail_r.val.tags",
    }


def test_arrays_under_dynamic_keys_are_relationalized(spark, tmp_path):
    records = [{"tags": {f"t{n}": [n]}} for n in range(9)] + [
        {"rare": {"l": [{"k": 1}]}}
    ]
    root_df, (child,) = write_all_tables(
        make_keyed_lines(spark, *records), str(tmp_path), SMALL_BUDGET
    )
    assert collect_non_null_cells(root_df)[-1] == {"rare.l": "f:9", "_sparse": {}}
    assert collect_rows(child.rows) == [("f:9", 0, "struct", 1)]
    assert collect_non_null_cells(root_df)[0]["_sparse"]["tags.t0"] == (
        "array",
        None,
        None,
        None,
        "f:0",
    )
    sparse_df = read_sparse_table(spark, str(tmp_path))
    assert sorted(
        collect_rows(sparse_df.selectExpr("id", "index", "path", "_sparse[path].long"))
    ) == [(f"f:{n}", 0, f"tags.t{n}[]", n) for n in range(9)]


def test_path_profiling_handles_deep_nesting(spark):
    profile_df = profile_paths(
        make_keyed_lines(spark, '{"a":[' * 20 + "1" + "]}" * 20, "[" * 900)
    )
    assert profile_df.count() == 40
    assert collect_rows(profile_df.filter("kind = 'long'")) == [
        (".".join(["a[]"] * 20), "long", 1, 1)
    ]


def test_type_change_exposes_existing_values_under_type_qualified_columns(
    spark, table, name
):
    batches = [
        {"a": 1, "s": {"long": 2}, "n": None, "id": 1},
        {"a": "x", "s": 3, "n": True, "ID": 2, "batch_id": "mine"},
    ]
    table.append(make_keyed_lines(spark, batches[0], file="1"), "1")
    table.publish(name)
    assert collect_non_null_cells(spark.table(name)) == [{"a": 1, "s.long": 2, "id": 1}]

    reopened_table = FlatTable(spark, table.folder)
    for _ in range(2):
        reopened_table.append(make_keyed_lines(spark, batches[1], file="2"), "2")
        reopened_table.publish(name)
        assert (
            collect_non_null_cells(spark.table(name))
            == collect_non_null_cells(table.read())
            == [
                {"a.long": 1, "s.struct.long": 2, "id": 1},
                {
                    "a.string": "x",
                    "s.long": 3,
                    "n": True,
                    "ID~2": 2,
                    "batch_id~2": "mine",
                },
            ]
        )
    plan = (
        spark.table(name)
        .filter("`a.long` = 1")
        .select("id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(a,1)" in plan and "ReadSchema: struct<a:bigint,id:bigint>" in plan


def test_dynamic_keys_stay_typed_and_other_fields_still_get_columns(
    spark, tmp_path, name
):
    table = FlatTable(spark, str(tmp_path), SMALL_BUDGET)
    table.append(make_keyed_lines(spark, {"tags": {"early": 1}}, file="1"), "1")
    wide_records = [
        {"tags": {"early": "x", f"t{n}": n, f"a.{n}": {"c": True}}} for n in range(7)
    ]
    table.append(make_keyed_lines(spark, *wide_records, file="2"), "2")
    table.append(
        make_keyed_lines(spark, {"tls": {"v": "1.3"}, "tags": {"t9": "s"}}, file="3"),
        "3",
    )
    table.publish(name)

    layout = table.layout()
    published_df = spark.table(name).orderBy(ROW_KEY)
    columns = [leaf.name for leaf in layout.leaves()]
    assert columns == ["tags.early.long", "tags.early.string", "tls.v"]
    assert [row[0] for row in published_df.select(layout.n_values()).collect()] == [
        1,
        *[3] * 7,
        2,
    ]
    assert (
        published_df.filter(layout.value("tags.t4", "long") == 4).first()[ROW_KEY]
        == "2:4"
    )
    assert (
        published_df.filter("_sparse['tags.a%2E3.c'].boolean").first()[ROW_KEY] == "2:3"
    )


def test_converts_record_nested_400_levels_deep(spark, table):
    table.append(
        make_keyed_lines(spark, '{"d":' * 400 + "7" + "}" * 400, {"a": 1}), "1"
    )
    leaf_column = table.layout().value(".".join("d" * 400), "long")
    assert {row[0] for row in table.read().select(leaf_column).collect()} == {7, None}
    assert table.read().columns == [ROW_KEY, "batch_id", "a", ".".join("d" * 400)]


def test_append_rejects_mismatched_lineage_columns(spark, table):
    lines_df = make_keyed_lines(spark, {"a": 1})
    table.append(lines_df, "1")
    with pytest.raises(ValueError, match="must come with the columns"):
        table.append(lines_df.selectExpr("*", "1 AS line_no"), "2")


def test_batches_without_records_or_fields(spark, table, name):
    table.append(make_keyed_lines(spark, "not json"), "1")
    table.publish(name)
    assert spark.table(name).isEmpty() and table.batches() == ["1"]
    table.append(make_keyed_lines(spark, {}), "2")
    table.publish(name)
    assert collect_non_null_cells(spark.table(name)) == [{}]
    assert profile_columns(table).isEmpty()


def test_append_by_name_matches_columns_by_name(spark, table, name):
    table.append(make_keyed_lines(spark, {"b": 1, "gone": "g"}, file="1"), "1")
    table.register(name)
    convert.append_by_name(
        make_keyed_lines(spark, {"a": "new", "b": 2}, {"b": "two"}, file="2"), name, "2"
    )
    assert collect_non_null_cells(spark.table(name)) == [
        {"b": 1, "gone": "g"},
        {"a": "new", "b": 2},
        {"b.string": "two"},
    ]
    with pytest.raises(ValueError, match="already has a batch"):
        convert.append_by_name(make_keyed_lines(spark, {"b": 3}), name, "2")


def test_register_rejects_existing_table_with_different_location(
    spark, table, name, tmp_path
):
    table.append(make_keyed_lines(spark, {"a": 1}), "1")
    catalog.ensure_table(
        spark, name, str(tmp_path / "elsewhere"), spark.range(1).schema.fields
    )
    with pytest.raises(ValueError, match="exists, but not over"):
        table.register(name)


def test_independent_batches_are_unioned_without_data_loss(spark, tmp_path, name):
    batches = {
        "1": [{"a": 1, "ID": "upper"}],
        "2": [{"a": "x", "id": "lower"}],
        "3": [{"a": 3, "b": 1}, {"a": 1.5}],
    }
    expected = [
        {"a.long": 1, "ID": "upper"},
        {"a.string": "x", "id~2": "lower"},
        {"a.long": 3, "b": 1},
        {"a.double": 1.5},
    ]
    parquet_crawl.crawl_parquet_folder(spark, str(tmp_path), name)
    assert spark.table(name).isEmpty()
    for batch_id, records in batches.items():
        lines_df = make_keyed_lines(spark, *records, file=batch_id)
        parquet_crawl.convert_alone(lines_df, str(tmp_path), batch_id)
        parquet_crawl.crawl_parquet_folder(spark, str(tmp_path), name)
    assert collect_non_null_cells(spark.table(name)) == expected

    parquet_crawl.convert_alone(
        make_keyed_lines(spark, {"a": True}, file="1"), str(tmp_path), "1"
    )
    parquet_crawl.crawl_parquet_folder(spark, str(tmp_path), name)
    assert collect_non_null_cells(spark.table(name)) == [
        {"a.boolean": True},
        {"a.string": "x", "id": "lower"},
        *expected[2:],
    ]


def test_crawl_reads_only_new_and_overwritten_batches(spark, tmp_path, name):
    def write_batch(batch_id, value):
        lines_df = make_keyed_lines(spark, {"a": value}, file=batch_id)
        parquet_crawl.convert_alone(lines_df, str(tmp_path), batch_id)

    write_batch("one", 1)
    parquet_crawl.crawl_parquet_folder(spark, str(tmp_path), name)
    for batch_id, value, unchanged_id, n_layouts in (
        ("two", 2, "one", 1),
        ("one", "x", "two", 2),
    ):
        write_batch(batch_id, value)
        with unreadable(tmp_path.glob(f"batch_id={unchanged_id}/*.parquet")):
            crawl_result = parquet_crawl.crawl_parquet_folder(
                spark, str(tmp_path), name
            )
        assert len(crawl_result.layouts) == n_layouts
    mtimes_before = file_mtimes(tmp_path)
    with unreadable(tmp_path.glob("batch_id=*/*.parquet")):
        parquet_crawl.crawl_parquet_folder(spark, str(tmp_path), name)
    assert file_mtimes(tmp_path) == mtimes_before
    assert collect_non_null_cells(spark.table(name)) == [
        {"a.string": "x"},
        {"a.long": 2},
    ]
    assert "'two'" not in spark.sql(f"SHOW CREATE TABLE {name}").first()[0]


def test_logs_to_table_is_idempotent(spark, tmp_path, name):
    bucket = tmp_path / "bucket"
    lake = tmp_path / "lake"
    put(
        bucket,
        PREFIX + "_good",
        envelope({"user": {"user-name": "ann"}, "l": [1]}, {"user": "bo"}),
    )
    put(bucket, PREFIX + "bad", "{")
    for _ in range(2):
        convert.logs_to_table(spark, str(bucket), str(lake), name)
        assert collect_non_null_cells(
            spark.table(name), "object_key", "delivered_at"
        ) == [
            {"record_no": 0, "user.struct.username": "ann", "l": PREFIX + "_good:0"},
            {"record_no": 1, "user.string": "bo"},
        ]
        quarantine_df = spark.read.parquet(str(lake / "quarantine"))
        assert collect_rows(quarantine_df.select("object_key", "status", "body")) == [
            (PREFIX + "bad", "malformed_json", "{")
        ]
