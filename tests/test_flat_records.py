"""Test schema discovery and flattening against a pure Python reference implementation."""

import os
from collections import Counter

import pytest

from auditlake.operators.budget import ColumnBudget
from auditlake.plans import child_tables, convert, parquet_crawl
from auditlake.reports import fields, values
from auditlake.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.listings import (
    all_nodes,
    child_rows,
    choice_values,
    flat_cells,
    place,
)


@pytest.fixture
def records(tables):
    return plain.flat_records(tables)


def rows_by_path_and_kind(records):
    return plain.group_by_key(
        ((plain.path(segments), plain.kind(value)), row)
        for row, segments, value in all_nodes(records)
    )


def test_discovers_json_schema(spark, tables, records):
    kinds = plain.kinds_by_path(record for _, record in records)
    expected = [
        (path, kind, len(rows), len(set(map(place, rows))), len(kinds[path]) > 1)
        for (path, kind), rows in rows_by_path_and_kind(records).items()
    ]
    assert_same_rows(collect_rows(fields.discover_json_schema(spark, tables)), expected)


def exact_field_frequencies(records):
    groups = rows_by_path_and_kind(records)
    return {
        key: len(set(map(place, rows))) / len(records)
        for key, rows in groups.items()
        if key[1] != "null"
    }


def test_sampling_small_table_includes_all_records(spark, made_up_tables):
    records = plain.flat_records(made_up_tables)
    expected = [
        (*key, frequency, len(records))
        for key, frequency in exact_field_frequencies(records).items()
    ]
    assert_same_rows(
        collect_rows(fields.sampled_schema_discovery(spark, made_up_tables)), expected
    )


def test_sampled_frequencies_are_within_tolerance_and_partition_independent(
    spark, given_tables
):
    exact_frequencies = exact_field_frequencies(plain.flat_records(given_tables))
    lines_df = read_table(spark, given_tables, "flat_lines")
    actual = collect_rows(fields.profile_sampled_fields(lines_df, size=1000))
    assert_same_rows(
        collect_rows(fields.profile_sampled_fields(lines_df.repartition(7), size=1000)),
        actual,
    )
    assert {n_sampled for *_, n_sampled in actual} == {1000}
    assert all(
        abs(frequency - exact_frequencies[path, kind]) < 0.05
        for path, kind, frequency, _ in actual
    )
    assert {
        key for key, frequency in exact_frequencies.items() if frequency > 0.02
    } <= {row[:2] for row in actual}


def test_10k_sample_frequencies_are_within_three_percentage_points(spark):
    large_dataset_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    exact_frequencies = exact_field_frequencies(plain.flat_records(large_dataset_dir))
    actual = collect_rows(fields.sampled_schema_discovery(spark, large_dataset_dir))
    assert {n_sampled for *_, n_sampled in actual} == {10_000}
    assert all(
        abs(frequency - exact_frequencies[path, kind]) < 0.03
        for path, kind, frequency, _ in actual
    )


def test_detects_schema_drift_by_day(spark, tables, records):
    all_days = [row["written_at"].date() for row, _ in records]
    days_by_field = {
        key: {row["written_at"].date() for row in rows}
        for key, rows in rows_by_path_and_kind(records).items()
        if key[1] != "null"
    }
    expected = []
    for (path, kind), days in days_by_field.items():
        has_earlier_type = any(
            other_path == path and min(other_days) < min(days)
            for (other_path, _), other_days in days_by_field.items()
        )
        change = (
            "initial"
            if min(days) == min(all_days)
            else "new_type" if has_earlier_type else "new_field"
        )
        expected.append(
            (
                path,
                kind,
                min(days),
                max(days),
                len(days),
                change,
                max(days) < max(all_days),
            )
        )
    assert_same_rows(collect_rows(fields.schema_drift_by_day(spark, tables)), expected)


def test_detects_case_insensitive_field_collisions(spark, tables, records):
    timestamps_by_field = plain.group_by_key(
        (
            (plain.path(segments[:-1]) if segments[:-1] else None, segments[-1]),
            row["written_at"],
        )
        for row, segments, _ in all_nodes(records)
        if isinstance(segments[-1], str)
    )
    case_variants_by_field = plain.group_by_key(
        ((parent, plain.ascii_lower(key)), (min(timestamps), key))
        for (parent, key), timestamps in timestamps_by_field.items()
    )
    expected = [
        (
            parent,
            key,
            len(timestamps_by_field[parent, key]),
            first_seen,
            key if rank == 1 else f"{key}~{rank}",
        )
        for (parent, _), variants in case_variants_by_field.items()
        for rank, (first_seen, key) in enumerate(sorted(variants), start=1)
        if len(variants) > 1
    ]
    assert_same_rows(
        collect_rows(fields.case_colliding_fields(spark, tables)), expected
    )


def test_detects_map_like_objects(spark, tables, records):
    objects_by_path = plain.group_by_key(
        (plain.path(segments), value)
        for _, segments, value in all_nodes(records)
        if isinstance(value, dict)
    )
    expected = []
    for path, objects in objects_by_path.items():
        key_counts = Counter(key for obj in objects for key in obj)
        max_key_frequency = max(key_counts.values(), default=0) / len(objects)
        all_strings = all(
            isinstance(v, str | None) for obj in objects for v in obj.values()
        )
        is_map_like = len(key_counts) >= 20 and max_key_frequency <= 0.5 and all_strings
        expected.append(
            (
                path,
                len(objects),
                len(key_counts),
                max(map(len, objects)),
                max_key_frequency,
                is_map_like,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(fields.map_like_objects(spark, tables)), expected)


def test_flattened_cells(spark, tables, records):
    assert_same_rows(
        collect_rows(values.flatten_structs(spark, tables)), flat_cells(records)
    )


def test_choice_branches(spark, tables, records):
    assert_same_rows(
        collect_rows(values.resolve_choice(spark, tables)), choice_values(records)
    )


@pytest.mark.parametrize("listing", [values.flat_cells, values.choice_values])
def test_exceeding_column_budget_does_not_change_results(
    spark, made_up_tables, listing
):
    lines_df = read_table(spark, made_up_tables, "flat_lines")
    key_columns = ["flat_key", "line_no"]
    fallback_df = listing(lines_df, key_columns, ColumnBudget(10, 2))
    typed_df = listing(lines_df, key_columns)
    assert fallback_df.dtypes == typed_df.dtypes
    assert_same_rows(collect_rows(fallback_df), collect_rows(typed_df))


def test_search_finds_indicators_in_any_field(spark, tables, records):
    expected = [
        (*place(row), plain.location(segments), indicator, plain.at(record, "eventID"))
        for row, record in records
        for segments, value in plain.nodes(record)
        for indicator in values.INDICATORS
        if isinstance(value, str) and indicator in value
    ]
    assert_same_rows(collect_rows(values.search_any_field(spark, tables)), expected)


def test_child_rows(spark, tables, records):
    assert_same_rows(
        collect_rows(child_tables.relationalize_arrays(spark, tables)),
        child_rows(records),
    )


def test_array_content_left_out_of_the_root(spark, tables, records):
    arrays_by_path = plain.group_by_key(
        (plain.path(segments), value)
        for _, segments, value in all_nodes(records)
        if isinstance(value, list) and not plain.in_array(segments)
    )
    expected = []
    for path, arrays in arrays_by_path.items():
        lengths = list(map(len, arrays))
        n_excluded = sum(
            plain.kind(value) in plain.SCALAR_KINDS for _, value in plain.nodes(arrays)
        )
        expected.append(
            (
                path,
                len(arrays),
                lengths.count(0),
                sum(lengths),
                max(lengths),
                n_excluded,
            )
        )
    assert_same_rows(
        collect_rows(child_tables.select_root_table(spark, tables)), expected
    )


def test_root_table_keeps_every_value(spark, tables, records):
    value_counts_by_file = plain.group_by_key(
        (row["flat_key"], plain.n_values(record)) for row, record in records
    )
    expected = [
        (key, len(counts), sum(counts)) for key, counts in value_counts_by_file.items()
    ]
    assert_same_rows(collect_rows(convert.sink_parquet(spark, tables)), expected)


def test_published_columns(spark, made_up_tables):
    records = [record for _, record in plain.flat_records(made_up_tables)]
    sql_types = {"long": "bigint", "array": "string"}
    expected = {
        (name, sql_types.get(plain.kind(v), plain.kind(v)))
        for name, v in plain.root_cells(records)
    }
    published_columns = collect_rows(convert.publish_table(spark, made_up_tables))
    assert_same_rows(
        [(field, data_type) for _, field, data_type, _ in published_columns], expected
    )
    assert len({name.lower() for name, *_ in published_columns}) == len(
        published_columns
    )
    assert {since_load for *_, since_load in published_columns} == {1, 2}


def test_columns_of_daily_batches(spark, tables, records):
    records_by_day = plain.group_by_key(
        (row["written_at"].date(), record) for row, record in records
    )
    days_by_column = plain.group_by_key(
        ((name, plain.kind(value)), day)
        for day, daily_records in records_by_day.items()
        for name, value in plain.root_cells(daily_records)
    )
    type_counts = Counter(name for name, _ in days_by_column)
    expected = [
        (
            name,
            kind,
            len(set(days)),
            min(days),
            max(days),
            len(days),
            type_counts[name] > 1,
        )
        for (name, kind), days in days_by_column.items()
    ]
    assert_same_rows(
        collect_rows(parquet_crawl.crawl_parquet_output(spark, tables)), expected
    )


def test_merged_batch_schema_matches_single_conversion(spark, made_up_tables):
    records = [record for _, record in plain.flat_records(made_up_tables)]
    value_counts = Counter(
        (name, plain.kind(value)) for name, value in plain.root_cells(records)
    )
    merged_schema_df = parquet_crawl.discover_parquet_schema(
        spark, made_up_tables
    ).select("kind", "n_values")
    assert_same_rows(
        collect_rows(merged_schema_df),
        [(kind, n) for (_, kind), n in value_counts.items()],
    )


@pytest.mark.parametrize(
    "check",
    [
        test_flattened_cells,
        test_choice_branches,
        test_child_rows,
        test_root_table_keeps_every_value,
        test_columns_of_daily_batches,
    ],
)
def test_results_are_independent_of_field_count(spark, wide_tables, check):
    check(spark, wide_tables, plain.flat_records(wide_tables))


@pytest.mark.parametrize(
    "check",
    [
        test_flattened_cells,
        test_choice_branches,
        test_child_rows,
        test_array_content_left_out_of_the_root,
    ],
)
def test_results_with_thousands_of_columns(spark, crowded_tables, check):
    check(spark, crowded_tables, plain.flat_records(crowded_tables))


def test_publishes_thousands_of_columns(spark, crowded_tables):
    test_published_columns(spark, crowded_tables)


def test_appends_to_wide_table_by_column_name(spark, crowded_tables):
    load_summary_df = convert.sink_catalog_table(spark, crowded_tables)
    assert sorted(collect_rows(load_summary_df)) == [
        (1, None, 2, 0, 0),
        (2, "s", 1, 1, 0),
    ]
