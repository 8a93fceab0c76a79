"""End-to-end CLI tests, from bucket ingestion to query results."""

from auditlake.cli import get_available_reports, main
from auditlake.workspace import scratch_database
from tests.support.buckets import PREFIX, envelope, put
from tests.support.compare import collect_rows


def test_staged_and_direct_runs_produce_same_table(spark, tmp_path):
    bucket = tmp_path / "bucket"
    database = scratch_database(spark)
    put(
        bucket,
        PREFIX + "a",
        envelope({"event-name": "Get", "n": 1}, {"event-name": "Put", "n": "2"}),
    )
    staged_lake = str(tmp_path / "staged")
    direct_lake = str(tmp_path / "direct")
    main(["clean", str(bucket), staged_lake])
    main(["crawl", staged_lake, "--table", f"{database}.flatfiles"])
    main(["convert", staged_lake, "--table", f"{database}.staged"])
    main(["run", str(bucket), direct_lake, "--table", f"{database}.direct"])

    for lake, table in (
        (staged_lake, f"{database}.staged"),
        (direct_lake, f"{database}.direct"),
    ):
        query = f"SELECT eventname, `n.long`, `n.string` FROM {table}"
        main(["sql", lake, query, "--table", table, "--output", f"{lake}/answer"])
        assert sorted(collect_rows(spark.read.parquet(f"{lake}/answer"))) == [
            ("Get", 1, None),
            ("Put", None, "2"),
        ]


def test_clean_with_custom_prefix_and_split_into_child_tables(spark, tmp_path):
    bucket = tmp_path / "bucket"
    lake = str(tmp_path / "lake")
    tables_dir = tmp_path / "tables"
    put(bucket, "my.logs/a", envelope({"l": [1, 2]}))
    put(bucket, "myxlogs/a", envelope({"l": [3]}))
    put(bucket, PREFIX + "a", envelope({"l": [4]}))
    main(["clean", str(bucket), lake, "--prefix", "my.logs/"])
    main(["split", lake, str(tables_dir)])
    elements_df = spark.read.parquet(str(tables_dir / "trail_l")).drop("kind")
    assert sorted(collect_rows(elements_df)) == [
        ("my.logs/a:0", 0, 1),
        ("my.logs/a:0", 1, 2),
    ]


def test_buckets_are_synced_recrawled_and_queried_in_place(spark, tmp_path, name):
    put(tmp_path / "x", f"{PREFIX}east/2024/04/01/f", envelope({"event-name": "Get"}))
    lake, changes_dir, result_dir = (
        str(tmp_path / folder) for folder in ("lake", "changes", "answer")
    )
    main(["sync", f"{tmp_path}/{{bucket}}", lake, "x", "--columns", "all"])
    main(["recrawl", f"{lake}/parquettrails", name, "--output", changes_dir])
    assert ("eventname", "string", 0, 1, 0, 1, "added") in collect_rows(
        spark.read.parquet(changes_dir)
    )
    query = "SELECT region, record:['event-name']::string AS action FROM trail_raw"
    main(
        [
            "raw",
            str(tmp_path / "x"),
            query,
            "--table",
            f"{name}_raw",
            "--output",
            result_dir,
        ]
    )
    assert collect_rows(spark.read.parquet(result_dir)) == [("east", "Get")]


def test_runs_report_by_name(spark, given_tables, capsys):
    assert {
        "principal_sessions",
        "forecast_log_volume",
    } <= get_available_reports().keys()
    main(["report", "top_errors_per_service", given_tables])
    assert "error_rank" in capsys.readouterr().out
