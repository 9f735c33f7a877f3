"""End-to-end CLI tests, from landing files to printed output."""

from tallyhouse.cli import main
from tallyhouse.queries.index import discover_queries
from tests.corner_shop import land_files


def test_dashboard_shows_data_loaded_by_batch_job(spark, tmp_path, capsys):
    storage_args = ["--root", str(tmp_path / "tables"), "--prefix", "command_line_"]
    main(
        [
            "batch",
            "--landing",
            land_files(tmp_path / "landing", "{table}.csv"),
            *storage_args,
        ]
    )
    assert "created" in capsys.readouterr().out
    main(["dashboard", *storage_args])
    output = capsys.readouterr().out
    assert all(
        text in output for text in ("Top customers", "Corner Cafe", "Sencha", "23.33")
    )
    main(["unused", *storage_args])
    assert capsys.readouterr().out == ""


def test_query_writes_result_to_new_directory(spark, small_shop, tmp_path):
    main(
        [
            "query",
            "expect_items",
            "--data",
            small_shop,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
