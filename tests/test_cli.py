from pathlib import Path

import pytest

from orderlake.cli import main, discover_queries
from tests.comparing import values
from tests.rows import make_line, write_export


@pytest.mark.parametrize("command", [["refresh", "--single-version"], ["extend"]])
def test_ingests_exports_and_publishes_mart(drop, archive, warehouse, command):
    write_export(drop / "a.csv", make_line(), make_line(order_no="100-2"))
    main([*command, str(drop), str(archive), warehouse.folder])
    main(["publish", warehouse.folder, "--marts", "order_headers"])
    orders_df = warehouse.mart("order_headers").read()
    assert values(orders_df, "order_id", "lines", "revenue") == [("100", 2, 20.0)]


def test_maintain_prints_directories_safe_to_remove(spark, warehouse, capsys):
    (superseded_file,) = warehouse.dim_products.overwrite(
        spark.sql("SELECT 1 AS n")
    ).files()[None]
    warehouse.dim_products.overwrite(spark.sql("SELECT 2 AS n"))
    main(["maintain", warehouse.folder])
    (printed_dir,) = capsys.readouterr().out.splitlines()
    assert [path.name for path in Path(printed_dir).rglob("*.parquet")] == [
        superseded_file.name
    ]


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_export_writes_only_current_rows(spark, table, tmp_path, kind):
    table.overwrite(spark.sql("SELECT 'old' AS note")).overwrite(
        spark.sql("SELECT 'new' AS note")
    )
    main(["export", table.path, str(tmp_path / "copy"), "--format", kind])
    assert values(
        spark.read.load(str(tmp_path / "copy"), kind, header=True), "note"
    ) == ["new"]


def test_query_writes_result_to_output_path(spark, odd_dir, tmp_path):
    main(["query", "csv_header_audit", odd_dir, "--output", str(tmp_path / "audit")])
    verdicts = dict(
        values(spark.read.parquet(str(tmp_path / "audit")), "file_name", "verdict")
    )
    assert (verdicts["a.csv"], verdicts["e.csv"]) == ("standard", "reordered")


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "data"])
    assert "silver_cleanse" in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in discover_queries().values())
