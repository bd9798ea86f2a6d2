"""Tests for listing, reading and archiving exports. The malformed lines are synthetic."""

import pytest

from orderlake.schema import EXPORT_HEADER
from orderlake.sources.drop_folder import (
    archive_files,
    list_exports,
    read_exports_by_layout,
)
from tests.comparing import values
from tests.rows import (
    EDGE_CASE_FILE_NAMES,
    format_csv_line,
    list_file_names,
    make_line,
    write_export,
)


def read_single_layout(spark, drop_dir):
    (df,) = read_exports_by_layout(spark, list_exports(spark, str(drop_dir)))
    return df


def test_lists_all_csv_files_and_ignores_others(spark, drop):
    for name in ("a.csv", "b.CSV", "c.csv.tmp", "d.txt", ".e.csv", "_f.csv"):
        write_export(drop / name)
    (drop / "empty.csv").touch()
    (drop / "folder.csv").mkdir()
    headers = {
        export.file.name: export.header for export in list_exports(spark, str(drop))
    }
    standard_headers = dict.fromkeys(["a.csv", ".e.csv", "_f.csv"], EXPORT_HEADER)
    assert headers == standard_headers | {"empty.csv": ()}
    assert list_exports(spark, str(drop / "missing")) == []


def test_long_header_is_not_truncated(spark, drop):
    header = tuple(f"Column {i}" for i in range(3000))
    write_export(drop / "wide.csv", "1", header=header)
    assert list_exports(spark, str(drop))[0].header == header


def test_strips_byte_order_mark_and_carriage_returns(spark, drop):
    text = f"{','.join(EXPORT_HEADER)}\r\n{format_csv_line(make_line())}\r\n"
    (drop / "a.csv").write_bytes(text.encode("utf-8-sig"))
    assert list_exports(spark, str(drop))[0].is_standard
    assert values(read_single_layout(spark, drop), "Order No", "Total") == [
        ("100-1", "$10.00")
    ]


def test_parses_lines_permissively_without_trimming(spark, drop):
    lines = [
        '"1,5","14"" wide"',
        " 2 ,c:\\",
        "3",
        "4,x,surplus",
        '5,""',
        ",",
        "",
        "   ",
        "a,b",
    ]
    write_export(drop / "a.csv", *lines, header=("a", "b"))
    assert values(read_single_layout(spark, drop), "a", "b") == [
        (None, None),
        (" 2 ", "c:\\"),
        ("1,5", '14" wide'),
        ("3", None),
        ("4", "x"),
        ("5", None),
        ("a", "b"),
    ]


@pytest.mark.parametrize("header", ["a", "", "\t"])
def test_preserves_lines_with_only_tabs_or_control_characters(spark, drop, header):
    write_export(drop / "a.csv", "\t", " \t ", "\x01", " ", "\t", "x", header=(header,))
    actual = [value for _, value in values(read_single_layout(spark, drop))]
    assert actual == ["\x01", "\t", "\t", " \t ", "x"]


def test_rows_include_exact_source_file_name(spark, drop):
    for name in EDGE_CASE_FILE_NAMES:
        write_export(drop / name, make_line(), "\t")
    assert values(read_single_layout(spark, drop), "file_name") == sorted(
        EDGE_CASE_FILE_NAMES * 2
    )


def test_duplicate_and_reserved_header_names_do_not_shadow_other_columns(spark, drop):
    header = ("total", "Total", "Total", "file_name", "", "_metadata")
    write_export(drop / "a.csv", "1,2,3,4,5,6", header=header)
    df = read_single_layout(spark, drop)
    assert values(df) == [("a.csv", "1", "2", "4", "5", "6")]
    assert values(df, "file_name", "Total") == [("a.csv", "2")]


def test_large_file_is_split_across_tasks(spark, drop, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16kb"})
    write_export(drop / "a.csv", *(make_line(order_no=f"{i:03}") for i in range(500)))
    df = read_single_layout(spark, drop).selectExpr(
        "`Order No`", "spark_partition_id() AS task"
    )
    assert values(df, "Order No") == [f"{i:03}" for i in range(500)]
    assert len(set(values(df, "task"))) > 1


def test_archiving_replaces_and_backs_up_file_with_same_name(spark, drop, archive):
    for content in ("old", "new"):
        (drop / "a.csv").write_text(content)
        archive_files(spark, [list_exports(spark, str(drop))[0].file], str(archive))
    assert list_file_names(drop) == []
    assert (archive / "a.csv").read_text() == "new"
    assert [path.read_text() for path in archive.glob("replaced/*/a.csv")] == ["old"]
