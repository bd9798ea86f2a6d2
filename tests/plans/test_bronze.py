import logging
import shutil

from orderlake.plans.bronze import append_bronze, preview_processing_dates, run_bronze
from orderlake.schema import EXPORT_HEADER
from tests.comparing import values
from tests.rows import (
    EDGE_CASE_FILE_NAMES,
    parse_date,
    list_file_names,
    make_line,
    write_export,
)
from tests.stopping import stopped_before


def test_loads_and_archives_only_files_with_standard_header(
    table, drop, archive, caplog
):
    caplog.set_level(logging.INFO, "orderlake")
    write_export(drop / "a.csv", make_line(), make_line())
    write_export(drop / "b.csv", make_line(order_date="2024-01-10"))
    write_export(drop / "reordered.csv", make_line(), header=EXPORT_HEADER[::-1])

    assert run_bronze(table, str(drop), str(archive)) == 3
    assert table.read().columns == [*EXPORT_HEADER, "processing_date"]
    assert values(table.read(), "processing_date") == [
        None,
        None,
        parse_date("2024-01-10"),
    ]
    assert (list_file_names(drop), list_file_names(archive)) == (
        ["reordered.csv"],
        ["a.csv", "b.csv"],
    )
    assert "Leaving reordered.csv" in caplog.text
    assert "2 files, 3 rows, 24 columns" in caplog.text
    assert (
        f"Reading {drop}/a.csv" in caplog.text
        and f"Archived {archive}/a.csv" in caplog.text
    )


def test_loads_and_archives_files_with_edge_case_names(table, drop, archive):
    for name in EDGE_CASE_FILE_NAMES:
        write_export(drop / name, make_line(order_no=name))
    run_bronze(table, str(drop), str(archive))
    assert (
        values(table.read(), "Order No")
        == list_file_names(archive)
        == sorted(EDGE_CASE_FILE_NAMES)
    )


def test_reloads_unchanged_file_when_redelivered(table, drop, archive):
    write_export(drop / "a.csv", make_line(order_no="A-1"))
    write_export(drop / "b.csv", make_line(order_no="B-1"))
    run_bronze(table, str(drop), str(archive))
    shutil.copy2(archive / "a.csv", drop)
    write_export(drop / "b.csv", make_line(order_no="B-1"), make_line(order_no="B-2"))
    run_bronze(table, str(drop), str(archive))
    assert values(table.read(), "Order No") == ["A-1", "B-1", "B-2"]

    shutil.copy2(archive / "a.csv", drop)
    assert run_bronze(table, str(drop), str(archive)) == 1


def test_retry_after_archive_failure_loads_new_and_unarchived_files(
    table, drop, archive
):
    write_export(drop / "a.csv", make_line(order_no="1"))
    with stopped_before(str(archive)):
        run_bronze(table, str(drop), str(archive))
    write_export(drop / "b.csv", make_line(order_no="2"))
    run_bronze(table, str(drop), str(archive))
    assert (
        values(table.read(), "Order No") == ["1", "2"] and list_file_names(drop) == []
    )


def test_file_log_records_each_file_per_run(table, warehouse, drop, archive):
    file_log = warehouse.file_log
    run_bronze(table, str(drop), str(archive), file_log=file_log)
    write_export(drop / "a.csv", make_line(), make_line())
    write_export(drop / "b.csv")
    write_export(drop / "c.CSV", make_line())
    (drop / "d.csv").touch()
    for _ in range(2):
        run_bronze(table, str(drop), str(archive), file_log=file_log)
    assert values(file_log.read().drop("bytes", "logged_at")) == [
        (2, "a.csv", "archived", 2, 2, f"{archive}/a.csv"),
        (2, "b.csv", "archived", 0, 2, f"{archive}/b.csv"),
        (2, "c.CSV", "ignored", None, 2, None),
        (2, "d.csv", "refused", None, 2, None),
        (3, "c.CSV", "ignored", None, 2, None),
        (3, "d.csv", "refused", None, 2, None),
    ]


def test_writes_nothing_without_input_files(table, drop, archive, caplog):
    assert run_bronze(table, str(drop), str(archive)) is None
    assert not table.exists() and not archive.exists()
    assert "No files to load" in caplog.text


def test_loads_and_archives_header_only_file(table, drop, archive):
    write_export(drop / "a.csv")
    assert run_bronze(table, str(drop), str(archive)) == 0
    assert table.read().isEmpty() and list_file_names(archive) == ["a.csv"]


def test_batch_overwrites_only_its_partitions_including_null_partition(
    table, drop, archive
):
    write_export(
        drop / "a.csv",
        make_line(order_no="1"),
        make_line(order_no="2", order_date="2024-01-10"),
    )
    run_bronze(table, str(drop), str(archive))
    write_export(drop / "a.csv", make_line(order_no="3"))
    run_bronze(table, str(drop), str(archive))
    assert values(table.read(), "Order No") == ["2", "3"]


def test_files_are_not_archived_if_write_fails(table, drop, archive):
    write_export(drop / "a.csv", make_line())
    with stopped_before(table.next_path):
        run_bronze(table, str(drop), str(archive))
    assert list_file_names(drop) == ["a.csv"]


def test_retry_after_partial_archive_loses_no_rows(table, drop, archive):
    write_export(drop / "a.csv", make_line(order_no="1"))
    write_export(drop / "b.csv", make_line(order_no="2"))
    with stopped_before(str(archive / "b.csv")):
        run_bronze(table, str(drop), str(archive))
    assert list_file_names(drop) == ["b.csv"]

    run_bronze(table, str(drop), str(archive))
    assert (
        values(table.read(), "Order No") == ["1", "2"] and list_file_names(drop) == []
    )


def test_append_is_idempotent_after_failures_between_write_and_archive(
    table, drop, archive
):
    for name in ("a.csv", "b.csv"):
        write_export(drop / name, make_line())
        with stopped_before(str(archive)):
            append_bronze(table, str(drop), str(archive))

    assert append_bronze(table, str(drop), str(archive)) == 0
    assert values(table.read(), "file_name", "load_id", "order_month") == [
        ("a.csv", 1, parse_date("2024-01-01")),
        ("b.csv", 2, parse_date("2024-01-01")),
    ]
    assert list_file_names(archive) == ["a.csv", "b.csv"]


def test_any_layout_maps_columns_by_name_and_evolves_schema(table, drop, archive):
    write_export(drop / "a.csv", make_line(), header=EXPORT_HEADER[::-1])
    append_bronze(table, str(drop), str(archive), any_layout=True)
    write_export(
        drop / "b.csv", make_line(loyalty_tier="Gold"), header=("Loyalty Tier", "Total")
    )
    append_bronze(table, str(drop), str(archive), any_layout=True)
    assert values(table.read(), "file_name", "City", "Total", "Loyalty Tier") == [
        ("a.csv", "Norby", "$10.00", None),
        ("b.csv", None, "$10.00", "Gold"),
    ]


def test_falls_back_to_run_date_only_when_date_column_is_missing(spark, drop, caplog):
    write_export(
        drop / "a.csv",
        make_line(),
        make_line(order_date=None),
        make_line(order_date="2024-01-10"),
    )
    write_export(drop / "b.csv", make_line(), header=("Order No", "Total"))
    assert values(
        preview_processing_dates(spark, str(drop), parse_date("2025-07-01"))
    ) == [
        ("a.csv", None, False, 2),
        ("a.csv", parse_date("2024-01-10"), False, 1),
        ("b.csv", parse_date("2025-07-01"), True, 1),
    ]
    assert "No column 'Order Date'" in caplog.text
