import os
from functools import partial

import pytest

from orderlake.plans.loads import apply_loads
from orderlake.plans.silver import read_bronze
from orderlake.schema import EXPORT_HEADER
from orderlake.streaming.ingest import ingest_new_files
from tests.comparing import values
from tests.rows import EDGE_CASE_FILE_NAMES, list_file_names, make_line, write_export
from tests.stopping import stopped_before


@pytest.fixture
def ingest(table, drop, archive, tmp_path):
    return partial(
        ingest_new_files, table, str(drop), str(archive), str(tmp_path / "checkpoint")
    )


def test_ingests_each_file_exactly_once_across_crashes(ingest, table, drop, archive):
    for name, failure_path in (("a.csv", table.next_path), ("b.csv", str(archive))):
        write_export(drop / name, make_line())
        with stopped_before(failure_path):
            ingest()
    write_export(drop / "c.csv", make_line())
    write_export(drop / "reordered.csv", make_line(), header=EXPORT_HEADER[::-1])
    ingest(files_per_batch=1)

    assert (
        values(table.read(), "file_name")
        == list_file_names(archive)
        == ["a.csv", "b.csv", "c.csv"]
    )
    assert list_file_names(drop) == ["reordered.csv"]


def test_ingests_edge_case_file_names_and_tab_only_lines_exactly_once(
    ingest, table, drop, archive
):
    for name in EDGE_CASE_FILE_NAMES:
        write_export(drop / name, make_line(), "\t")
    ingest()
    expected = sorted(
        (name, order_no)
        for name in EDGE_CASE_FILE_NAMES
        for order_no in ("100-1", "\t")
    )
    assert values(table.read(), "file_name", "Order No") == expected
    assert list_file_names(archive) == sorted(EDGE_CASE_FILE_NAMES)


def test_ingests_and_archives_files_with_old_mtime_or_reused_name(
    ingest, table, drop, archive
):
    archive.mkdir()
    (archive / "a.csv").write_text("from before the stream")
    write_export(drop / "a.csv", make_line(order_no="1"))
    with stopped_before(str(archive)):
        ingest()
    write_export(drop / "a.csv", make_line(order_no="newest"))
    os.utime(drop / "a.csv", (10**9, 10**9))
    for _ in range(2):
        ingest()

    assert values(table.read(), "Order No") == ["1", "newest"]
    assert "newest" in (archive / "a.csv").read_text()
    assert len(list(archive.glob("replaced/*/a.csv"))) == 2
    assert list_file_names(drop) == list_file_names(drop / "intake") == []


def test_ingests_rejected_file_after_in_place_fix(ingest, table, drop, archive):
    write_export(drop / "a.csv", make_line(), header=EXPORT_HEADER[::-1])
    ingest()
    write_export(drop / "a.csv", make_line())
    ingest()
    assert values(table.read(), "file_name") == list_file_names(archive) == ["a.csv"]


def test_streamed_files_load_into_star_schema(ingest, table, drop, warehouse):
    write_export(drop / "a.csv", make_line())
    ingest()
    assert apply_loads(read_bronze(table), warehouse) == [1]
    assert values(warehouse.fact_sales.read(), "order_no") == ["100-1"]
