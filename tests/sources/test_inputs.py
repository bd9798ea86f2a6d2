import pytest
from py4j.protocol import Py4JJavaError

from orderlake.sources.inputs import read_input_or_none


def test_missing_input_returns_none_and_corrupt_input_raises(spark, tmp_path):
    for name in ("empty", "notes", "damaged"):
        (tmp_path / f"{name}.parquet").mkdir()
    (tmp_path / "notes.parquet" / "notes.txt").write_text("not a table")
    (tmp_path / "damaged.parquet" / "part-0.parquet").write_text("not a table")

    for name in ("missing", "empty", "notes"):
        assert read_input_or_none(spark, str(tmp_path), name) is None
    with pytest.raises(Py4JJavaError):
        read_input_or_none(spark, str(tmp_path), "damaged")
