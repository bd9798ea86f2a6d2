"""Helpers for running NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import pickle
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.columns import unique_column_name
from orderlake.llm.texts import BLOCK_BYTES, iter_text_blocks
from orderlake.sources.files import FileStore
from orderlake.sources.scratch import create_scratch_folder

# One NumPy array, Arrow array or list for each column of a schema.
Columns = Sequence
Model = TypeVar("Model")


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_fn`` to one block of texts at a time.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    ship_library(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(metrics_fn(block), arrow_schema)
            for block in iter_text_blocks(texts, block_bytes)
        ]
        _release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Spark doesn't inline it into later filters and run it twice.
    metrics = F.arrow_udf(compute_metrics, schema).asNondeterministic()(F.col("text"))
    temp_col = unique_column_name(docs, "measures")
    columns = {name: F.col(temp_col)[name] for name in arrow_schema.names}
    return docs.withColumn(temp_col, metrics).withColumns(columns).drop(temp_col)


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch and return the columns it yields as a DataFrame."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in batch_fn(batch):
                yield _to_record_batch(columns, arrow_schema)
            _release_memory()

    return df.mapInArrow(map_partition, schema)


def fit_in_task(sample: DataFrame, fit_fn: Callable[[pa.Table], Model]) -> Model:
    """Call ``fit_fn`` on an executor with all rows of a bounded sample, in arbitrary order.

    Only the model is collected, so the rows and intermediate arrays use no driver memory.
    """
    ship_library(sample.sparkSession)
    arrow_schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_fn(
            pa.Table.from_batches(
                list(batches)
                or [_to_record_batch([[]] * len(arrow_schema), arrow_schema)]
            )
        )
        _release_memory()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    (row,) = sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(row.model)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which NumPy can't reuse but counts against the executor."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from a --py-files archive, which Spark already distributes.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    scratch_dir = create_scratch_folder(spark, package_dir.name)
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    FileStore(spark, scratch_dir).create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
