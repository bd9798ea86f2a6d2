"""Test helper for counting how many times a job scans its input."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ScanCounter:
    """Expose a copy of a small DataFrame as ``rows`` and count its full scans via ``passes``."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._ends = scan_count = spark.sparkContext.accumulator(0)
        collected_rows = rows.collect()

        def count_scan(partition_index: int, partition):
            if partition_index == 1:
                scan_count.add(1)
            return partition

        # Fetching only the first row never reaches the second partition, so it isn't counted.
        instrumented_rdd = spark.sparkContext.parallelize(
            collected_rows, 2
        ).mapPartitionsWithIndex(count_scan)
        self.rows = spark.createDataFrame(instrumented_rdd, rows.schema)

    def passes(self) -> int:
        return self._ends.value
