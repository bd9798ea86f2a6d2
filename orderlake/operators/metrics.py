"""Observed metrics, collected during a write to avoid a second pass over the data."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def get_observed_metric(observation: Observation, name: str, if_empty: Any = 0) -> Any:
    """Return a metric from a completed action, or ``if_empty`` if no rows were observed."""
    try:
        value = observation.get[name]
    except Py4JJavaError as error:
        # Spark optimizes away a plan it knows is empty, then fails an assertion on its metrics.
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return if_empty
    return if_empty if value is None else value
