"""Run a function of Arrow record batches over a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shopframe.session import ship_package


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``rows.mapInArrow``, with this package made importable by the Python workers first."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)
