"""Arrow batches of bounded size for functions on texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loginrisk.runtime import ship_package

BATCH_BYTES = 8 << 20


def pieces(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows holding about ``limit`` bytes of ``column``; a longer value is alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(df: DataFrame, text: str, schema: str, function: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Apply ``function`` to bounded batches; it returns the arrays of ``schema``'s columns in order."""
    ship_package(df.sparkSession)
    names = T.StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                yield pa.RecordBatch.from_arrays(function(piece), names=names)

    return df.mapInArrow(run, schema)


def strings(column: pa.Array) -> list[str]:
    return ["" if x is None else x for x in column.to_pylist()]
