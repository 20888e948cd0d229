"""Fitting many small groups in each Spark task.

``applyInPandas`` sends every group as a batch of its own and makes a data frame
of it. With a few rows in each of millions of groups, that takes far longer than
fitting them. Here a batch holds as many groups as fit, as plain arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa

BATCH_ROWS = 10_000
TOGETHER_ROWS = 100_000  # of groups that are fitted in one call

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class Together:
    """A function that fits many groups in one call.

    It takes the columns of all their rows and the position of each group's
    first row. It returns one or more sets of rows, each as columns of equal length.
    """

    fit: Callable[[Columns, np.ndarray], list[dict[str, Any]]]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[Columns]:
    """The columns of each group of rows that are sorted by ``keys``, also of groups that span batches."""
    parts: list[Columns] = []

    def joined() -> Columns:
        return parts[0] if len(parts) == 1 else {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}
        changes = np.any([columns[k][1:] != columns[k][:-1] for k in keys], axis=0)
        for start, end in pairwise([0, *(np.nonzero(changes)[0] + 1).tolist(), batch.num_rows]):
            if parts and any(parts[-1][k][-1] != columns[k][start] for k in keys):
                yield joined()
                parts = []
            parts.append({name: column[start:end] for name, column in columns.items()})
    if parts:
        yield joined()


def _column(rows: dict[str, Any], field: pa.Field) -> pa.Array:
    values = rows.get(field.name)
    if values is None:
        return pa.nulls(len(next(iter(rows.values()))), field.type)
    return values.cast(field.type) if isinstance(values, pa.Array) else pa.array(values, field.type, from_pandas=True)


def _fitted_together(fit: Together, keys: Sequence[str], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fitted(some: list[Columns]) -> pa.RecordBatch:
        columns = {name: np.concatenate([group[name] for group in some]) for name in some[0]}
        starts = np.cumsum([0, *(len(group[keys[0]]) for group in some[:-1])])
        parts = fit.fit(columns, starts)
        return pa.RecordBatch.from_arrays([pa.concat_arrays([_column(part, f) for part in parts]) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for group in whole_groups(batches, keys):
            some.append(group)
            size += len(group[keys[0]])
            if size >= TOGETHER_ROWS:
                yield fitted(some)
                some, size = [], 0
        if some:
            yield fitted(some)

    return run


def fitted_groups(fit: Callable[[Columns], dict[str, list]] | Together, keys: Sequence[str],
                  schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that replaces each group by the rows ``fit`` returns, as lists by column.

    All lists of a group are equally long; columns left out are null.
    """
    if isinstance(fit, Together):
        return _fitted_together(fit, keys, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {name: [] for name in schema.names}

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema)

        for group in whole_groups(batches, keys):
            rows = fit(group)
            size = len(next(iter(rows.values())))
            for name, values in out.items():
                values.extend(rows.get(name) or [None] * size)
            if len(out[schema.names[0]]) >= BATCH_ROWS:
                yield batch()
                out = {name: [] for name in schema.names}
        yield batch()

    return run
