"""Near-duplicate vectors: random hyperplanes propose pairs, exact cosines decide.

Each of several tables hashes a vector by the sides of random hyperplanes on
which it lies. Vectors with one label that share a table's bucket are compared
in double precision. Equal vectors are compared once, as a class with a count,
and a pair that meets in several tables counts in the first of them. With the
default 20 tables of 16 planes, two vectors with cosine 0.98 meet with a
probability of 0.9998, and closer ones more surely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.buckets import Forest, crowded, map_tiles, tiles
from loginrisk.llm.components import connected_components
from loginrisk.runtime import run_dir, ship_package, write_table

MIN_COSINE = 0.98
TABLES, PLANES = 20, 16
_BLOCK = 2048


def _matrix(column) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _signatures(classes: DataFrame, tables: int, planes: int, seed: int) -> DataFrame:
    ship_package(classes.sparkSession)

    def run(batches):
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                normals = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * planes))
                sides = (_matrix(part.column("vector")) @ normals > 0).reshape(-1, tables, planes)
                marks = sides @ (1 << np.arange(planes))
                marks = pa.ListArray.from_arrays(pa.array(np.arange(0, marks.size + 1, tables, dtype=np.int32)),
                                                 pa.array(marks.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, marks], names=[*part.schema.names, "marks"])

    schema = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(run, schema + ", marks array<int>")


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = MIN_COSINE, tables: int = TABLES,
                    planes: int = PLANES, seed: int = 0) -> DataFrame:
    """One row per vector: its id, ``n_links`` to other vectors and ``component_id``, the smallest id reachable.

    A vector links with nothing if it or its label is null, if it is empty or
    zero, or if a component is null, infinite or not a number. Vectors of
    different lengths never link. Repeated rows link with one another.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    equal = (rows.filter(usable).groupBy("label", "vector")
             .agg(F.min("id").alias("item"), F.count("*").alias("copies")))
    classes = write_table(_signatures(equal, tables, planes, seed), run_dir(spark, "vector-classes"))

    bucket = F.xxhash64("label", F.size("vector"), "table", "mark")
    members = (classes.select("item", "label", "vector", F.posexplode("marks").alias("table", "mark"))
               .select("item", "table", bucket.alias("bucket")))
    full = crowded(members, "vector-buckets", classes.count() * tables // 2).join(classes.select("item", "label", "vector", "copies", "marks"), "item")

    def compare(tile: pa.Table) -> pa.RecordBatch | None:
        groups = list(zip(tile.column("table").to_pylist(), tile.column("label").to_pylist(),
                          map(len, tile.column("vector").to_pylist())))
        out = [compare_alike(tile.filter(pa.array([g == group for g in groups]))) for group in set(groups)]
        out = [x for x in out if x is not None]
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if out else None

    def compare_alike(tile: pa.Table) -> pa.RecordBatch | None:
        items, table = tile.column("item").to_pylist(), tile.column("table")[0].as_py()
        own, copies = tile.column("own").to_numpy(), tile.column("copies").to_numpy()
        low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
        marks, unit = np.array(tile.column("marks").to_pylist()), _matrix(tile.column("vector"))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        forest, links = Forest(len(items)), np.zeros(len(items), np.int64)
        for start in range(0, len(left), 512):
            rows = left[start:start + 512]
            i, j = np.nonzero(unit[rows] @ unit[right].T >= min_cosine)
            i, j = rows[i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            first = ~(marks[i, :table] == marks[j, :table]).any(axis=1)
            i, j = i[first], j[first]
            links += np.bincount(i, copies[j], len(items)).astype(np.int64)
            links += np.bincount(j, copies[i], len(items)).astype(np.int64)
            for x, y in zip(i.tolist(), j.tolist()):
                forest.unite(x, y)
        touched = np.flatnonzero(links).tolist()
        if not touched:
            return None
        # A row is either a count of links (b is null) or a link that joins two components.
        a = [items[i] for i in touched] + [items[i] for i, _ in forest.links]
        b = [None] * len(touched) + [items[j] for _, j in forest.links]
        n = [int(links[i]) for i in touched] + [0] * len(forest.links)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())],
                                          names=["a", "b", "n"])

    found = write_table(map_tiles(tiles(full, _BLOCK), "a bigint, b bigint, n bigint", compare), run_dir(spark, "vector-links"))
    counts = found.filter("b IS NULL").groupBy(F.col("a").alias("item")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.filter("b IS NOT NULL").select("a", "b"))
    named = write_table(
        classes.select("item", "label", "vector", "copies").join(counts, "item", "left")
        .join(groups, F.col("item") == F.col("node"), "left")
        .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "item").alias("component_id")), run_dir(spark, "vector-groups"))
    linked = (rows.filter(usable).join(named, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")))
              .select("id", "n_links", "component_id"))
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long"), F.col("id"))
    return linked.union(alone).withColumnRenamed("id", id_col)
