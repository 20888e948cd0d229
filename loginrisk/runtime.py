"""Where jobs keep the tables they write.

Jobs write their outputs (sessions, quarantine, model and verdict stores)
under the shared folder that the cluster names in ``spark.checkpoint.dir``.
Writing a table and reading it back also cuts the lineage, so a lost
executor only recomputes from the last written table.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .functions import groups


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which the session must name."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/loginrisk/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Pandas-function stages run this package's code on executors; the
    package is zipped on the driver and distributed with ``addPyFile``,
    the same as passing it with ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    root = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="loginrisk-code-")) / "loginrisk.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for f in root.rglob("*.py"):
            z.write(f, Path("loginrisk") / f.relative_to(root))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used where one intermediate result feeds several branches of a plan
    (fitted models, model inputs), so it is neither recomputed per branch
    nor lost with an executor.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the configured shuffle partition count.

    Model fitting runs Python per group; adaptive execution would merge a
    small input into one partition and so one task. An explicit partition
    count is kept, and the following grouping on the same keys reuses it.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def fit_groups(df: DataFrame, keys: list[str], order: list[str], fit: Callable[[groups.Columns], dict[str, list]],
               schema: T.StructType | str) -> DataFrame:
    """Replace each group of ``df`` by the rows that ``fit`` makes of its columns, sorted by ``order`` with nulls last."""
    ship_package(df.sparkSession)
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    by = [*keys, *(F.col(c).asc_nulls_last() for c in order)]
    return spread_groups(df, *keys).sortWithinPartitions(*by).mapInArrow(
        groups.fitted_groups(fit, keys, to_arrow_schema(schema)), schema)
