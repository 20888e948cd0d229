"""Stored models laid out by user, so that a small batch of logins reads a small part of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import runtime

#: A folder holds about this many points. More than ``MOST_FOLDERS`` would make listing them slow, so those grow instead.
FOLDER_POINTS, MOST_FOLDERS = 100_000, 4096


class ModelsByUser:
    """A copy of the usable models under ``root``, in one folder for each share of the users.

    Made once when a stream starts. ``models`` has ``detector``, ``user_id``
    and ``store_id``; parameters and points of other models are left out.
    """

    def __init__(self, root: str, models: DataFrame, parameters: DataFrame, points: DataFrame, folder_points: int = FOLDER_POINTS):
        self.folders = min(1 + points.count() // folder_points, MOST_FOLDERS)
        models = runtime.materialize(models.withColumn("folder", self._folder(F.col("user_id"))))
        place = models.select("store_id", "folder")
        tables = (models, parameters.join(place, "store_id"), points.join(place, "store_id"))
        self._tables = [self._write(table, f"{root}/{name}") for name, table in zip(("models", "parameters", "points"), tables)]

    def _folder(self, user: Column) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(self.folders)).cast("int")

    @staticmethod
    def _write(table: DataFrame, path: str) -> DataFrame:
        # Rebalancing gives a folder one file, and several if a busy account fills it.
        table.hint("rebalance", "folder").write.partitionBy("folder").parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    def of(self, logins: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Models, parameters and points from the folders of the logins' users; no other folder is read."""
        wanted = [row[0] for row in logins.select(self._folder(F.col("user_id"))).distinct().collect()]
        models, parameters, points = (table.filter(F.col("folder").isin(wanted)).drop("folder") for table in self._tables)
        return models, parameters, points
