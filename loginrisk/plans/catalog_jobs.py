"""Jobs over the model catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog
from ..sources import tables
from .inputs import sessions


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.eligible_users(sessions(spark, data_dir), tables.read_settings(spark, data_dir))


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load_models(tables.read_model_store(spark, data_dir), tables.read_settings(spark, data_dir),
                               sessions(spark, data_dir))


def models_to_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.models_to_refit(tables.read_model_store(spark, data_dir), tables.read_settings(spark, data_dir),
                                   sessions(spark, data_dir))


def evaluate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.evaluate_incremental(tables.read_past_verdicts(spark, data_dir),
                                        tables.read_model_store(spark, data_dir),
                                        tables.read_settings(spark, data_dir), sessions(spark, data_dir))
