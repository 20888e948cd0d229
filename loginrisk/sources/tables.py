"""Explicit schemas and readers for the service's tables.

Every reader selects columns by name with a fixed schema, so Parquet scans
prune the rest and a schema drift fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUTH_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_timestamp", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("auth_id", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("android_sum", T.IntegerType()),
    T.StructField("ios_sum", T.IntegerType()),
    T.StructField("source_host", T.StringType()),
])

PENDING_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("auth_id", T.StringType()),
    T.StructField("hour_of_timestamp", T.IntegerType()),
    T.StructField("phone_versions", T.StringType()),
    T.StructField("ios_sum", T.IntegerType()),
    T.StructField("android_sum", T.IntegerType()),
    T.StructField("is_denied", T.IntegerType()),
    T.StructField("session_duration", T.DoubleType()),
    T.StructField("location_or_ip", T.StringType()),
])

VERDICT_SCHEMA = T.StructType([
    T.StructField("verdict_id", T.LongType()),
    T.StructField("detector", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("auth_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("hour_of_timestamp", T.IntegerType()),
    T.StructField("session_duration", T.DoubleType()),
    T.StructField("is_denied", T.BooleanType()),
    T.StructField("ios_sum", T.IntegerType()),
    T.StructField("phone_versions", T.StringType()),
    T.StructField("location_or_ip", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

MODEL_STORE_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("detector", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("n_sessions", T.LongType()),
    T.StructField("fitted_at", T.TimestampNTZType()),
    T.StructField("config_fingerprint", T.StringType()),
])

MODEL_PARAMETERS_SCHEMA = T.StructType([
    T.StructField("parameter_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("path_norm", T.DoubleType()),
    T.StructField("path_offset", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("rho", T.DoubleType()),
    T.StructField("neighbours", T.IntegerType()),
])

MODEL_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("k_distance", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("path_length", T.DoubleType()),
])

MODEL_HOLDOUTS_SCHEMA = T.StructType([
    T.StructField("holdout_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("auth_id", T.StringType()),
])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("detector", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("threshold_second_check", T.DoubleType()),
    T.StructField("threshold_invalid", T.DoubleType()),
    T.StructField("min_samples", T.IntegerType()),
    T.StructField("config_fingerprint", T.StringType()),
])

SESSION_SCHEMA = T.StructType([
    T.StructField("auth_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("android_sum", T.IntegerType()),
    T.StructField("ios_sum", T.IntegerType()),
    T.StructField("is_denied", T.BooleanType()),
    T.StructField("is_approved", T.BooleanType()),
    T.StructField("location_or_ip", T.StringType()),
    T.StructField("phone_type", T.StringType()),
    T.StructField("phone_versions", T.StringType()),
    T.StructField("hour_of_timestamp", T.IntegerType()),
    T.StructField("session_duration", T.DoubleType()),
])


# Keeps quotes, backslashes, line breaks and outer spaces of the texts, and tells null from empty text.
CSV_FORMAT = {"escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing log text is CPU-heavy; a small file read as one or two splits
    would leave most cores idle. Large inputs already scan in many splits
    and are left alone, so no extra shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_auth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines, one row per shipped line."""
    return spread(_read(spark, table_path(data_dir, "auth_log_lines"), AUTH_LOG_SCHEMA))


def read_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """New login actions as delivered by the queue (redeliveries included)."""
    return _read(spark, table_path(data_dir, "pending_logins"), PENDING_SCHEMA)


def read_past_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored detector verdicts, stale reruns included."""
    return _read(spark, table_path(data_dir, "past_verdicts"), VERDICT_SCHEMA)


def read_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of stored per-user models."""
    return _read(spark, table_path(data_dir, "model_store"), MODEL_STORE_SCHEMA)


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector configuration: one row per detector and feature."""
    return _read(spark, table_path(data_dir, "detector_settings"), SETTINGS_SCHEMA)


def read_model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of stored models, one row per model and feature."""
    return _read(spark, table_path(data_dir, "model_parameters"), MODEL_PARAMETERS_SCHEMA)


def read_model_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that stored models consist of."""
    return _read(spark, table_path(data_dir, "model_points"), MODEL_POINTS_SCHEMA)


def read_model_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions that were set aside when each model was fitted."""
    return _read(spark, table_path(data_dir, "model_holdouts"), MODEL_HOLDOUTS_SCHEMA)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw log from CSV files with a header, as Spark writes them with ``CSV_FORMAT``.

    Columns are found by name, in whatever order the files have them, and
    ``@timestamp`` also names the timestamp. Unknown columns are left out and
    missing ones are null. Messages may hold line breaks, so a file is read by
    one task; export large logs as many files.
    """
    header = spark.read.options(header=True, **CSV_FORMAT).csv(path).columns
    names = ["log_timestamp" if name == "@timestamp" else name for name in header]
    types = {f.name: f.dataType for f in AUTH_LOG_SCHEMA.fields}
    schema = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])
    # Nothing between two commas is null; any other null value than the default leaves quoted empty texts alone.
    raw = spark.read.schema(schema).options(header=True, nullValue="\0", **CSV_FORMAT).csv(path)
    return raw.select(*(F.col(name) if name in names else F.lit(None).cast(kind).alias(name) for name, kind in types.items()))
