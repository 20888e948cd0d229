"""Users with a large share of all rows are spread over tasks, with unchanged results."""

import pytest
from pyspark.sql import functions as F

from loginrisk.operators import features as fx
from loginrisk.operators import ordering
from loginrisk.operators.busy import join_users


@pytest.fixture
def without_help(spark):
    """Neither broadcast nor adaptive execution hides where rows go."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_busy_users_rows_are_joined_by_many_tasks(spark, without_help):
    user = F.when(F.col("id") < 7000, "busy").otherwise(F.concat(F.lit("u"), F.col("id") % 900))
    rows = spark.range(10000).select(F.col("id").cast("string").alias("auth_id"), user.alias("user_id"))
    users = rows.groupBy("user_id").agg(F.count("*").alias("_n")).filter("_n >= 4")
    joined = join_users(rows, users).withColumn("task", F.spark_partition_id())
    found = joined.collect()
    expected = rows.join(users, "user_id").collect()
    assert sorted((r.auth_id, r.user_id, r._n) for r in found) == sorted((r.auth_id, r.user_id, r._n) for r in expected)
    tasks = [r.task for r in found if r.user_id == "busy"]
    assert max(tasks.count(t) for t in set(tasks)) < 7000 / 4
    assert join_users(rows, users.limit(0)).count() == 0


def test_texts_with_a_common_prefix_are_ranked_in_many_buckets(spark):
    texts = spark.range(3000).select(F.lit("u").alias("user_id"), F.format_string("10.20.30.40 and more %05d", F.col("id")).alias("text"))
    bucketed = ordering.text_bucket(texts.union(spark.createDataFrame([("v", "x")], texts.schema)), ["user_id"], "text", pieces=20, min_rows=100)
    assert 5 < bucketed.filter("user_id = 'u'").select("_vb").distinct().count() < 60
    ranked = ordering.positions(bucketed, ["user_id"], ["text"], F.col("_vb")).filter("user_id = 'u'").collect()
    assert all(r.position == int(r.text[-5:]) + 1 for r in ranked)


def test_busy_account_is_encoded_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(fx, "SLICE_ACTIONS", 10)
    actions = spark.range(400).selectExpr(
        "id AS action_id", "'busy' AS user_id", "1 AS hour_of_timestamp", "concat('p', id % 5) AS phone_versions", "1 AS ios_sum",
        "0 AS android_sum", "0 AS is_denied", "2.0D AS session_duration", "'x' AS location_or_ip")
    scalers = spark.range(5).selectExpr("'busy' AS user_id", "'phone_versions' AS feature", "concat('p', id) AS category",
                                        "0.2D AS mean", "0.4D AS scale")
    encoded = fx.encode_actions(actions, scalers)
    rows = encoded.collect()
    assert len({(r["action_id"], r["category"]) for r in rows}) == len(rows) == 2000
    assert all(r["z"] == pytest.approx(2.0 if r["category"] == f"p{r['action_id'] % 5}" else -0.5) for r in rows)
    tasks = encoded.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 1000
