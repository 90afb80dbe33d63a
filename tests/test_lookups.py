"""Test that lookup joins spread hot keys across partitions without dropping or duplicating rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from clustercost.models import effects
from clustercost.operators import lookups
from clustercost.session import default_settings
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Yield skewed rows (a third have key 7) and a lookup table, using 32 shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(3000).selectExpr("id", "IF(id % 3 = 0, 7, nullif(id, 1)) AS key")
    lookup = session.range(2500).selectExpr("CAST(id AS int) AS key", "-id AS value")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(session, settings):
        yield df, lookup


def test_detects_only_hot_keys(skewed):
    df, _ = skewed
    assert len(lookups.find_hot_keys(df, ["key"])) == 1
    assert (
        lookups.find_hot_keys(df, ["id"])
        == lookups.find_hot_keys(df.limit(0), ["key"])
        == []
    )


def test_large_lookup_uses_salted_join(skewed, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    df, lookup = skewed
    joined = lookups.join_lookup(df, lookup, ["key"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert_same_rows(joined, collect_rows(df.join(lookup, "key")))
    assert (
        max(
            size
            for _, size in collect_rows(joined.groupBy(spark_partition_id()).count())
        )
        < 300
    )


def test_small_lookup_uses_broadcast_join(skewed):
    df, lookup = skewed
    joined = lookups.join_lookup(df, lookup, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert_same_rows(joined, collect_rows(df.join(lookup, "key")))


def test_large_model_uses_salted_join_and_preserves_scores(
    spark, tmp_path, monkeypatch
):
    df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, NULL, id % 50) AS user_name")
    user_effects = [effects.Effect("user", ("user_name",), 1)]
    effects.fit_effects(df.filter("id < 40"), col("id"), user_effects, str(tmp_path))
    expected = collect_rows(effects.with_score(df, user_effects, str(tmp_path)))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    scored = effects.with_score(df, user_effects, str(tmp_path))
    assert "_salt" in get_physical_plan(scored)
    assert_same_rows(scored, expected)
