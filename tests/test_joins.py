"""Tests for the joins that handle skewed keys and large rows."""

from pyspark.sql import functions as F

from pictrawl.operators import joins
from pictrawl.operators.joins import lookup_join, bloom_prefilter, sparse_lookup_join
from tests.support.compare import values
from tests.support.plans import get_executed_plan, get_query_plan

EXTREME_KEYS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**33, 2**63 - 1]


def test_bloom_prefilter_keeps_exactly_matching_keys_when_under_capacity(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in [*EXTREME_KEYS, None]], "id bigint"
    )
    df = spark.range(-1000, 1000).union(keys_df).distinct()
    assert values(bloom_prefilter(df, keys_df, F.col("id"))) == EXTREME_KEYS


def test_undersized_bloom_prefilter_has_false_positives_but_no_false_negatives(spark):
    session = spark.newSession()
    session.conf.set(joins.MAX_FILTER_BYTES_SETTING, "100")
    candidate_ids = set(
        values(
            bloom_prefilter(
                session.range(5000), session.range(0, 5000, 37), F.col("id")
            )
        )
    )
    assert set(range(0, 5000, 37)) < candidate_ids < set(range(5000))
    lookup_df = session.range(0, 5000, 37).withColumn("found", F.lit(True))
    joined_rows = values(sparse_lookup_join(session.range(5000), lookup_df, ["id"]))
    assert joined_rows == [(key, key % 37 == 0 or None) for key in range(5000)]


def test_bloom_prefilter_size_scales_with_key_count(spark):
    assert (
        200_000
        <= bloom_prefilter(
            spark.range(600_000), spark.range(200_000), F.col("id")
        ).count()
        < 201_000
    )


def test_sparse_lookup_join_does_not_rehash_key_per_probe(spark):
    df = spark.range(100).select(F.hex("id").alias("key"))
    joined_df = sparse_lookup_join(
        df, spark.createDataFrame([("A", 1)], "key string, n int"), ["key"]
    )
    assert (
        get_query_plan(joined_df).count("hex(") == 2
        and get_query_plan(joined_df).count("xxhash64(key") < 10
    )
    assert (
        values(joined_df.filter("n = 1"), "key") == ["A"] and joined_df.count() == 100
    )


def test_lookup_join_allows_skew_split_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    skewed_df = session.range(50_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 100 = 0, id, 1)")
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(joined_df)
