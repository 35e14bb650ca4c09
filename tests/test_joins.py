"""Tests that every lookup join strategy matches a plain join and that salting distributes hot keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from halfstar.operators import joins
from halfstar.operators.profiling import user_history
from halfstar.session import estimate_size_in_bytes, create_local_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 7, a sixth have a null key, and the rest are spread over 500 keys."""
    key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 6 == 1, None)
        .otherwise(col("id") % 500)
    )
    return spark.range(6000, numPartitions=12).withColumn("key", key)


@pytest.fixture
def table(spark):
    return create_local_dataframe(
        spark,
        [(key, f"entry {key}") for key in [None, *range(400)]],
        "key bigint, entry string",
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize(
    "limit, join",
    [("10m", "BroadcastHashJoin"), ("4k", "ShuffledHashJoin"), ("-1", "SortMergeJoin")],
)
def test_lookup_join_matches_plain_join(
    rows, table, broadcast_limit, how, null_matches, limit, join
):
    broadcast_limit(limit)
    join_condition = (
        rows.key.eqNullSafe(table.key) if null_matches else rows.key == table.key
    )
    result = joins.lookup_join(rows, "key", table, how=how, null_matches=null_matches)
    assert join in get_physical_plan(result)
    assert (joins.SALT_COL in get_physical_plan(result)) == (limit != "10m")
    assert_same_rows(result, rows.join(table, join_condition, how).drop(table.key))


def test_inaccurate_key_counts_do_not_change_join_result(
    spark, rows, table, no_broadcasts
):
    wrong_counts = create_local_dataframe(
        spark, [(8, 1000), (7, 1)], "key bigint, n bigint"
    )
    assert_same_rows(
        joins.lookup_join(rows, "key", table, counts=wrong_counts),
        joins.lookup_join(rows, "key", table),
    )


def test_joining_multiple_large_tables_shuffles_left_side_once(
    rows, table, no_broadcasts
):
    result = joins.lookup_join(
        rows, "key", table, table.withColumnRenamed("entry", "again")
    )
    shuffles = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange hashpartitioning(")[1:]
    )
    assert (
        sum(
            shuffle.startswith("key#") and joins.SALT_COL in shuffle.split(")")[0]
            for shuffle in shuffles
        )
        == 1
    )


def test_salting_keeps_groups_below_half_the_average_partition_size(rows):
    hot_keys = joins.find_hot_keys(joins.count_by_key(rows, "key"), "key")
    assert {row.key for row in hot_keys.collect()} == {7, None}
    max_size = (
        joins.with_salt(rows, hot_keys, "key")
        .groupBy("key", joins.SALT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_size < 6000 / 8 / 2


def test_salting_is_deterministic_when_retry_reorders_rows(rows):
    hot_keys = joins.find_hot_keys(joins.count_by_key(rows, "key"), "key")
    reordered = rows.sortWithinPartitions(desc("id"))
    assert_same_rows(
        joins.with_salt(reordered, hot_keys, "key"),
        joins.with_salt(rows, hot_keys, "key"),
    )


def test_prefilter_applies_only_to_large_lookup_table_with_small_input(
    spark, broadcast_limit
):
    broadcast_limit("1k")
    large_df = spark.range(10_000)
    small_df = spark.range(5, 8)
    assert (
        sorted(joins.prefilter_lookup_table(large_df, small_df, "id").collect())
        == small_df.collect()
    )
    assert joins.prefilter_lookup_table(large_df, large_df, "id") is large_df
    assert joins.prefilter_lookup_table(small_df, small_df, "id") is small_df


def test_user_history_does_not_shuffle_large_catalog(spark, stored, broadcast_limit):
    catalog = spark.range(1_000_000).select(
        col("id").alias("movie_id"), col("id").cast("string").alias("title")
    )
    broadcast_limit(estimate_size_in_bytes(stored.ratings) // 2)
    user_id = stored.ratings.filter("user_id > 1").first().user_id
    join_nodes = [
        line
        for line in get_physical_plan(
            user_history(stored.ratings, catalog, user_id)
        ).splitlines()
        if "Join" in line
    ]
    assert "BroadcastHashJoin" in join_nodes[-1] and "LeftSemi" in join_nodes[-1]


def test_hot_keys_are_cached_and_match_multi_column_detection(rows):
    counts = joins.count_by_key(rows, "key")
    hot_keys = joins.find_hot_keys(counts, "key")
    assert (
        joins.find_hot_keys(counts, "key") is hot_keys
        and joins.find_hot_keys(hot_keys, "key") is hot_keys
    )
    hot_keys_by_column = joins.find_hot_keys_by_column(rows, "id", "key")
    assert hot_keys_by_column["id"].isEmpty()
    assert_same_rows(hot_keys_by_column["key"], hot_keys)


def test_salting_is_unchanged_when_hot_keys_exceed_inline_limit(rows, monkeypatch):
    hot_keys = joins.find_hot_keys(joins.count_by_key(rows, "key"), "key")
    inline_result = joins.with_salt(rows, hot_keys, "key")
    monkeypatch.setattr(joins, "INLINE_KEYS", 1)
    assert_same_rows(joins.with_salt(rows, hot_keys, "key"), inline_result)


def test_repeated_lookup_does_not_reshuffle_left_side(rows, table, no_broadcasts):
    with joins.repeated_lookup(rows, "key", like=table) as look_up:
        result = look_up(table)
        assert_same_rows(result, joins.lookup_join(rows, "key", table))
        plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_salting_distributes_duplicate_rows(spark):
    duplicates = spark.range(6000, numPartitions=24).select(lit(7).alias("key"))
    salted = joins.with_salt(
        duplicates,
        joins.find_hot_keys(joins.count_by_key(duplicates, "key"), "key"),
        "key",
    )
    assert (
        salted.groupBy(joins.SALT_COL).count().agg(F.max("count")).first()[0]
        <= 6000 / 6
    )
