"""Skew-tolerant lookup joins against tables that have one row per key.

Catalogs and effect tables grow with the data, so they are broadcast only after a size check. Larger tables use a
shuffle join in which every hot key, such as a shared guest account, is salted across many tasks. Rows that are joined
to large tables on two keys in turn can be :func:`tiled`, so that they are shuffled only once.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import product
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from halfstar.session import (
    cached,
    estimate_size_in_bytes,
    materialize_small_table,
    get_shuffle_partitions,
    with_setting,
)

# As fractions of an average shuffle partition: the row count above which a key is hot, and the size of a salt bucket.
HOT_KEY_THRESHOLD = 1 / 4
SALT_BUCKET_SIZE = 1 / 32

# Hash buckets per shuffle partition for hot key detection; enough to keep a typical bucket well below the threshold.
BUCKETS_PER_PARTITION = 32

# Maximum number of hot keys to inline in the query plan, which avoids a broadcast job.
INLINE_KEYS = 16

# Per-task memory budget for one band of a lookup table, and the per-entry overhead on top of its numeric values.
BAND_BYTES = 256 << 20
ENTRY_BYTES = 100

# Maximum ratio of the largest tile size to the average tile size.
MAX_TILE_SKEW = 3

# Minimum fraction of the cores that a pass over the tiles should keep busy.
MIN_CORE_UTILIZATION = 0.85

NUM_SALTS_COL = "_pieces"
SALT_COL = "_salt"
TILE_COL = "_tile"

_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, DataFrame]] = (
    WeakKeyDictionary()
)


def fits_broadcast(table: DataFrame, num_partitions: int = 1) -> bool:
    """Whether the table, or one of ``parts`` equal parts of it, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_in_bytes(table)
        <= num_partitions * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def count_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count ``n`` for each value of ``key``."""
    return rows.groupBy(key).agg(count("*").alias("n"))


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the keys whose row count ``n`` is too large for one task, with their salt count in ``NUM_SALTS_COL``.

    For any input, there are fewer than ``1 / HOT_KEY_THRESHOLD`` hot keys per shuffle partition, so the result is safe
    to broadcast. It is computed eagerly, because both sides of a join must agree on it, and cached per ``counts``
    object. If ``counts`` is already a hot key table, it is returned unchanged.
    """
    if NUM_SALTS_COL in counts.columns:
        return counts
    hot_keys_by_column = _hot_keys_cache.setdefault(counts, {})
    if key not in hot_keys_by_column:
        hot_keys_by_column[key] = materialize_small_table(
            _filter_hot_keys(counts, counts.agg(F.sum("n")).scalar(), key)
        )
    return hot_keys_by_column[key]


def find_hot_keys_by_column(rows: DataFrame, *keys: str) -> dict[str, DataFrame]:
    """Find the hot keys of several columns of the same type in two scans. See :func:`find_hot_keys`.

    A hot key always falls in a hot hash bucket. Buckets are therefore counted first, and then only the keys in the hot
    buckets, which avoids shuffling a count for every key.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_values = rows.select(posexplode(array(*keys)).alias("column_no", "value"))
    bucket = pmod(xxhash64("value"), lit(BUCKETS_PER_PARTITION * num_partitions)) * len(
        keys
    ) + col("column_no")
    bucket_sizes = dict(key_values.groupBy(bucket).count().collect())
    total = max(sum(bucket_sizes.values()) // len(keys), 1)
    candidates = key_values.filter(
        bucket.isin(
            [
                bucket_id
                for bucket_id, n in bucket_sizes.items()
                if n / total * num_partitions > HOT_KEY_THRESHOLD
            ]
        )
    )
    counts = candidates.groupBy("column_no", "value").agg(count("*").alias("n"))
    hot_keys = materialize_small_table(
        _filter_hot_keys(counts, lit(total), "column_no", "value")
    )
    return {
        key: hot_keys.filter(col("column_no") == i)
        .drop("column_no")
        .toDF(key, NUM_SALTS_COL)
        for i, key in enumerate(keys)
    }


def _filter_hot_keys(counts: DataFrame, total: Column, *keys: str) -> DataFrame:
    size_in_partitions = col("n") / total * get_shuffle_partitions(counts.sparkSession)
    hot_key_sizes = counts.select(*keys, size_in_partitions.alias("size")).filter(
        col("size") > HOT_KEY_THRESHOLD
    )
    return hot_key_sizes.select(
        *keys, ceil(col("size") / SALT_BUCKET_SIZE).cast("int").alias(NUM_SALTS_COL)
    )


def lookup_join(
    rows: DataFrame,
    key: str,
    *tables: DataFrame,
    how: str = "left",
    counts: DataFrame | None = None,
    null_matches: bool = False,
) -> DataFrame:
    """Join ``rows`` to lookup ``tables``, each of which has at most one row per ``key``.

    All tables that are too large to broadcast share one salted shuffle of ``rows``, unless ``rows`` is :func:`tiled`.

    Args:
        how: ``left`` keeps unmatched rows, ``inner`` drops them.
        counts: Precomputed row counts ``n`` per key, or the hot keys, to avoid counting again.
            This only affects salting and cannot change the result.
        null_matches: Whether to use null-safe equality, so that null join keys match.
    """
    small_tables, large_tables = [], []
    for table in tables:
        (small_tables if fits_broadcast(table) else large_tables).append(table)

    if (
        TILE_COL in rows.columns
        and key in rows.schema[TILE_COL].metadata["keys"]
        and not null_matches
    ):
        for table in large_tables:
            rows = _equi_join(
                rows, _replicate_to_tiles(table, rows, key), [key, TILE_COL], how, False
            )
    elif large_tables:
        hot_keys = find_hot_keys(
            count_by_key(rows, key) if counts is None else counts, key
        )
        rows = with_salt(rows, hot_keys, key)
        for table in large_tables:
            rows = _equi_join(
                rows,
                _replicate_hot_keys(table, hot_keys, key),
                [key, SALT_COL],
                how,
                null_matches,
            )
        rows = rows.drop(SALT_COL)
    for table in small_tables:
        rows = broadcast_lookup_join(rows, key, table, how, null_matches)
    return rows


def broadcast_lookup_join(
    rows: DataFrame,
    key: str,
    table: DataFrame,
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Like :func:`lookup_join`, but always broadcast. The table's size must be bounded regardless of data volume."""
    return _equi_join(rows, broadcast(table), [key], how, null_matches)


def prefilter_lookup_table(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Semi-join a large table to the ``keys`` of ``rows`` if ``rows`` is small; otherwise return the table unchanged.

    A micro-batch, a small delivery or one user's history then costs a scan of the table instead of a shuffle. Spark's
    size estimate ignores filters, so rows filtered from a large table must be materialized to be recognized as small.
    """
    if fits_broadcast(table) or not fits_broadcast(rows):
        return table
    return table.join(broadcast(rows.select(*keys).distinct()), list(keys), "left_semi")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive lookup tables, each with the keys and width of ``like``.

    If the tables are too large to broadcast, ``rows`` is shuffled, sorted and cached once, so that each join shuffles
    only the lookup table.
    """
    if fits_broadcast(like):
        yield lambda table: broadcast_lookup_join(rows, key, table)
        return
    hot_keys = find_hot_keys(count_by_key(rows, key), key)
    salted = with_salt(rows, hot_keys, key).repartition(
        get_shuffle_partitions(rows.sparkSession), key, SALT_COL
    )
    with cached(salted.sortWithinPartitions(key, SALT_COL)) as cached_rows:
        cached_rows.count()
        yield lambda table: _equi_join(
            cached_rows,
            _replicate_hot_keys(table, hot_keys, key),
            [key, SALT_COL],
            "left",
            False,
        ).drop(SALT_COL)


@contextmanager
def tiled(
    rows: DataFrame, keys: Sequence[str], width: int = 1, ordered: bool = False
) -> Iterator[DataFrame]:
    """Partition and cache ``rows`` so that a :func:`lookup_join` on either of two ``keys`` does not reshuffle them.

    Each key is hashed into bands, and each pair of bands forms one partition (a tile). Its id is stored in
    ``TILE_COL``, which must not be dropped. Lookup rows are replicated to the tiles of their key's band, and an
    aggregation by key emits one partial row from each of those tiles. This spreads a hot key across a band.

    ``rows`` is yielded unchanged if the tables can be broadcast, if their replicated entries would outnumber the rows,
    or if the tiles would be skewed. Results are the same either way.

    Args:
        width: Approximate number of numeric values per key in the lookup tables.
        ordered: Whether to sort each tile by the first key. This pays off over many passes: joins and aggregations on
            that key get better CPU cache locality, and the joined columns compress well in a later shuffle.
    """
    grid = (
        None
        if TILE_COL in rows.columns or fits_broadcast(rows)
        else _plan_tile_grid(rows, keys, width)
    )
    if grid is None:
        yield rows
        return
    partitioned = rows.select(
        "*", _tile(keys, grid["bands"]).alias(TILE_COL, metadata=grid)
    )
    partitioned = partitioned.repartitionById(math.prod(grid["bands"]), TILE_COL)
    tiled_rows = partitioned.sortWithinPartitions(keys[0]) if ordered else partitioned
    with ExitStack() as stack:
        # Trying columnar encodings on id columns takes longer than the shuffle. Disk blocks are compressed anyway.
        with with_setting(rows.sparkSession, _CACHE_COMPRESSION_CONF, "false"):
            stack.enter_context(cached(tiled_rows, StorageLevel.DISK_ONLY)).count()
        yield tiled_rows


def tile_columns(rows: DataFrame) -> list[str]:
    """Return the columns that a projection must keep to preserve :func:`tiled` partitioning."""
    return [TILE_COL] if TILE_COL in rows.columns else []


def _plan_tile_grid(rows: DataFrame, keys: Sequence[str], width: int) -> dict | None:
    """Return the grid's ``keys``, ``bands`` per key and band ``capacity`` in keys, or None if tiling would not help."""
    spark = rows.sparkSession
    num_rows, *distinct_counts = rows.agg(
        count("*"), *map(approx_count_distinct, keys)
    ).first()
    per_band = BAND_BYTES // (ENTRY_BYTES + 8 * width)
    bands = choose_band_counts(
        distinct_counts, per_band, spark.sparkContext.defaultParallelism
    )
    is_broadcastable = (
        max(distinct_counts) * 8 * (width + 1)
        <= spark._jconf.autoBroadcastJoinThreshold()
    )
    if (
        is_broadcastable
        or _count_replicated_entries(distinct_counts, bands) >= num_rows
    ):
        return None
    max_tile_size = (
        rows.groupBy(_tile(keys, bands)).count().agg(F.max("count")).first()[0]
    )
    is_balanced = max_tile_size * math.prod(bands) <= MAX_TILE_SKEW * num_rows
    return (
        {"keys": list(keys), "bands": list(bands), "capacity": 2 * per_band}
        if is_balanced
        else None
    )


def choose_band_counts(
    distinct_counts: Sequence[int], per_band: int, cores: int
) -> tuple[int, int]:
    """Choose the number of bands for each of two keys, with at most ``per_band`` distinct values per band.

    The tiles should fill whole task waves, since just one more tile than there are cores doubles the time of a pass.
    Among such grids, the one that replicates the fewest lookup entries is chosen.
    """

    def grid_cost(bands: tuple[int, int]) -> tuple[bool, int]:
        waves = math.prod(bands) / cores
        return waves < MIN_CORE_UTILIZATION * math.ceil(
            waves
        ), _count_replicated_entries(distinct_counts, bands)

    min_bands = [max(math.ceil(n / per_band), 2) for n in distinct_counts]
    return min(
        product(*(range(n, n + math.isqrt(cores) + 2) for n in min_bands)),
        key=grid_cost,
    )


def _count_replicated_entries(
    distinct_counts: Sequence[int], bands: Sequence[int]
) -> int:
    return distinct_counts[0] * bands[1] + distinct_counts[1] * bands[0]


def _band_index(key: Column | str, num_bands: int) -> Column:
    return pmod(xxhash64(key), lit(num_bands)).cast("int")


def _tile(keys: Sequence[str], bands: Sequence[int]) -> Column:
    return _band_index(keys[0], bands[0]) * bands[1] + _band_index(keys[1], bands[1])


def _replicate_to_tiles(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Replicate each lookup row to every tile of ``rows`` that can contain its key."""
    grid = rows.schema[TILE_COL].metadata
    is_first_key = key == grid["keys"][0]
    key_bands, other_bands = grid["bands"] if is_first_key else reversed(grid["bands"])
    band = _band_index(col(key).try_cast(rows.schema[key].dataType), key_bands)
    first_tile, stride = (band * other_bands, 1) if is_first_key else (band, key_bands)
    replicated = table.withColumn(
        TILE_COL,
        explode(
            sequence(first_tile, first_tile + (other_bands - 1) * stride, lit(stride))
        ),
    )
    join_hint = (
        "shuffle_hash" if table.count() <= key_bands * grid["capacity"] else "merge"
    )
    return replicated.repartitionById(key_bands * other_bands, TILE_COL).hint(join_hint)


def with_salt(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add ``SALT_COL``, which distributes the rows of each hot key across its salt buckets and is 0 for other keys.

    Hashing the partition id separates exact duplicates. Unlike a random number, the partition id and the integer
    columns stay the same when a failed task is rerun, so a retry cannot drop or duplicate rows.
    """
    integer_cols = [
        name for name, data_type in rows.dtypes if data_type in ("int", "bigint")
    ]
    salt = coalesce(
        pmod(F.hash(spark_partition_id(), *integer_cols), NUM_SALTS_COL), lit(0)
    )
    return (
        _with_num_salts(rows, hot_keys, key)
        .withColumn(SALT_COL, salt)
        .drop(NUM_SALTS_COL)
    )


def _with_num_salts(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add ``NUM_SALTS_COL``: the salt count for hot keys, null for other keys."""
    hot_key_rows = hot_keys.head(INLINE_KEYS + 1)
    if len(hot_key_rows) > INLINE_KEYS:
        return broadcast_lookup_join(rows, key, hot_keys, null_matches=True)
    cases = [
        when(col(key).eqNullSafe(value), num_salts) for value, num_salts in hot_key_rows
    ]
    return rows.withColumn(NUM_SALTS_COL, coalesce(*cases, lit(None).cast("int")))


def _replicate_hot_keys(table: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Replicate the lookup row of each hot key once per salt value."""
    salts = explode(sequence(lit(0), coalesce(NUM_SALTS_COL, lit(1)) - 1))
    salted = (
        _with_num_salts(table, hot_keys, key)
        .withColumn(SALT_COL, salts)
        .drop(NUM_SALTS_COL)
    )
    # If each partition of the table fits in a hash map, use a shuffle hash join to avoid sorting the rows.
    return (
        salted.hint("shuffle_hash")
        if fits_broadcast(table, get_shuffle_partitions(table.sparkSession))
        else salted
    )


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_matches: bool
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left side's column order."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_matches else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
