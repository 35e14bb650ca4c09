"""Two-pass external shuffle into shards of equal row counts, using only built-in functions.

The first pass partitions the documents by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus
(Rao 1961, Sandelius 1962), which is split into shards. Documents cross the network once, and there is no global sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    call_function,
    coalesce,
    col,
    element_at,
    floor,
    get,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.buckets import bucket_documents
from halfstar.llm.expressions import let
from halfstar.sources.output import OutputFolder

BUCKET_BYTES = 16 << 20
# Ensures enough parallelism on a small corpus.
MIN_BUCKETS = 512
_BUCKETS_PER_RANGE = 4096


def assign_shards(
    docs: DataFrame, n_shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the documents and add ``shard`` and ``slot`` (position within the shard), both contiguous from 0.

    Shard row counts differ by at most one. The same documents, seed and bucket size give the same order on any
    cluster. Each output partition is sorted by shard and slot.

    Every row gets its own slot, including duplicates and rows with a null id or a null, empty or very long text. Rows
    with the same id and text are ordered arbitrarily. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    buckets = bucket_documents(docs, bucket_bytes, seed, MIN_BUCKETS)
    n_rows = buckets.sizes.agg(F.sum("n")).first()[0] or 1

    permutation = fisher_yates(col("n").cast("int"), xxhash64(lit(seed), "bucket"))
    bucket_permutations = _with_offsets(buckets.sizes).select(
        "bucket", "offset", permutation.alias("places")
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("draw", "record.doc_id")
    )
    numbered_rows = buckets.rows.withColumn("arrival", row_number).join(
        bucket_permutations.hint("merge"), "bucket"
    )

    position = col("offset") + element_at("places", col("arrival"))
    shard = _integer_divide(position * n_shards, n_rows)
    slot = position - _integer_divide(shard * n_rows + (n_shards - 1), n_shards)
    passthrough_cols = [
        col("record")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    sharded = numbered_rows.select(
        *passthrough_cols, shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return sharded.sortWithinPartitions("shard", "slot")


def write_shards(
    docs: DataFrame, output: OutputFolder, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`assign_shards` to the ``shards`` table, partitioned by shard, and read it back."""
    return output.table(
        "shards", lambda: assign_shards(docs, n_shards, seed), partition_by=["shard"]
    )


def swap_target(step: Column, seed: Column) -> Column:
    """Return the index in ``[0, step]`` that the Fisher-Yates shuffle swaps with index ``step``."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(n: Column, seed: Column) -> Column:
    """Return the final position of each of ``n`` items after swapping each index from 0 to n - 1 with its target.

    Spark arrays are immutable, so the swaps are resolved by pointer jumping instead, in O(n log n). An item first moves
    to its step's target. The next step with the same target moves it to that step's own index, where it stays until a
    later step targets that index, and so on.
    """
    steps = sequence(lit(0), n - 1)
    target_visits = transform(
        steps, lambda step: _pack_visit(swap_target(step, seed), step)
    )
    source_visits = transform(steps, lambda step: _pack_visit(step, step))
    visits = sort_array(array_union(target_visits, source_visits))

    def resolve_positions(linked_visits: Column) -> Column:
        targets = sort_array(
            F.filter(
                linked_visits,
                lambda visit: visit.place == swap_target(visit.step, seed),
            )
        )
        sources = F.filter(linked_visits, lambda visit: visit.place == visit.step)
        pointers = transform(
            sources, lambda visit: coalesce(visit.next_step, visit.place)
        )
        rounds = sequence(lit(0), floor(log2(n)).cast("int"))
        final_positions = aggregate(
            rounds,
            pointers,
            lambda acc, _: transform(acc, lambda pointer: acc[pointer]),
        )
        return let(
            final_positions,
            lambda final: transform(
                targets, lambda visit: coalesce(final[visit.next_step], visit.place)
            ),
        )

    return let(let(visits, _with_next_steps), resolve_positions)


def _pack_visit(position: Column, step: Column) -> Column:
    """Pack a visit (a step accessing a position) into a single long that sorts by position, then by step."""
    return shiftleft(position.cast("long"), 32) + step


def _with_next_steps(visits: Column) -> Column:
    """Unpack sorted visits into ``step``, ``place`` and the ``next_step`` that accesses the same position, if any."""

    def unpack(visit: Column) -> tuple[Column, Column]:
        return shiftright(visit, 32).cast("int"), visit.bitwiseAND(2**32 - 1).cast(
            "int"
        )

    def to_struct(visit: Column, index: Column) -> Column:
        (position, step), (next_position, next_step) = unpack(visit), unpack(
            get(visits, index + 1)
        )
        successor = when(next_position == position, next_step)
        return struct(
            step.alias("step"), position.alias("place"), successor.alias("next_step")
        )

    return transform(visits, to_struct)


def _with_offsets(sizes: DataFrame) -> DataFrame:
    """Add each bucket's starting row ``offset``, using a two-level prefix sum: within bucket ranges and across them."""
    sizes_with_range = sizes.withColumn(
        "range", _integer_divide(col("bucket"), _BUCKETS_PER_RANGE)
    )
    range_totals = sizes_with_range.groupBy("range").agg(F.sum("n").alias("n"))
    range_starts = range_totals.select(
        "range", (F.sum("n").over(Window.orderBy("range")) - col("n")).alias("start")
    )
    local_offset = F.sum("n").over(Window.partitionBy("range").orderBy("bucket")) - col(
        "n"
    )
    offsets = sizes_with_range.join(range_starts, "range").select(
        "bucket", "n", (col("start") + local_offset).alias("offset")
    )
    return offsets.repartition("bucket")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
