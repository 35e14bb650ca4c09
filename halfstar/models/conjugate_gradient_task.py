"""Executor-side matrix operations for :mod:`halfstar.models.conjugate_gradient`. This module is pickled by value."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# The low bits of an id are its position within its block, and the lowest of those its position within its segment.
POSITION_BITS = 33
SEGMENT_BITS = 8

_BATCHES_PER_CHUNK = 32


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``n`` id rows with the same ``blocks`` into one row, with their positions in ``places``. Skip null ids."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        ids = [
            column.fill_null(-1).to_numpy()
            for column in pa.Table.from_batches(chunk).columns
        ]
        blocks = {
            f"block{index}": column >> POSITION_BITS for index, column in enumerate(ids)
        }
        grouped = pa.table({**blocks, "row": np.arange(len(ids[0]))}).group_by(
            list(blocks), use_threads=False
        )
        for group in grouped.aggregate([("row", "list")])["row_list"]:
            row_indices = group.values.to_numpy()
            valid_ids = np.array(
                [column[row_indices] for column in ids if column[row_indices[0]] >= 0]
            )
            if len(valid_ids) > 1:
                positions = (
                    (valid_ids & (1 << POSITION_BITS) - 1).astype(np.int32).tobytes()
                )
                yield pa.record_batch(
                    {
                        "blocks": [valid_ids[:, 0] >> POSITION_BITS],
                        "places": [positions],
                        "n": [len(row_indices)],
                    }
                )


def multiply(terms: pa.Table, vector: pa.Table) -> pa.Table:
    """Compute the off-diagonal product ``from_others`` for one tile, given all vector segments of its blocks."""
    vector = vector.sort_by("segment")
    segment_values = vector["values"].combine_chunks()
    values = segment_values.flatten().to_numpy()
    offsets = segment_values.offsets.to_numpy()
    first_segments = (
        terms["blocks"][0].values.to_numpy() << POSITION_BITS - SEGMENT_BITS
    )
    block_starts = offsets[
        np.searchsorted(vector["segment"].to_numpy(), first_segments)
    ].astype(np.int64)
    sums = np.zeros(len(values))
    for packed, weight in zip(terms["places"], terms["weight"].to_numpy()):
        positions = (
            np.frombuffer(packed.as_buffer(), np.int32).reshape(len(block_starts), -1)
            + block_starts[:, None]
        )
        weighted_values = weight * values[positions]
        np.add.at(
            sums,
            positions.ravel(),
            (weighted_values.sum(axis=0) - weighted_values).ravel(),
        )
    return pa.table(
        {
            "segment": vector["segment"],
            "from_others": pa.ListArray.from_arrays(offsets, sums),
        }
    )
