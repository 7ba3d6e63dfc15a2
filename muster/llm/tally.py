"""Corpus-wide count aggregation for document groups that each need the totals of their own keys.

Each key identifies a counter, and groups emit their partial counts as one array per hash bucket. A group
receives totals only for the keys it submitted, so no global key table is broadcast, and even a hot key
costs only one entry per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from muster.llm.arrays import list_array, flatten_lists, mix64, run_lengths, run_starts


def tally_schema(*counters: str) -> str:
    """Return the DDL schema of the rows produced by `submit`."""
    return ", ".join(
        [
            "group long, bucket long, keys array<long>",
            *[f"{name} array<long>" for name in counters],
        ]
    )


def _pack_by_partition(
    partition_col: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = run_starts(partition_ids[order])
    offsets = np.append(starts, len(order))
    return {
        partition_col: partition_ids[order[starts]],
        **{
            name: list_array(values[order], offsets) for name, values in columns.items()
        },
    }


def submit(
    group_id: int, buckets: int, keys: np.ndarray, **counters: np.ndarray
) -> pa.Table:
    """Pack one group's distinct ``keys`` and their counts into rows for `aggregate_counts`."""
    bucket_ids = (mix64(keys.view(np.uint64)) % np.uint64(buckets)).view(np.int64)
    packed_columns = _pack_by_partition("bucket", bucket_ids, keys=keys, **counters)
    return pa.table(
        {"group": np.full(len(packed_columns["bucket"]), group_id), **packed_columns}
    )


def aggregate_counts(partial_counts: DataFrame, at_least: int) -> DataFrame:
    """Return corpus-wide totals for each ``group``'s keys whose first counter sums to ``at_least`` or more."""
    counters = partial_counts.columns[3:]

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, sizes = flatten_lists(bucket["keys"])
        order = np.argsort(keys)
        keys = keys[order]
        group_ids = np.repeat(bucket["group"].to_numpy(), sizes)[order]
        starts = run_starts(keys)
        entries_per_key = run_lengths(starts, len(keys))
        totals = {
            name: np.add.reduceat(flatten_lists(bucket[name])[0][order], starts).repeat(
                entries_per_key
            )
            for name in counters
        }
        keep_mask = totals[counters[0]] >= at_least
        return pa.table(
            _pack_by_partition(
                "group",
                group_ids[keep_mask],
                keys=keys[keep_mask],
                **{name: totals[name][keep_mask] for name in totals},
            )
        )

    return partial_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, partial_counts.drop("bucket").schema
    )


def read_totals(totals: pa.Table, *counters: str) -> tuple[np.ndarray, ...]:
    """Unpack one group's rows from `aggregate_counts` into sorted keys and each counter's totals in that order."""
    keys = flatten_lists(totals["keys"])[0]
    order = np.argsort(keys)
    return keys[order], *[flatten_lists(totals[name])[0][order] for name in counters]
