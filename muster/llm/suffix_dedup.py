"""Remove passages that occur in an earlier document, using suffix arrays and longest previous factors (LPF).

Sorting every suffix of a corpus would shuffle many times its size, so only suffixes that can have a match
are sorted, in shards that co-locate equal prefixes:

1. A suffix's *anchor* (minimizer) is the smallest hash of a short substring within its first ``length``
   bytes. Suffixes that agree in those bytes have the same anchor, and consecutive suffixes usually share
   one. Anchors are counted across the corpus, and those that occur in only one document are dropped.
2. Each remaining run of suffixes is shuffled to its anchor's shard as one short text segment. There the
   suffixes are sorted, and the nearest suffix from an earlier document on either side gives the longest
   previous factor. To handle skew, suffixes with a hot anchor are first deduplicated within their own
   document group, and the remaining distinct ones are distributed across all shards.
3. Factors of ``length`` bytes are shuffled back to their documents and removed.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm import tally
from muster.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_binary,
    sliding_uint64_view,
    find_sorted,
    list_array,
    flatten_lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    expand_runs,
)
from muster.llm.corpus import select_texts_with_id
from muster.llm.runtime import shuffle_hash_join, ship_package, materialize

GROUP_BYTES = 4 << 20
SHARD_SUFFIXES = 1 << 19
# Fixed per-document overhead when sizing groups, so that groups of tiny documents also stay small.
_DOCUMENT_OVERHEAD_BYTES = 64
# Anchors are computed in slices that fit in the CPU cache.
_SLICE_SIZE = 1 << 15
# A segment holds consecutive suffixes and occurs in its document at each of ``starts``. A row with an empty
# segment is a pass-through marking the ``settled`` bytes from its start as a known repeat.
_SEGMENTS_SCHEMA = (
    "shard long, doc_id long, starts array<long>, segment binary, settled long"
)
_REPEATS_SCHEMA = "doc_id long, start long, size long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by ``depth`` bytes; return the order and longest common prefix (LCP) array."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(
    ranks: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix of smaller rank, using pointer jumping."""
    previous = np.arange(len(ranks)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (match_lengths[active] > 0) & (ranks[previous[active]] >= ranks[active])
        ]
    ):
        skipped = previous[active]
        match_lengths[active], previous[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            previous[skipped],
        )
    return match_lengths


def longest_previous_factors(
    ranks: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each sorted suffix's longest LCP with any suffix of smaller rank, or 0 if under ``min_length``.

    ``lcp`` holds each suffix's LCP with its predecessor. The best match is either the previous or the
    next suffix of smaller rank, since the LCP never increases with distance.
    """
    left_lcp = _lcp_with_previous_smaller(ranks, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        ranks[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(left_lcp, right_lcp)


def _hash_substrings(
    words: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes at each of ``positions``, where ``words`` is the `sliding_uint64_view` of the data."""
    hashes = words[positions] << np.uint64(8 * max(8 - size, 0))
    for offset in range(8, size, 8):
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(29)
        hashes += words[min(offset, size - 8) :][positions]
    return mix64(hashes)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of each suffix of ``data`` that has at least ``length`` bytes."""
    ngram_size = max(length * 16 // 25, 1)
    min_hashes = _hash_substrings(
        sliding_uint64_view(data), slice(len(data) - ngram_size + 1), ngram_size
    )
    covered, window_size = 1, length - ngram_size + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.view(np.int64)


@dataclass(frozen=True)
class _DocumentGroup:
    """One group's documents, concatenated in a deterministic order so that offsets match across steps."""

    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    is_copy: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, metadata: pa.Table) -> _DocumentGroup:
        texts = texts.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        doc_ids = texts["doc_id"].to_numpy()
        return cls(
            doc_ids,
            *flatten_binary(texts["data"]),
            np.isin(doc_ids, metadata["copy"].drop_null().to_numpy()),
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, length: int) -> np.ndarray:
        """Return the anchor, start and length of each run of consecutive suffixes sharing an anchor, as three rows."""
        sizes = np.diff(self.offsets)
        suffix_counts = np.where(self.is_copy, 0, np.maximum(sizes - length + 1, 0))
        is_valid = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([suffix_counts, sizes - suffix_counts]).ravel(),
        )
        chunks = [np.empty((3, 0), np.int64)]
        for start in range(0, len(self.data) - length + 1, _SLICE_SIZE):
            anchors = _compute_anchors(
                self.data[start : start + _SLICE_SIZE + length - 1], length
            )
            run_offsets = run_starts(anchors, is_valid[start : start + len(anchors)])
            runs = np.array(
                [
                    anchors[run_offsets],
                    start + run_offsets,
                    run_lengths(run_offsets, len(anchors)),
                ]
            )
            chunks.append(runs[:, is_valid[start + run_offsets]])
        return np.concatenate(chunks, axis=1)


@dataclass(frozen=True)
class _SuffixDedupSteps:
    """The deduplication steps, each applied to one document group or one suffix shard."""

    length: int
    groups: int
    shards: int
    shard_suffixes: int

    def count_anchors(
        self, group_id: int, texts: pa.Table, duplicates: pa.Table
    ) -> pa.Table:
        group = _DocumentGroup.of(texts, duplicates)
        anchors, starts, counts = group.runs(self.length)
        order = np.argsort(anchors)
        doc_ids = group.doc_ids[group.rows_at(starts)]
        anchors = anchors[order]
        doc_ids = doc_ids[order]
        counts = counts[order]
        run_offsets = run_starts(anchors)
        # Counting doc_id changes may overcount documents, but still tells exactly whether there is more than one.
        doc_counts = np.diff(
            np.searchsorted(
                run_starts(anchors, doc_ids), np.append(run_offsets, len(anchors))
            )
        )
        suffix_counts = np.diff(
            counts_to_offsets(counts)[np.append(run_offsets, len(anchors))]
        )
        return tally.submit(
            group_id,
            self.groups,
            anchors[run_offsets],
            documents=doc_counts,
            suffixes=suffix_counts,
        )

    def cut_segments(self, texts: pa.Table, metadata: pa.Table) -> pa.Table:
        group = _DocumentGroup.of(texts, metadata)
        shared_anchors, suffix_counts = tally.read_totals(
            metadata.filter(pc.is_valid(metadata["keys"])), "suffixes"
        )
        runs = group.runs(self.length)
        matched_runs, anchor_indices = find_sorted(shared_anchors, runs[0])
        is_hot = suffix_counts[anchor_indices] > self.shard_suffixes // 4
        anchors, starts, counts = runs[:, matched_runs[~is_hot]]
        tables = [
            self._rows(
                group, anchors, starts, np.ones_like(starts), counts + self.length - 1
            )
        ]
        hot_starts = concat_ranges(*runs[1:, matched_runs[is_hot]])
        for chunk in (
            np.array_split(hot_starts, len(hot_starts) // self.shard_suffixes + 1)
            if len(hot_starts)
            else ()
        ):
            tables += self._settle_locally(group, chunk)
        return pa.concat_tables(tables)

    def _settle_locally(
        self, group: _DocumentGroup, starts: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield the suffixes that have a previous factor within the group, then the remaining distinct suffixes."""
        order, lcp = build_suffix_array(group.data, starts, self.length)
        starts = starts[order]
        prefix_ids = np.cumsum(lcp < self.length)
        is_repeat = (
            longest_previous_factors(
                group.doc_ids[group.rows_at(starts)], lcp, self.length
            )
            > 0
        )

        repeat_starts = np.sort(starts[is_repeat])
        run_offsets = run_starts(
            repeat_starts - np.arange(len(repeat_starts)), group.rows_at(repeat_starts)
        )
        repeat_sizes = run_lengths(run_offsets, len(repeat_starts)) + self.length - 1
        yield self._rows(
            group,
            repeat_starts[run_offsets],
            repeat_starts[run_offsets],
            np.ones_like(run_offsets),
            np.zeros_like(run_offsets),
            repeat_sizes,
        )

        starts = starts[~is_repeat]
        run_offsets = run_starts(prefix_ids[~is_repeat])
        keys = _hash_substrings(
            sliding_uint64_view(group.data), starts[run_offsets], self.length
        )
        yield self._rows(
            group,
            keys,
            starts,
            run_lengths(run_offsets, len(starts)),
            np.full_like(run_offsets, self.length),
        )

    def _rows(
        self,
        group: _DocumentGroup,
        keys: np.ndarray,
        starts: np.ndarray,
        occurrence_counts: np.ndarray,
        sizes: np.ndarray,
        repeat_sizes: np.ndarray | None = None,
    ) -> pa.Table:
        """Build one segment row per key, assigned to that key's shard.

        Each row takes the next ``occurrence_counts`` entries of ``starts``, and ``sizes`` bytes from the first of them.
        """
        offsets = counts_to_offsets(occurrence_counts)
        first_starts = starts[offsets[:-1]]
        return pa.table(
            {
                "shard": (mix64(keys.view(np.uint64)) % np.uint64(self.shards)).view(
                    np.int64
                ),
                "doc_id": group.doc_ids[group.rows_at(first_starts)],
                "starts": list_array(starts, offsets),
                "segment": binary_array(
                    group.data[concat_ranges(first_starts, sizes)],
                    counts_to_offsets(sizes),
                ),
                "settled": (
                    np.zeros_like(first_starts)
                    if repeat_sizes is None
                    else repeat_sizes
                ),
            }
        )

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        data, offsets = flatten_binary(shard["segment"])
        doc_ids = shard["doc_id"].to_numpy()
        known_repeat_sizes = shard["settled"].to_numpy()
        rows, positions = expand_runs(np.maximum(np.diff(offsets) - self.length + 1, 0))
        if len(rows):
            order, lcp = build_suffix_array(
                data, offsets[rows] + positions, self.length
            )
            repeat_indices = np.sort(
                order[
                    longest_previous_factors(doc_ids[rows[order]], lcp, self.length) > 0
                ]
            )
            rows = rows[repeat_indices]
            positions = positions[repeat_indices]
        run_offsets = run_starts(rows, positions - np.arange(len(positions)))
        passthrough_rows = np.flatnonzero(known_repeat_sizes)
        sizes = np.concatenate(
            [
                run_lengths(run_offsets, len(rows)) + self.length - 1,
                known_repeat_sizes[passthrough_rows],
            ]
        )
        rows = np.concatenate([rows[run_offsets], passthrough_rows])
        positions = np.concatenate([positions[run_offsets], 0 * passthrough_rows])

        starts, occurrence_counts = flatten_lists(shard["starts"])
        span_indices, occurrence_indices = expand_runs(occurrence_counts[rows])
        repeat_starts = (
            starts[
                counts_to_offsets(occurrence_counts)[rows[span_indices]]
                + occurrence_indices
            ]
            + positions[span_indices]
        )
        return pa.table(
            {
                "doc_id": doc_ids[rows[span_indices]],
                "start": repeat_starts,
                "size": sizes[span_indices],
            }
        )

    def cut_out(self, texts: pa.Table, repeats: pa.Table) -> pa.Table:
        group = _DocumentGroup.of(texts, repeats)
        sizes = np.diff(group.offsets)
        is_removable_duplicate = group.is_copy & (sizes >= self.length)
        starts = np.concatenate(
            [
                repeats["start"].drop_null().to_numpy(),
                group.offsets[:-1][is_removable_duplicate],
            ]
        )
        ends = starts + np.concatenate(
            [repeats["size"].drop_null().to_numpy(), sizes[is_removable_duplicate]]
        )
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        rows = group.rows_at(starts)
        run_offsets = run_starts(rows, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[run_offsets]
        ends = ends[run_offsets + run_lengths(run_offsets, len(ends)) - 1]
        rows = rows[run_offsets]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(group.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        kept_sizes = sizes - np.bincount(rows, ends - starts, len(sizes)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays(
            [starts - group.offsets[rows], ends - group.offsets[rows]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": group.doc_ids,
                "n_bytes": sizes,
                "removed": list_array(
                    spans, counts_to_offsets(np.bincount(rows, minlength=len(sizes)))
                ),
                "kept": binary_array(
                    group.data[keep_mask], counts_to_offsets(kept_sizes)
                ),
            }
        )


def _find_exact_duplicate_ids(digests: DataFrame) -> DataFrame:
    """Return the ids of exact duplicates of an earlier document. All their suffixes have a previous factor."""
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    is_duplicate = F.bool_and(F.col("first") < F.col("doc_id")).alias("copied")
    return (
        shuffle_hash_join(digests, materialize(first_ids), "digest")
        .groupBy("doc_id")
        .agg(is_duplicate)
        .filter("copied")
        .select("doc_id")
    )


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 50,
    group_bytes: int = GROUP_BYTES,
    shard_suffixes: int = SHARD_SUFFIXES,
) -> DataFrame:
    """Remove passages of at least ``length`` bytes that also occur in an earlier document.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans (``start``, ``end``) and ``kept`` bytes.

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a ``length``-byte substring that also
    occurs in a document with a smaller id, so the first occurrence is kept, as are repeats within one document.
    A span boundary may split a multi-byte character. ``group_bytes`` and ``shard_suffixes`` control task size
    and don't affect the result.

    Null texts are treated as empty, and texts under ``length`` bytes are unchanged. Rows with a null ``doc_id``
    are dropped; rows that share one are processed separately, and neither counts as earlier than the other.
    Other columns are ignored, and empty input produces empty output.
    """
    ship_package(documents.sparkSession)
    binary_docs = select_texts_with_id(documents).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )
    digest = F.unhex(F.sha2("data", 256))
    size = F.length("data") + _DOCUMENT_OVERHEAD_BYTES
    digests = materialize(
        binary_docs.select("doc_id", digest.alias("digest"), size.alias("size"))
    )
    total_bytes = digests.agg(F.sum("size")).first()[0] or 1
    steps = _SuffixDedupSteps(
        length,
        math.ceil(total_bytes / group_bytes),
        math.ceil(total_bytes / shard_suffixes),
        shard_suffixes,
    )

    group_id = F.pmod(F.xxhash64("doc_id"), F.lit(steps.groups)).alias("group")
    grouped_texts = binary_docs.select(group_id, "doc_id", "data").groupBy("group")
    duplicates = materialize(
        _find_exact_duplicate_ids(digests).select(
            group_id, F.col("doc_id").alias("copy")
        )
    )

    def cogroup_with_duplicates(metadata: DataFrame):
        return grouped_texts.cogroup(
            metadata.unionByName(duplicates, allowMissingColumns=True).groupBy("group")
        )

    anchor_counts = grouped_texts.cogroup(duplicates.groupBy("group")).applyInArrow(
        lambda key, texts, metadata: steps.count_anchors(
            key[0].as_py(), texts, metadata
        ),
        tally.tally_schema("documents", "suffixes"),
    )
    shared_anchors = materialize(tally.aggregate_counts(anchor_counts, at_least=2))
    segments = cogroup_with_duplicates(shared_anchors).applyInArrow(
        lambda texts, metadata: steps.cut_segments(texts, metadata), _SEGMENTS_SCHEMA
    )
    repeats = segments.groupBy("shard").applyInArrow(
        lambda shard: steps.find_repeats(shard), _REPEATS_SCHEMA
    )
    keyed_repeats = repeats.select(group_id, "start", "size")
    return cogroup_with_duplicates(keyed_repeats).applyInArrow(
        lambda texts, metadata: steps.cut_out(texts, metadata), _RESULT_SCHEMA
    )
