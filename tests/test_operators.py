"""Tests comparing the shared operators with brute-force Python implementations on small random inputs."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from muster.functions.dates import OPEN_END_DATE, trailing_month_ends
from muster.operators.hierarchy import find_roots, with_ancestors
from muster.operators.joins import anti_join, semi_join
from muster.operators.ranking import concat_sorted_by_group, with_running_total
from muster.operators.statistics import describe_by_group, histogram
from muster.operators.temporal import join_as_of, explode_month_ends, resolve_overlaps
from muster.operators.versions import find_invalid_history_keys
from muster.sources.tables import create_literal_df
from tests.building import day
from tests.comparing import assert_same_rows, collect_sorted_rows

START_DATE = day("2024-01-01")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def test_null_join_keys_never_match(spark):
    left_df = create_literal_df(
        spark, [("a",), ("a",), ("b",), (None,)], {"key": "string"}
    )
    right_df = create_literal_df(spark, [("a",), ("a",), (None,)], {"key": "string"})
    assert collect_sorted_rows(semi_join(left_df, right_df, "key")) == [("a",), ("a",)]
    assert collect_sorted_rows(anti_join(left_df, right_df, "key")) == [(None,), ("b",)]


def test_as_of_join_forward_fills_states_by_row_and_updates_by_column(spark):
    base_schema = {"key": "string", "day": "date"}
    states_df = create_literal_df(
        spark,
        [("k", "2024-01-02", 1), ("k", "2024-01-04", None)],
        {**base_schema, "state": "int"},
    )
    updates_df = create_literal_df(
        spark,
        [("k", "2024-01-01", 7), ("k", "2024-01-03", None), ("k", "2024-01-04", 8)],
        {**base_schema, "update": "int"},
    )
    assert collect_sorted_rows(
        join_as_of("key", "day", [states_df], [updates_df]),
        "day",
        "state",
        "update",
        "next_day",
    ) == [
        ("2024-01-01", None, 7, "2024-01-02"),
        ("2024-01-02", 1, 7, "2024-01-03"),
        ("2024-01-03", 1, 7, "2024-01-04"),
        ("2024-01-04", None, 8, None),
    ]


def test_explode_month_ends_emits_one_row_per_month_end_in_range(spark, rng):
    month_ends = trailing_month_ends(day("2024-06-15"), 4)
    boundary_dates = [
        month_end + timedelta(days=offset)
        for month_end in trailing_month_ends(day("2024-08-01"), 9)
        for offset in (-1, 0, 1)
    ]
    ranges = [
        (
            range_id,
            rng.choice(boundary_dates),
            rng.choice([*boundary_dates, OPEN_END_DATE]),
        )
        for range_id in range(200)
    ]
    df = create_literal_df(
        spark, ranges, {"id": "int", "first": "date", "last": "date"}
    )
    expected = [
        (range_id, month_end)
        for range_id, start, end in ranges
        for month_end in month_ends
        if start <= month_end <= end
    ]
    assert_same_rows(
        explode_month_ends(df, "first", "last", month_ends, "day")
        .select("id", "day")
        .collect(),
        expected,
    )


def get_active_ranks(ranges: list[tuple], key: str, as_of_date: date) -> list[int]:
    return sorted(
        rank
        for row_key, start, end, rank in ranges
        if row_key == key and start <= as_of_date <= end
    )


def test_resolve_overlaps_keeps_highest_priority_range_on_every_date(spark, rng):
    dates = [START_DATE + timedelta(days=offset) for offset in range(12)]
    ranges = [
        (
            rng.choice("abcd"),
            *sorted([rng.choice(dates), rng.choice([*dates, OPEN_END_DATE])]),
            n,
        )
        for n in range(16)
    ]
    df = create_literal_df(
        spark,
        ranges,
        {"key": "string", "valid_from": "date", "valid_to": "date", "rank": "int"},
    )
    resolved_ranges = (
        resolve_overlaps(df, "key", ["rank"]).select(*df.columns).collect()
    )
    for key in "abcd":
        for as_of_date in [*dates, OPEN_END_DATE]:
            assert (
                get_active_ranks(resolved_ranges, key, as_of_date)
                == get_active_ranks(ranges, key, as_of_date)[:1]
            )


def test_running_totals_carry_over_when_group_spans_partitions(spark, rng, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, None, "cold"]),
            position,
            rng.randint(-5, 9),
        )
        for position in range(400)
    ]
    df = create_literal_df(
        spark, rows, {"key": "string", "place": "int", "amount": "int"}
    )
    expected = [
        (
            *row,
            sum(
                amount
                for key, position, amount in rows
                if key == row[0] and position <= row[1]
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        with_running_total(df, ["key"], ["place"], F.col("amount"), "so_far").collect(),
        expected,
    )


def test_concatenated_strings_stay_sorted_when_group_spans_partitions(
    spark, rng, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (rng.choice(["hot", "hot", "cold"]), f"{rng.choice('aZé😀')}{number}")
        for number in range(300)
    ]
    df = create_literal_df(spark, rows, {"key": "string", "text": "string"})
    expected = [
        (key, "|".join(sorted(text for row_key, text in rows if row_key == key)))
        for key in ("cold", "hot")
    ]
    assert (
        collect_sorted_rows(concat_sorted_by_group(df, "key", "text", "|", "texts"))
        == expected
    )


def test_medians_are_exact_across_partitions(spark, rng, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (rng.choice([None, None, None, *range(12)]), rng.randint(-20, 60))
        for _ in range(300)
    ] + [(99, 5)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            float(statistics.mean(values)),
            float(statistics.median(values)),
            min(values),
            max(values),
        )
        for key, values in groups.items()
    ]
    df = create_literal_df(spark, [*rows, (99, None)], {"key": "int", "value": "int"})
    assert_same_rows(describe_by_group(df, ["key"], "value").collect(), expected)


def test_histogram_widens_range_for_single_distinct_value(spark):
    df = create_literal_df(spark, [(10,), (10,)], {"value": "decimal(19,4)"})
    assert collect_sorted_rows(histogram(df, "value", 2)) == [
        (1, 9.5, 10.0, 0),
        (2, 10.0, 10.5, 2),
    ]


@pytest.fixture
def parents(rng) -> dict[str, str | None]:
    """Return a node-to-parent mapping with random edges, a long chain, a long path into a cycle and a self-loop."""
    parent_by_node = {
        f"n{i}": rng.choice([None, "unlisted", *[f"n{j}" for j in range(60)]])
        for i in range(60)
    }
    parent_by_node |= {f"chain{i}": f"chain{i + 1}" for i in range(70)}
    return (
        parent_by_node
        | {f"tail{i}": f"tail{i + 1 if i < 44 else 40}" for i in range(45)}
        | {"own": "own"}
    )


def get_ancestor_path(parents: dict[str, str | None], node: str) -> list[str]:
    """Return the node followed by its ancestors, stopping before any node is revisited."""
    path = [node]
    while parents.get(path[-1]) not in (None, *path):
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("depth", [1, 2, 9, 15])
def test_ancestors_stop_at_max_depth_root_or_cycle(spark, parents, depth):
    nodes_df = create_literal_df(
        spark, parents.items(), {"node": "string", "id": "string"}
    )
    edges_df = nodes_df.selectExpr("node", "if(id IS NULL, NULL, struct(id)) AS parent")
    hierarchy_df = with_ancestors(edges_df, "node", "parent", depth)
    non_leaf_nodes = {parent for node, parent in parents.items() if parent != node}
    expected = [
        (
            node,
            get_ancestor_path(parents, node)[1 : depth + 1],
            node not in non_leaf_nodes,
        )
        for node in parents
    ]
    assert_same_rows(
        hierarchy_df.select("node", "ancestors.id", "is_bottom").collect(), expected
    )


def test_roots_and_cycles_are_found_at_any_depth(spark, parents):
    def get_expected_row(node: str) -> tuple:
        path = [
            ancestor
            for ancestor in get_ancestor_path(parents, node)
            if ancestor in parents
        ]
        next_node = parents[path[-1]]
        return (
            (node, None, None, next_node == node)
            if next_node in path
            else (node, path[-1], len(path) - 1, False)
        )

    roots_df = find_roots(
        create_literal_df(
            spark, parents.items(), {"node": "string", "parent": "string"}
        ),
        "node",
        "parent",
    )
    assert_same_rows(
        roots_df.drop("top_parent").collect(), map(get_expected_row, parents)
    )


def test_detects_each_type_of_invalid_scd2_history(spark):
    versions = [
        ("sound", "2024-01-01", "2024-01-31", False),
        ("sound", "2024-02-01", OPEN_END_DATE, True),
        ("overlap", "2024-01-01", "2024-02-01", False),
        ("overlap", "2024-02-01", OPEN_END_DATE, True),
        ("same start", "2024-01-01", "2024-01-05", False),
        ("same start", "2024-01-01", "2024-01-09", False),
        ("ends early", "2024-01-01", "2024-12-31", True),
        ("two current", "2024-01-01", OPEN_END_DATE, True),
        ("two current", "2024-02-01", OPEN_END_DATE, True),
    ]
    schema = {
        "key": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    }
    invalid_keys_df = find_invalid_history_keys(
        create_literal_df(spark, versions, schema), ["key"]
    )
    assert collect_sorted_rows(invalid_keys_df) == [
        ("ends early",),
        ("overlap",),
        ("same start",),
        ("two current",),
    ]
