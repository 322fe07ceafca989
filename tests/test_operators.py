"""Tests comparing the generic operators with brute-force Python reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from adledger.operators import graph, groups, merge, ordering, series
from adledger.operators.baskets import count_cooccurrences
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import DATE, LONG, STRING, schema
from adledger.session import session_options
from tests.building import june
from tests.comparing import assert_rows, row_multiset

TARGET_SCHEMA = schema(key=STRING, value=LONG, extra=LONG)
BATCH_SCHEMA = schema(key=STRING, value=LONG)

keys = st.sampled_from(["a", "A", "a ", "", None])
values = st.none() | st.integers(-3, 3)
targets = st.lists(st.tuples(keys, values, values), max_size=12)
batches = st.dictionaries(keys, values)


@given(targets, batches)
def test_update_by_key_overwrites_batch_columns_and_preserves_others(
    spark, target, batch
):
    expected = [(key, batch.get(key, value), extra) for key, value, extra in target]
    expected += [
        (key, batch[key], None) for key in batch.keys() - {row[0] for row in target}
    ]
    batch_df = create_small_dataframe(spark, batch.items(), BATCH_SCHEMA)
    merged_df = merge.update_by_key(
        create_small_dataframe(spark, target, TARGET_SCHEMA), batch_df, ["key"]
    )
    assert_rows(merged_df, expected)
    assert_rows(merge.update_by_key(merged_df, batch_df, ["key"]), expected)


@given(targets, batches)
def test_replace_by_key_overwrites_entire_rows(spark, target, batch):
    expected = [row for row in target if row[0] not in batch]
    expected += [(key, value, None) for key, value in batch.items()]
    batch_df = create_small_dataframe(spark, batch.items(), BATCH_SCHEMA)
    merged_df = merge.replace_by_key(
        create_small_dataframe(spark, target, TARGET_SCHEMA), batch_df, ["key"]
    )
    assert_rows(merged_df, expected)
    assert_rows(merge.replace_by_key(merged_df, batch_df, ["key"]), expected)


@given(targets, batches)
def test_nulls_distinct_appends_null_keys_without_flagging_duplicates(
    spark, target, batch
):
    target, batch = [*target, (None, 1, 1)], batch | {None: 2}
    expected = [row for row in target if row[0] is None or row[0] not in batch]
    expected += [(key, value, None) for key, value in batch.items()]
    target_df = create_small_dataframe(spark, target, TARGET_SCHEMA)
    batch_df = create_small_dataframe(spark, batch.items(), BATCH_SCHEMA)
    merged_df = merge.replace_by_key(target_df, batch_df, ["key"], nulls_distinct=True)
    assert_rows(merged_df, expected)
    key_counts = Counter(key for key, *_ in expected if key is not None)
    duplicates = [(key, count) for key, count in key_counts.items() if count > 1]
    assert_rows(
        merge.find_duplicate_keys(merged_df, ["key"], nulls_distinct=True), duplicates
    )


def test_update_by_key_rejects_duplicate_keys(spark):
    batch_df = create_small_dataframe(spark, [(None, 1), (None, 2)], BATCH_SCHEMA)
    with pytest.raises(merge.DuplicateKeyError):
        merge.update_by_key(
            create_small_dataframe(spark, [], TARGET_SCHEMA), batch_df, ["key"]
        )


@pytest.mark.parametrize("combine", [merge.update_by_key, merge.replace_by_key])
def test_merge_rejects_column_missing_from_target(spark, combine):
    with pytest.raises(ValueError, match="extra"):
        combine(
            create_small_dataframe(spark, [], BATCH_SCHEMA),
            create_small_dataframe(spark, [], TARGET_SCHEMA),
            ["key"],
        )


@given(targets)
def test_get_latest_per_key_returns_entire_latest_row(spark, rows):
    versioned_rows = [(*row, version) for version, row in enumerate(rows)]
    df = create_small_dataframe(
        spark, versioned_rows, schema(key=STRING, value=LONG, extra=LONG, version=LONG)
    )
    latest_by_key = {row[0]: row for row in versioned_rows}
    assert_rows(
        merge.get_latest_per_key(df.repartition(3), ["key"], "version"),
        latest_by_key.values(),
    )


def test_find_mismatched_groups_detects_swapped_nulls_and_duplicate_rows(spark):
    common_rows = [("same", 1, 2), ("same", None, 3)]
    left = [*common_rows, ("moved", 1, None), ("copied", 1, 1), (None, 1, 1)]
    right = [
        *reversed(common_rows),
        ("moved", None, 1),
        *[("copied", 1, 1)] * 3,
        ("new", 1, 1),
    ]
    checksum_col = merge.checksum(*TARGET_SCHEMA.names)
    dfs = (
        create_small_dataframe(spark, rows, TARGET_SCHEMA).withColumn(
            "sum", checksum_col
        )
        for rows in (left, right)
    )
    expected = [("moved",), ("copied",), ("new",), (None,)]
    assert_rows(merge.find_mismatched_groups(*dfs, "key", "sum"), expected)


sequences = st.sets(st.tuples(keys, st.integers(-9, 9)), max_size=40)


def _piece():
    return floor(col("value") / 4)


@given(sequences)
def test_previous_row_is_found_across_buckets(spark, rows):
    df = create_small_dataframe(spark, rows, BATCH_SCHEMA)
    lagged_df = ordering.with_previous(df, ["key"], ["value"], _piece(), ["value"])
    expected = [
        (key, value, max((v for k, v in rows if k == key and v < value), default=None))
        for key, value in rows
    ]
    assert_rows(lagged_df.withColumn("previous", col("previous.value")), expected)


@given(sequences)
def test_running_total_continues_across_buckets(spark, rows):
    df = create_small_dataframe(spark, rows, BATCH_SCHEMA)
    expected = [
        (key, value, sum(v for v in group if v <= value), sum(group))
        for key, value in rows
        for group in [[v for k, v in rows if k == key]]
    ]
    assert_rows(
        ordering.with_running_total(df, ["key"], "value", _piece(), "value"), expected
    )


def test_row_numbers_are_gapless_when_identical_rows_span_tasks(spark, tmp_path):
    rows = [("hot", 5)] * 600 + [
        (key, n % 40) for n in range(100) for key in ("hot", "b", None)
    ]
    Random(1).shuffle(rows)
    create_small_dataframe(spark, rows, BATCH_SCHEMA).repartition(4).write.parquet(
        str(tmp_path / "rows")
    )
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_row_number(input_df, ["key"], ["value"])
    expected = [
        (key, value, row_number)
        for key in ("hot", "b", None)
        for row_number, value in enumerate(sorted(v for k, v in rows if k == key))
    ]
    assert_rows(numbered_df, expected)
    part_files = [file for file in numbered_df.inputFiles() if "sorted-rows" in file]
    assert max(spark.read.parquet(file).count() for file in part_files) < 600


@given(sequences)
def test_group_aggregates_are_added_to_every_row(spark, rows):
    with_size_df = groups.with_group_size(
        create_small_dataframe(spark, rows, BATCH_SCHEMA), ["key"], "value", "size"
    )
    expected = [
        (key, value, len(group), min(group))
        for key, value in rows
        for group in [[v for k, v in rows if k == key]]
    ]
    assert_rows(
        groups.with_group_minimum(with_size_df, ["key"], "value", "least"), expected
    )


def _find_roots_by_label_propagation(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - roots.keys()
            )
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_handles_long_chain_star_and_random_edges(
    spark, monkeypatch
):
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((2000, leaf) for leaf in range(1000, 1500)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        (5000, 5000),
    ]
    iterations, large_star = [], graph._large_star
    monkeypatch.setattr(
        graph, "_large_star", lambda df: iterations.append(1) or large_star(df)
    )
    components_df = graph.connected_components(
        create_small_dataframe(spark, edges, schema(node=LONG, other=LONG))
    )
    assert_rows(components_df, _find_roots_by_label_propagation(edges))
    assert len(iterations) <= 10


@pytest.mark.parametrize("block_size", [3, 128])
def test_cooccurrence_counts_are_exact_regardless_of_block_size(spark, block_size):
    rng = Random(1)
    baskets = [rng.sample(range(25), size) for size in [25, 11, 4, *[2, 1, 3] * 30]]
    baskets += baskets[-10:]
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual_df = count_cooccurrences(
        create_small_dataframe(spark, owner_items, schema(owner=LONG, item=LONG)),
        block_size,
    )
    assert_rows(
        actual_df, [(*pair, owner_count) for pair, owner_count in pair_counts.items()]
    )


SERIES_SCHEMA = schema(key=STRING, date=DATE, value=LONG)


def test_date_spine_includes_end_date_only_when_aligned_to_step(spark):
    assert_rows(
        series.date_spine(spark, june(1), june(14), 7), [(june(1),), (june(8),)]
    )
    assert (
        row_multiset(series.date_spine(spark, june(1), june(15), 7))[(june(15),)] == 1
    )
    assert series.date_spine(spark, june(2), june(1)).isEmpty()


def test_fill_calendar_fills_leading_interior_and_trailing_gaps(spark):
    observations = {("a", 8): 1, ("a", 22): 2, (None, 1): 3}
    df = create_small_dataframe(
        spark,
        [(key, june(day), n) for (key, day), n in observations.items()],
        SERIES_SCHEMA,
    )
    expected = [
        (june(day), key, observations.get((key, day)))
        for key in ("a", None)
        for day in range(1, 31, 7)
    ]
    assert_rows(
        series.fill_calendar(df, ["key"], "date", june(1), june(30), 7), expected
    )


@pytest.mark.parametrize("decay", [0.0, 0.5, 0.999])
def test_adstock_matches_recurrence_over_multiple_years(spark, decay):
    start_date = date(2020, 1, 1)
    amounts = {0: 10**12, 1: 5, 4: 0, 700: 3, 1500: 8}
    rows = [
        (None, start_date + timedelta(offset), amount)
        for offset, amount in amounts.items()
    ]
    expected = [("one", start_date, 2, 2.0)]
    adstock = 0.0
    for offset in range(1501):
        adstock = amounts.get(offset, 0) + decay * adstock
        expected.append(
            (None, start_date + timedelta(offset), amounts.get(offset, 0), adstock)
        )
    df = create_small_dataframe(spark, [*rows, ("one", start_date, 2)], SERIES_SCHEMA)
    assert_rows(series.compute_adstock(df, ["key"], "value", decay), expected)
