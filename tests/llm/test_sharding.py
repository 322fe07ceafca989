"""Tests for Hilbert curve indexing, balanced and contiguous shards, and min/max shard pruning."""

import random
import zlib
from collections import defaultdict
from datetime import date
from itertools import pairwise, product

import pytest

from adledger.llm import queries
from adledger.llm.hilbert import with_hilbert_index
from adledger.llm.sharding import assign_shards, compute_shard_bounds, write_shards
from tests.comparing import assert_rows, row_multiset
from tests.llm import corpus


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    schema = "cell array<int>, " + ", ".join(f"{axis} int" for axis in axes)
    grid = corpus.table(spark, [(cell, *cell) for cell in cells], schema)
    curve = with_hilbert_index(grid, list(axes), bits, "step").orderBy("step").collect()
    assert [row.step for row in curve] == list(range(len(cells)))
    assert all(
        sum(abs(p - q) for p, q in zip(a.cell, b.cell)) == 1 for a, b in pairwise(curve)
    )


def test_filter_on_either_skewed_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, rng.lognormvariate(0, 4), f"host{rng.random()}") for n in range(4000)]
    docs = corpus.table(spark, rows, "doc_id long, length double, host string")
    sharded = assign_shards(docs, ["length", "host"], 64)
    shard_bounds = compute_shard_bounds(sharded, ["length", "host"]).collect()
    for _, length, host in rows[:50]:
        assert (
            sum(
                bounds.length.min <= length <= bounds.length.max
                for bounds in shard_bounds
            )
            <= 20
        )
        assert (
            sum(bounds.host.min <= host <= bounds.host.max for bounds in shard_bounds)
            <= 20
        )
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written, *sharded.columns) == row_multiset(sharded)


@pytest.mark.parametrize(("copies", "shards"), [(1, 8), (500, 7)])
def test_handles_nulls_many_duplicates_long_texts_and_colliding_columns(
    spark, copies, shards
):
    rows = [(1, "", "en", date(2025, 1, 1))] * copies + [
        (None,) * 4,
        (2, "x" * 10**6, "de", None),
    ]
    docs = corpus.table(spark, rows, "doc_id long, text string, shard string, day date")
    result = assign_shards(
        corpus.with_colliding_columns(docs), ["shard", "day"], shards
    )
    assert_balanced_and_contiguous(result.collect(), shards)
    assert row_multiset(result, "doc_id", "text") == row_multiset(
        docs, "doc_id", "text"
    )
    corpus.assert_colliding_columns_preserved(result)


def test_handles_empty_input(spark):
    assert assign_shards(corpus.make_numbered_docs(spark, []), ["text"], 8).isEmpty()


def test_query_shards_all_documents_in_curve_order_without_python_udfs(
    spark, medium_dir
):
    df = queries.hilbert_shards(spark, medium_dir)
    input_rows = corpus.stored(medium_dir, "documents", "doc_id", "text")
    expected = [
        (id_, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for id_, text in input_rows
    ]
    assert_rows(df.select("doc_id", "size", "text_crc32"), expected)
    rows = df.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 8)
    assert rows == sorted(rows, key=lambda row: (row.curve_index, row.doc_id))
    assert "Python" not in corpus.get_physical_plan(df)
