"""Tests for settings, session options and scratch storage."""

import time
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from adledger import Rule, Settings, files
from adledger.scratch import materialize, materialize_and_clean_up, scratch_path
from adledger.session import (
    awaiting_tasks,
    map_concurrently,
    session_options,
    tune_shuffle_partitions,
)


def test_example_settings_file_matches_defaults():
    assert (
        Settings.from_toml(Path(__file__).parents[1] / "settings.example.toml")
        == Settings()
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    lines = [
        "rub_per_usd = 81.1",
        'google_campaign_tag = ""',
        'rules = [{keyword="a", tag="b"}]',
    ]
    path.write_text("\n".join(lines))
    expected = Settings(
        Decimal("81.1"), rules=(Rule("a", "b"),), google_campaign_tag=None
    )
    assert Settings.from_toml(path) == expected


@pytest.mark.parametrize(
    "text", ["rub_per_usd = 0", "overlap_days = -1", "rules = []", "overlap = 3"]
)
def test_invalid_and_unknown_settings_are_rejected(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises((TypeError, ValueError)):
        Settings.from_toml(tmp_path / "settings.toml")


def test_session_options_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(ZeroDivisionError), session_options(spark, options):
        assert options.items() <= spark.conf.getAll.items()
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("terabytes", "partitions"), [(1, "16384"), (100, "100000")])
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, terabytes, partitions
):
    session = spark.newSession()
    option = "spark.sql.shuffle.partitions"
    tune_shuffle_partitions(session, terabytes * 2**40)
    assert session.conf.get(option) == "8"
    session.conf.unset(option)
    tune_shuffle_partitions(session, terabytes * 2**40)
    assert session.conf.get(option) == partitions


def test_map_concurrently_propagates_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert map_concurrently(spark, context.getLocalProperty, ["owner"]) == [
            "nightly"
        ]
    finally:
        context.setLocalProperty("owner", None)


def _make_fake_session(master: str, options: dict, spark=None):
    stubs = {"getCheckpointDir": lambda: None, "getLocalProperty": lambda _: None}
    context = SimpleNamespace(master=master, **stubs)
    jvm = {"_jvm": spark._jvm, "_jsc": spark._jsc} if spark else {}
    return SimpleNamespace(sparkContext=context, conf=options, **jvm)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    cluster_session = _make_fake_session(
        "yarn", {"spark.checkpoint.dir": str(tmp_path)}, spark
    )
    first = scratch_path(cluster_session, "rows")
    second = scratch_path(cluster_session, "rows")
    assert first != second and Path(first).parents[1] == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(_make_fake_session(master, {}), "rows")


def test_materialized_dataframe_is_read_from_files(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5 and all("/numbers/" in file for file in df.inputFiles())


def test_cleanup_deletes_only_its_own_intermediate_tables(spark):
    upstream_df = materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def build():
        intermediate_dfs.extend(
            map_concurrently(spark, lambda df: materialize(df, "step"), [upstream_df])
        )
        return intermediate_dfs[0]

    result_df = materialize_and_clean_up(spark, build, "result")
    downstream_df = materialize(result_df, "later")
    assert not any(
        files.total_size(spark, file) for file in intermediate_dfs[0].inputFiles()
    )
    assert upstream_df.count() == result_df.count() == downstream_df.count() == 3


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "a,b {c}"
    names = ["date=2025-06-01", ",", "x,y}", "Тепло 100%"]
    assert files.list_names(spark, str(folder)) == []
    for name in names:
        files.make_folder(spark, f"{folder}/{name}")
    assert sorted(files.list_names(spark, str(folder))) == sorted(names)
    assert files.list_names(spark, f"{folder}/,") == []


def test_error_is_deferred_until_no_tasks_are_active(spark):
    def fail_after_delay(task_index):
        time.sleep(30 if task_index else 1)
        raise OSError("disk full")

    context = spark.sparkContext
    with pytest.raises(Exception, match="disk full"), awaiting_tasks(spark):
        context.parallelize([0, 1], 2).foreach(fail_after_delay)
    tracker = context.statusTracker()
    (stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(stage_id).numActiveTasks == 0
