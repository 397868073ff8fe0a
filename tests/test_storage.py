from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from salesflow.concurrency import run_concurrently
from salesflow.errors import ConfigurationError, EmptyInputError, MissingInputError
from salesflow.operators.components import connected_components
from salesflow.sinks.snapshots import SnapshotTable
from salesflow.storage import filesystem
from salesflow.storage.scratch import cached, release, shared_root, stage, stage_result
from tests.support import make_df, sorted_rows, write_lines

SCHEMA = "key bigint, total bigint"


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(5).withColumn("lot", rand()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )
    assert staged_df.count() == 5


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(RuntimeError), cached(df):
        assert df.storageLevel.useDisk
        raise RuntimeError
    assert not df.storageLevel.useDisk


def test_input_must_exist_and_be_non_empty(spark, tmp_path):
    write_lines(tmp_path / "feed" / "empty.txt", [])
    write_lines(tmp_path / "feed" / "_SUCCESS", ["a marker is no data"])
    for path in ("absent.txt", "feed/*.csv"):
        with pytest.raises(MissingInputError):
            filesystem.require_input(spark, str(tmp_path / path))
    for path in ("feed", "feed/empty.txt"):
        with pytest.raises(EmptyInputError):
            filesystem.require_input(spark, str(tmp_path / path))
    write_lines(tmp_path / "feed" / "day=1" / "sales.txt", ["x"])
    for path in ("feed", "feed/*/*.txt", "feed/day=1/sales.txt"):
        filesystem.require_input(
            spark, (tmp_path / "feed").as_uri().removesuffix("feed") + path
        )


def test_published_file_is_never_overwritten(spark, tmp_path):
    filesystem.publish_text(spark, str(tmp_path), "state.json", "primeiro ✓")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, str(tmp_path), "state.json", "second")
    assert filesystem.list_names(spark, str(tmp_path)) == ["state.json"]
    assert filesystem.read_text(spark, str(tmp_path / "state.json")) == "primeiro ✓"


def test_release_deletes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    staged_df = stage(source_df)
    staged_files = staged_df.inputFiles()
    release(source_df, staged_df, staged_df)
    assert source_df.count() == 3 and not any(
        filesystem.exists(spark, file) for file in staged_files
    )


def test_stage_result_releases_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = stage(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())

    def build():
        intermediate_dfs = run_concurrently(
            spark, lambda: stage(existing_df), lambda: stage_result(lambda: existing_df)
        )
        return existing_df.union(intermediate_dfs[0]).union(intermediate_dfs[1])

    assert stage_result(build).count() == 6 and existing_df.count() == 2
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_connected_components_leaves_only_result_in_scratch_space(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    components_df = connected_components(
        spark.range(100).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert sorted_rows(components_df.groupBy("component").count().select("count")) == [
        (101,)
    ]


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.overwrite(
        spark.range(8, numPartitions=4).selectExpr("nullif(id, 0) AS key", "0 AS total")
    )
    pre_upsert_df = table.read()

    table.upsert(make_df(spark, SCHEMA, [(None, 1), (9, 1), (9, 2)]))

    assert sorted_rows(table.read()) == [
        (None, 1),
        *((key, 0) for key in range(1, 8)),
        (9, 1),
        (9, 2),
    ]
    assert list(table.snapshot().layers.values()) == [8, 3]
    assert pre_upsert_df.agg(F.sum("total")).first()[0] == 0


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.overwrite(spark.range(1000).selectExpr("id AS key", "0 AS total"))
    base_files = set(table.read().inputFiles())
    for change in range(1, 11):
        assert bool(table.obsolete_folders()) == (change > 8)
        table.upsert(make_df(spark, SCHEMA, [(0, change), (change, change)]))

    assert list(table.snapshot().layers.values()) == [1000, 9, 2, 2]
    assert sorted_rows(table.read().filter("total > 0")) == [
        (0, 10),
        *((n, n) for n in range(1, 11)),
    ]
    current_files = set(table.read().inputFiles())
    assert base_files < current_files and table.read().count() == 1000
    assert not any(
        folder in file for folder in table.obsolete_folders() for file in current_files
    )


def test_upsert_records_loads_including_empty_ones(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, [(None, 1), (1, 1), (2, 1)]), loads=["a"])
    table.upsert(make_df(spark, SCHEMA, []), loads=["a", "b"])
    assert table.snapshot().loads == ["a", "b"]
    lookup_df = make_df(spark, SCHEMA, [(None, 5), (2, 5), (3, 5)])
    assert sorted_rows(table.rows_of(lookup_df)) == [(None, 1), (2, 1)]
