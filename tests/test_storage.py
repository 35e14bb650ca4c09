"""Tests for output folders, keyed tables, scratch storage and text sources."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import IterationState, get_checkpoint_root, materialize
from halfstar.sources.text import parse_rating_lines, read_lines


def test_committed_table_is_not_rebuilt(spark, output):
    output.table("numbers", spark.range(3))
    assert output.table("numbers", lambda: pytest.fail("built twice")).count() == 3


def test_failed_write_is_not_published(spark, output):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish("numbers", write_then_fail)
    assert output.names() == []
    assert output.table("numbers", spark.range(3)).count() == 3


def test_partially_committed_table_is_quarantined_and_rebuilt(spark, output):
    spark.range(1).write.parquet(output.path_of("numbers"))
    assert not output.has("numbers") and output.names() == []
    assert output.table("numbers", spark.range(3)).count() == 3
    assert len(list(Path(output.path).glob("_unfinished-*"))) == 1


def test_multi_table_write_publishes_only_after_validation(spark, output):
    def fail_validation(staged_df):
        assert staged_df.count() == 5
        raise InterruptedError

    columns_by_table = {"even": ["id"], "odd": ["id", "label"], "neither": ["label"]}
    args = (
        columns_by_table,
        lambda: spark.range(5).withColumn("label", lit("x")),
        col("id") % 2,
    )
    with pytest.raises(InterruptedError):
        output.tables(*args, check=fail_validation)
    assert output.names() == []
    even, odd, neither = (sorted(table.collect()) for table in output.tables(*args))
    assert (even, odd, neither) == ([(0,), (2,), (4,)], [(1, "x"), (3, "x")], [])


def test_scratch_tables_created_during_build_are_deleted(spark, output):
    existing_df = materialize(spark.range(2))
    scratch_files = []

    def build():
        (df,) = run_concurrently(spark, lambda: materialize(existing_df))
        scratch_files.extend(df.inputFiles())
        return df

    assert output.table("numbers", build).count() == existing_df.count() == 2
    assert scratch_files and not any(
        Path(path.removeprefix("file:")).exists() for path in scratch_files
    )


def test_empty_partitioned_table_preserves_schema(spark, output):
    empty_df = create_local_dataframe(spark, [], "part string, value int")
    assert (
        output.table("nothing", empty_df, partition_by=["part"]).dtypes
        == empty_df.dtypes
    )


def test_output_folder_cannot_be_reused_for_different_inputs_or_jobs(spark, tmp_path):
    input_file = tmp_path / "input.dat"
    output_dir = str(tmp_path / "results")
    input_file.write_text("one")
    folder = OutputFolder.for_run(spark, output_dir, "job", str(input_file))
    assert OutputFolder.for_run(spark, output_dir, "job", str(input_file)) == folder
    with pytest.raises(FileExistsError):
        OutputFolder.for_run(spark, output_dir, "another job", str(input_file))
    input_file.write_text("changed")
    with pytest.raises(FileExistsError):
        OutputFolder.for_run(spark, output_dir, "job", str(input_file))


def test_scratch_tables_are_written_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(5)).inputFiles())


def test_iteration_state_keeps_only_latest_version(spark):
    state = IterationState()
    initial_df = state.replace(spark.range(5))
    initial_files = [
        Path(path.removeprefix("file:")) for path in initial_df.inputFiles()
    ]
    assert state.replace(initial_df.filter("id > 1")).count() == 3
    assert not any(path.exists() for path in initial_files)


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)


@pytest.mark.parametrize("adds_up", [False, True])
def test_small_upserts_are_compacted_without_rewriting_base_layer(
    spark, output, adds_up
):
    merge_fn = (
        (lambda df: df.groupBy("id").agg(F.sum("value").alias("value")))
        if adds_up
        else None
    )
    table = KeyedTable(output, ("id",), merge_fn)
    table.upsert(spark.range(20_000).withColumn("value", col("id")))
    (base_layer,) = output.names()
    expected = {key: key for key in range(20_000)}

    for step in range(1, 10):
        updates = {step % 3: step, -step: step}
        table.upsert(
            create_local_dataframe(spark, updates.items(), "id bigint, value bigint")
        )
        expected |= {
            key: value + (expected.get(key, 0) if adds_up else 0)
            for key, value in updates.items()
        }

    assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.version() == 9
    assert len(output.names()) - len(table.superseded()) <= 5
    assert output.path_of(base_layer) not in table.superseded()
    assert not [
        path
        for path in table.read().inputFiles()
        for layer in table.superseded()
        if layer in path
    ]


def test_upsert_rejects_duplicate_version(spark, output):
    table = KeyedTable(output, ("id",))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(2), version=4)
    with pytest.raises(ValueError):
        table.upsert(spark.range(2), version=4)


def test_line_ids_preserve_file_order_across_input_splits(spark, setting, tmp_path):
    lines = [f"line {number}" if number % 50 else "" for number in range(900)]
    (tmp_path / "a.dat").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "b.dat").write_bytes("\r\n".join(lines[200:]).encode())
    setting("spark.sql.files.maxPartitionBytes", 700)
    rows = read_lines(spark, str(tmp_path)).collect()
    assert [row.line for row in sorted(rows)] == lines


def test_filter_on_parsed_fields_does_not_reparse_lines(stored):
    parsed_df = parse_rating_lines(stored.read("rating_lines"))
    filtered_df = parsed_df.filter("status = 'ok' and rating > 3").select(
        "user_id", "ts"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )
