"""Tests that streams list and read batches of many small files using few parallel tasks."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
import pytest

from claimsift.session import default_settings
from claimsift.sources.tables import stream_files, stream_table, table_path

FILE_COUNT = 600


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Create a source directory whose ``claim_files`` table has one Parquet file per row."""
    source_dir = str(tmp_path_factory.mktemp("source"))
    table_dir = Path(table_path(source_dir, "claim_files"))
    table_dir.mkdir()
    for file_id in range(FILE_COUNT):
        pyarrow.parquet.write_table(
            pa.table({"file_id": [file_id]}), table_dir / f"{file_id}.parquet"
        )
    return source_dir


def run_stream_to_completion(stream_df, checkpoint_dir):
    """Process all available input and return the collected rows and the task count per stage."""
    rows = []
    tracker = stream_df.sparkSession.sparkContext.statusTracker()
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(query.runId)))
    return rows, [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]


def test_stream_table_limits_file_listing_tasks(spark, source, output_dir):
    rows, task_counts = run_stream_to_completion(
        stream_table(spark, source, "claim_files"), output_dir
    )
    assert sorted(row.file_id for row in rows) == list(range(FILE_COUNT))
    assert max(task_counts) <= 4 * spark.sparkContext.defaultParallelism


def test_stream_files_limits_listing_and_read_tasks(spark, source, output_dir):
    rows, (listing_tasks, read_tasks) = run_stream_to_completion(
        stream_files(spark, source), output_dir
    )
    cores = spark.sparkContext.defaultParallelism
    assert len(rows) == len({bytes(row.content) for row in rows}) == FILE_COUNT
    assert listing_tasks <= 4 * cores and read_tasks <= cores + 1


def test_stream_uses_caller_session_and_config(spark, source, output_dir):
    overrides = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "3"}
    with default_settings(spark, overrides):
        conf_before = spark.conf.getAll
        stream_df = stream_files(spark, source)
        assert spark.conf.getAll == conf_before
    _, (listing_tasks, _) = run_stream_to_completion(stream_df, output_dir)
    query = stream_df.writeStream.start(format="noop", checkpointLocation=output_dir)
    active_ids = [active_query.id for active_query in spark.streams.active]
    query.stop()
    assert listing_tasks == 3 and query.id in active_ids
