"""Helpers for reading extracts as streams and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlens.operators.frames import create_literal_df
from wardlens.sources.folders import Folder
from wardlens.sources.outputs import resolve_output_folder
from wardlens.sources.schema import Table
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.tables import Location, extract_path, verify_extract

_CHECKPOINT_DIR = "_checkpoint"
_MONITOR_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. With ``poll_every`` (e.g. ``"1 minute"``), a job runs until stopped."""

    files_per_batch: int = 1000
    poll_every: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def prepare_stream_folder(
    spark: SparkSession, output_dir: Location | None, job_name: str, **parameters: int
) -> Folder:
    """Validate and return the folder for a job's tables and checkpoint.

    It must be empty or hold a checkpoint for the same job and parameters. Resuming from tables that were built
    with a different configuration, or whose checkpoint is missing, would silently produce incorrect results.
    """
    folder = resolve_output_folder(spark, output_dir, job_name)
    label = ".".join(
        [job_name, *(f"{name}-{value}" for name, value in sorted(parameters.items()))]
    )
    checkpoint = folder / _CHECKPOINT_DIR
    if folder.find("*/*") and not checkpoint.find(label):
        raise ValueError(
            f"{folder.path} is in use but has no checkpoint of {label}; choose another output folder"
        )
    checkpoint.mark(label)
    return folder


def _create_extract_verifier(
    spark: SparkSession, source: Location, extract: Table
) -> Callable[[], None]:
    """Verify an extract's current files and return a callback that verifies newly arrived files."""
    verified_files = verify_extract(spark, source, extract)
    return lambda: verified_files.update(
        verify_extract(spark, source, extract, verified_files)
    )


def _read_extract_stream(
    spark: SparkSession, source: Location, extract: Table, trigger_config: TriggerConfig
) -> DataFrame:
    # The streaming file source rejects a single-file path, but accepts a glob that matches a file or a folder.
    pattern = extract_path(source, f"{{{extract.name}}}")
    return (
        spark.readStream.schema(extract.ddl)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )


def create_empty_extract(spark: SparkSession, extract: Table) -> DataFrame:
    """Return an empty DataFrame with the extract's schema, from which a job derives its table schemas."""
    return create_literal_df(spark, [], extract.ddl).limit(0)


def _run(
    writer: DataStreamWriter,
    output: Folder,
    trigger_config: TriggerConfig,
    monitor: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming query until it catches up or is stopped, calling ``monitor`` periodically and at the end."""
    trigger = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", (output / _CHECKPOINT_DIR).path)
        .trigger(**trigger)
        .start()
    )
    try:
        while not query.awaitTermination(_MONITOR_INTERVAL_SECONDS):
            monitor()
    finally:
        query.stop()
    monitor()


def run_append_stream(
    source: Location,
    extract: Table,
    transform: Callable[[DataFrame], DataFrame],
    output: Folder,
    table_name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream an extract through ``transform``, append the result to ``table_name`` exactly once, and return the table.

    Spark's file sink has no pre-batch hook. If a file with a missing column arrives while the job is running,
    the job fails within a minute, but may already have processed the file.
    """
    verify_new_files = _create_extract_verifier(output.spark, source, extract)
    path = (output / table_name).path
    stream_df = transform(
        _read_extract_stream(output.spark, source, extract, trigger_config)
    )
    _run(
        stream_df.writeStream.format("parquet").option("path", path),
        output,
        trigger_config,
        verify_new_files,
    )
    return output.spark.read.schema(stream_df.schema).parquet(path)


def run_micro_batches(
    source: Location,
    extract: Table,
    transform: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[DataFrame, int], None],
    output: Folder,
    trigger_config: TriggerConfig,
) -> None:
    """Stream an extract through ``transform`` and call ``process_batch(batch_df, version)`` for each micro-batch.

    Versions start at 1. On restart, Spark replays the unfinished batch with the same rows and version, so
    ``process_batch`` must read its tables as of ``version - 1`` and write them as ``version``. A file with a
    missing column fails the job before any of its rows are applied.
    """
    verify_new_files = _create_extract_verifier(output.spark, source, extract)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if trigger_config.poll_every:
            verify_new_files()
        with scratch_scope():
            process_batch(batch_df, batch_id + 1)

    stream_df = transform(
        _read_extract_stream(output.spark, source, extract, trigger_config)
    )
    _run(stream_df.writeStream.foreachBatch(run_batch), output, trigger_config)
