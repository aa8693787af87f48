"""Fault injection for simulating a job that fails mid-write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_while_writing(path_part: str) -> Iterator[None]:
    """Fail the write whose path contains ``path_part``, leaving a corrupt file, and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if path_part not in path:
            return original_write(writer, path)
        # Simulate a truncated Parquet file by writing only the magic bytes.
        (Path(path) / "part-00000.parquet").write_bytes(b"PAR1")
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
