"""Fault injection helpers that fail a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tillstar.storage.filesystem import Location
from tillstar.storage.tables import Table


@contextmanager
def failing_write(table_folder: str) -> Iterator[None]:
    """The block must fail as it completes a load of `table_folder`, such as "gold/fact_sales"."""
    original_rename = Location.rename

    def fail_or_rename(source: Location, target: Location) -> None:
        if f"/{table_folder}/" in str(target):
            raise OSError("made-up storage failure")
        original_rename(source, target)

    with patch.object(Location, "rename", fail_or_rename):
        with pytest.raises(Exception, match="made-up storage failure"):
            yield


def remove_last_checkpoint_commit(table: Table) -> None:
    """Simulate the stream into `table` crashing between a batch write and its checkpoint commit."""
    commits_dir = (
        Path(table.checkpoint_folder("stream").removeprefix("file:")) / "commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)
