"""Rows handed to a user's own client in two phases, so that each is delivered once.

Every task opens a client, stages its rows and returns a receipt. When all tasks
have ended, Spark's driver commits the receipts, or discards everything if the
job failed. What failed or repeated tasks staged has no receipt and never counts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Protocol

import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class Client(Protocol):
    """Stages the rows of one task."""

    def write(self, row: Row) -> None: ...

    def close(self, failed: bool) -> str:
        """Free the client's resources; the receipt for what it staged (not used if the task failed)."""


class Target(Protocol):
    """Where rows go; sent to every task."""

    def open(self, partition: int, attempt: int) -> Client: ...

    def commit(self, receipts: list[str]) -> None:
        """Make all that the receipts stand for visible, and nothing else."""

    def discard(self) -> None:
        """Forget what any task staged."""


class Receipt(WriterCommitMessage):
    def __init__(self, text: str) -> None:
        self.text = text


class TwoPhaseWriter(DataSourceWriter):
    def __init__(self, target: Target) -> None:
        self.target = target

    def write(self, rows: Iterator[Row]) -> Receipt:
        task = TaskContext.get()
        client = self.target.open(task.partitionId(), task.taskAttemptId())
        try:
            for row in rows:
                client.write(row)
        except BaseException:
            client.close(failed=True)
            raise
        return Receipt(client.close(failed=False))

    def commit(self, messages: list[Receipt | None]) -> None:
        self.target.commit([m.text for m in messages if m is not None])

    def abort(self, messages: list[Receipt | None]) -> None:
        self.target.discard()


def write_with_client(df: DataFrame, target: Target) -> None:
    """Deliver every row of ``df`` to ``target`` once, or none if the job fails."""
    name = f"client_{uuid.uuid4().hex}"

    class ClientSink(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite) -> TwoPhaseWriter:
            return TwoPhaseWriter(target)

    df.sparkSession.dataSource.register(ClientSink)
    df.write.format(name).mode("append").save()


class JsonLines:
    """A target that writes JSON lines to ``<folder>/<load>``, a folder on a file system that all tasks share.

    The folder appears when the load is complete. A load whose name exists is
    not delivered again, so a repeated job or micro-batch that names its load
    adds nothing.
    """

    def __init__(self, folder: str, load: str | None = None) -> None:
        self.folder, self.load = folder, load or uuid.uuid4().hex
        self.run = uuid.uuid4().hex

    def _files(self) -> tuple[pyarrow.fs.FileSystem, str, str]:
        files, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        return files, f"{root}/.staged-{self.run}", f"{root}/{self.load}"

    def open(self, partition: int, attempt: int) -> JsonLinesFile:
        files, staged, _ = self._files()
        files.create_dir(staged)
        return JsonLinesFile(files, f"{staged}/part-{partition:05d}-{attempt}.json")

    def commit(self, receipts: list[str]) -> None:
        files, staged, final = self._files()
        files.create_dir(staged)
        if files.get_file_info(final).type != pyarrow.fs.FileType.NotFound:
            return self.discard()
        for info in files.get_file_info(pyarrow.fs.FileSelector(staged)):
            if info.path not in receipts:
                files.delete_file(info.path)
        files.move(staged, final)

    def discard(self) -> None:
        files, staged, _ = self._files()
        if files.get_file_info(staged).type != pyarrow.fs.FileType.NotFound:
            files.delete_dir(staged)


class JsonLinesFile:
    def __init__(self, files: pyarrow.fs.FileSystem, path: str) -> None:
        self.path, self.out = path, files.open_output_stream(path)

    def write(self, row: Row) -> None:
        self.out.write(json.dumps(row.asDict(), ensure_ascii=False, default=str).encode() + b"\n")

    def close(self, failed: bool) -> str:
        self.out.close()
        return self.path
