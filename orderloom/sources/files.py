"""Directory listing and small-file I/O for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._hadoop_path = self._hadoop("Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def move(self, path: str) -> None:
        """Move this file or folder to ``path``, which must not already exist."""
        target = self._hadoop("Path")(path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._hadoop_path, target
        ):
            raise FileExistsError(path)

    def matches(self) -> list[str]:
        """List the paths matching this glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._hadoop_path) or ()
        ]

    def files(self) -> list[str]:
        """List the files matching this path or glob pattern, expanding matched folders non-recursively."""
        statuses = self._system.globStatus(self._hadoop_path)
        if not statuses:
            raise FileNotFoundError(self.path)
        entries = (
            entry
            for status in statuses
            for entry in self._system.listStatus(status.getPath())
        )
        return [entry.getPath().toString() for entry in entries if entry.isFile()]

    def last_match(self) -> str | None:
        """Return the last path in :meth:`matches` without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._hadoop_path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Overwrite the file atomically, so readers never see a partial write."""
        rename_option = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(self._write_draft(content), self._hadoop_path, options)

    def publish_text(self, text: str) -> None:
        """Like :meth:`write_text`, but fail if the path already exists."""
        temp_path = self._write_draft(text.encode("utf-8"))
        if self.exists() or not self._system.rename(temp_path, self._hadoop_path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.path)

    def _write_draft(self, content: bytes):
        temp_path = self._hadoop("Path")(
            self._hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        folder_id = uuid.uuid4().hex
        self.name = f"{label}-{folder_id}"
        self._signature = f"_RUN-{folder_id}"
        super().__init__(spark, f"{parent}/{self.name}")
        if not self._system.mkdirs(self._hadoop_path):
            raise OSError(f"Cannot create {self.path}.")
        self._system.deleteOnExit(self._hadoop_path)

    def keep(self) -> None:
        """Cancel the folder's deletion on application exit."""
        self._system.cancelDeleteOnExit(self._hadoop_path)

    def put_in_place(self, path: str) -> None:
        """Move the folder to its final path and keep it. An empty marker file records ownership."""
        self._system.create(
            self._hadoop("Path")(self._hadoop_path, self._signature)
        ).close()
        self.move(path)
        self.keep()
        self.path, self._hadoop_path = path, self._hadoop("Path")(path)

    def is_in_place(self) -> bool:
        """Return whether the final path still contains this folder's marker file."""
        return self._system.exists(
            self._hadoop("Path")(self._hadoop_path, self._signature)
        )

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)
        self._system.cancelDeleteOnExit(self._hadoop_path)
