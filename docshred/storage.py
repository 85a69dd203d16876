"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Storage:
    """Wrapper for the file system at ``location``. Handles marker files and paths; table data goes through Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(str(location)).getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def _glob(self, folder: str, pattern: str):
        return self._fs.globStatus(self._path(join(escape_glob(folder), pattern))) or []

    def count(self, folder: str, pattern: str) -> int:
        """Count the paths under ``folder`` that match a glob pattern."""
        return len(self._glob(folder, pattern))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match a glob pattern."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._glob(folder, pattern)
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(str(path))).toString()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_bytes(self, path: str, data: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(data)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self._write_bytes(path, text.encode())

    def publish_bytes(self, path: str, data: bytes) -> None:
        """Write a small file atomically, so readers see either the previous version or the complete new one."""
        temp_path = join(posixpath.dirname(path), f"_writing-{uuid.uuid4().hex}")
        self._write_bytes(temp_path, data)
        self.publish(temp_path, path)

    def publish(self, temp_path: str, target: str) -> None:
        """Atomically rename a completed file to ``target``, replacing any existing version."""
        source = self._path(temp_path)
        destination = self._path(target)
        if self._fs.exists(destination):
            rename_enum = self._java("org.apache.hadoop.fs.Options").Rename
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(source, destination, options)
        elif not (
            self._fs.mkdirs(destination.getParent())
            and self._fs.rename(source, destination)
        ):
            raise OSError(f"the file system refused to rename {temp_path} to {target}")

    def scratch_folder(self, parent: str, prefix: str) -> ScratchFolder:
        return ScratchFolder(self, parent, prefix)


def require_output_outside_source(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise ``ValueError`` if the output folder is the source folder or is inside it. Call this before writing."""
    source_uri, output_uri = (
        Storage(spark, path).absolute(path).rstrip("/") + "/"
        for path in (source, output)
    )
    if output_uri.startswith(source_uri):
        raise ValueError(
            f"the output folder {output} must lie outside the source folder {source}"
        )


class ScratchFolder:
    """A temporary folder with a random name. These are the only paths the library ever deletes.

    It is deleted when its ``with`` block exits. Otherwise it is deleted on application exit, unless ``keep`` is called.
    """

    def __init__(self, storage: Storage, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._fs, self._made = storage._fs, storage._path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def keep(self) -> None:
        self._fs.cancelDeleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.remove()
