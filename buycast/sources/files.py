"""Lightweight file operations on any Hadoop-compatible file system available to the session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a digest that changes when files under the paths or globs are added, removed or rewritten."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.selectExpr(
        f"concat_ws('-', string(count(*)), {digest_expr})"
    ).first()[0]


class FileSystemClient:
    """Client for listing, renaming and small file I/O. Table data is only moved by Spark jobs."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI (with scheme and authority), which is the same on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def move_file(self, source: str, target: str) -> None:
        """Atomically move a file or directory. A file overwrites any existing target file."""
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = self._java_class("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._system.getUri(), self._conf
        )
        self._system.mkdirs(self._system.makeQualified(self._path(target)).getParent())
        file_context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a unique hidden staging directory path next to ``beside`` and delete it on exit."""
        parent_dir = self._system.makeQualified(self._path(beside)).getParent()
        folder = self._path(parent_dir, f".staging-{uuid.uuid4().hex}")
        try:
            yield folder.toString()
        finally:
            self._system.delete(folder, True)

    def _java_class(self, name: str):
        return getattr(self._gateway.jvm, name)
