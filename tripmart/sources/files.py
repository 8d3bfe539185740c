"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so a path may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

HIDDEN_PREFIXES = (".", "_")


def join(folder: str, *names: str) -> str:
    """Join path components. Unlike ``pathlib``, this preserves a URI scheme such as ``hdfs://``."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob metacharacters in a path so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A folder on a Hadoop file system, which may not exist yet. The name ``.`` refers to the path itself."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> str:
        return join(self.path, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every node."""
        return self._file_system.makeQualified(self._locate(".")).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List entry names in code point order, skipping hidden entries as Spark does."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def any_name(self, subfolder: str) -> str | None:
        """Return the name of any non-hidden entry, without iterating over the full listing."""
        entries = self._file_system.listStatusIterator(self._locate(subfolder))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(HIDDEN_PREFIXES):
                return name
        return None

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._file_system.getFileStatus(self._locate(name)).getLen()

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        with self.staging() as staging:
            staging.write_text(name, text)
            if self.has(name) or not self._file_system.rename(
                staging._locate(name), self._locate(name)
            ):
                raise FileExistsError(self / name)

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._file_system.create(self._locate(name), True)) as target:
            target.write(content)

    def write_text(self, name: str, text: str, followed_by: Sequence[str] = ()) -> None:
        """Write ``text`` and then append the contents of the ``followed_by`` files, overwriting any existing file."""
        with closing(self._file_system.create(self._locate(name), True)) as target:
            target.write(text.encode("utf-8"))
            for path in followed_by:
                with closing(self._file_system.open(self._path_class(path))) as source:
                    source.transferTo(target)

    def publish(self, name: str, target: Folder) -> None:
        """Atomically move a completed file or folder into ``target``. An existing file is overwritten."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(
            *(
                self._file_system.makeQualified(folder._locate(name))
                for folder in (self, target)
            ),
            options,
        )

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder that is deleted when the ``with`` block exits."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._locate(name))
        try:
            yield Folder(self.spark, self / name)
        finally:
            self._file_system.delete(self._locate(name), True)

    def temporary(self) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._locate(name))
        self._file_system.deleteOnExit(self._locate(name))
        return Folder(self.spark, self / name)

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self.path if name == "." else self / name)

    @cached_property
    def _path_class(self) -> JavaClass:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._locate(".").getFileSystem(self.spark._jsc.hadoopConfiguration())
