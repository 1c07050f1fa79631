"""Directory listings and small state records on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def modified_at(self, path: str) -> int:
        """Return the modification time in milliseconds since the epoch."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def names(self, folder: str) -> list[str]:
        """List the entry names visible to Spark, sorted; empty if the directory does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents unless the path already exists."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. ``target`` must not exist, but its parent directory must."""
        fs, source_path = self._locate(source)
        target_path = self._path(target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target}")

    def write_record(self, path: str, record: dict) -> None:
        """Write a small record as JSON, replacing any previous value.

        A record is stored as a directory with two numbered versions. Only the older one is ever
        overwritten, so an interrupted write leaves the current value intact.
        """
        version = self._newest_copy(path)["number"] + 1
        self.write_bytes(
            f"{path}/{version % 2}.json",
            json.dumps({"number": version, "record": record}).encode(),
        )

    def read_record(self, path: str) -> dict:
        """Return the latest fully written record, or an empty dict if there is none."""
        return self._newest_copy(path)["record"]

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(content)

    def _newest_copy(self, path: str) -> dict:
        versions = [{"number": 0, "record": {}}]
        for name in self.names(path):
            fs, hadoop_path = self._locate(f"{path}/{name}")
            with closing(fs.open(hadoop_path)) as stream, suppress(
                json.JSONDecodeError
            ):
                versions.append(json.loads(stream.readAllBytes()))
        return max(versions, key=lambda version: version["number"])

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique directory path, deleted on success and kept for recovery on failure."""
        work_dir = f"{parent}/{uuid.uuid4().hex}"
        yield work_dir
        fs, hadoop_path = self._locate(work_dir)
        fs.delete(hadoop_path, True)
