"""Small-file I/O and directory listings through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory on HDFS, an object store or local disk. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist and return its path."""
        self._files.mkdirs(self._locate(name))
        return self / name

    def move(self, source: str, target: str) -> None:
        """Rename a fully written file or directory. The target must not exist."""
        self.make(posixpath.dirname(target))
        if self.exists(target) or not self._files.rename(
            self._locate(source), self._locate(target)
        ):
            raise FileExistsError(
                f"cannot publish {self / target}; the name may be taken"
            )

    def write_json(self, name: str, content: object) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_json(self, name: str) -> dict:
        if not self.exists(name):
            raise FileNotFoundError(self / name)
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._hadoop_path(self / name)


def get_file_name(path: Column, is_uri: bool) -> Column:
    """Extract the logical file name from a path. Spark part files use the name of their parent directory."""
    name = F.regexp_extract(
        F.substring_index(path, "/", -2), r"([^/]++)(?:/part-.*)?$", 1
    )
    name = _url_decode(name) if is_uri else name
    return F.when(
        name.startswith("file_name="),
        _url_decode(F.regexp_replace(name, "^file_name=", "")),
    ).otherwise(name)


def _url_decode(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
