"""Files and folders on the file systems that Spark reaches."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """File-system calls by path, on whatever system the path names."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def create_new(self, path: str) -> bool:
        """Create an empty file; False if there is one. Of several callers at once, one succeeds."""
        fs, p = self._path(path)
        fs.mkdirs(p.getParent())
        try:
            if fs.getUri().getScheme() == "file":
                # Hadoop's local file system looks first and creates then.
                self._jvm.java.nio.file.Files.createFile(self._jvm.java.io.File(p.toUri().getPath()).toPath(), self._no_attributes())
            else:
                fs.create(p, False).close()
        except Py4JJavaError as e:
            if "AlreadyExists" in e.java_exception.getClass().getName():
                return False
            raise
        return True

    def _no_attributes(self):
        kind = self._jvm.java.nio.file.attribute.FileAttribute
        return self._gateway.new_array(kind, 0)

    def rename(self, src: str, dst: str) -> None:
        fs, s = self._path(src)
        _, d = self._path(dst)
        if fs.exists(d):
            raise FileExistsError(dst)
        if not fs.rename(s, d):
            raise OSError(f"rename {src} -> {dst} failed")

    def delete(self, path: str) -> None:
        fs, p = self._path(path)
        fs.delete(p, True)

    def length(self, path: str) -> int:
        """The bytes of a file, or of all files below a folder."""
        fs, p = self._path(path)
        return fs.getContentSummary(p).getLength()

    def below(self, path: str) -> Iterator[tuple[str, int]]:
        """The path of each file below ``path``, relative to the folder that holds ``path``, and its bytes."""
        fs, p = self._path(path)
        root = fs.makeQualified(p.getParent() or p).toString().rstrip("/") + "/"
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next()
            yield file.getPath().toString().removeprefix(root), file.getLen()
