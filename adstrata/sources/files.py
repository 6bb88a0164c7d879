"""Small-file operations on the cluster's file system, using Spark's configured Hadoop client."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.path = self._root.toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._root).isFile()

    def partitions(self, name: str = "") -> list[str]:
        """List leaf `column=value` partition folders as relative paths with a leading slash; empty if unpartitioned."""
        if self._files.getContentSummary(self._child(name)).getDirectoryCount() <= 1:
            return []
        partition_folders = [
            folder
            for folder in self.subfolders(name)
            if "=" in folder.rpartition("/")[2]
        ]
        return [
            leaf
            for folder in partition_folders
            for leaf in self.partitions(folder) or [folder]
        ]

    def subfolders(self, name: str) -> list[str]:
        listing = self._files.listStatus(self._child(name))
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in listing
            if entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size of all files in bytes, or 0 if the folder does not exist."""
        return (
            self._files.getContentSummary(self._root).getLength()
            if self.exists()
            else 0
        )

    def changed_at(self, name: str) -> float:
        """Return the modification time of `name`, in seconds since the epoch."""
        return self._files.getFileStatus(self._child(name)).getModificationTime() / 1000

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, name: str, file_name: str, text: str) -> bool:
        """Atomically create the subfolder `name` containing one file. Return False if another writer created it first.

        On some file systems, renaming a file would silently overwrite a concurrent writer's file. Renaming a
        folder onto an existing one nests it inside instead, which makes the conflict detectable.
        """
        staging_name = f"_{uuid.uuid4().hex}"
        target_path = self._child(name)
        staging_path = self._path_type(target_path.getParent(), staging_name)
        stream = self._files.create(self._path_type(staging_path, file_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(staging_path, target_path):
            if not self.exists(name):
                raise OSError(f"could not create {self.path}/{name}")
            return False
        return not self.exists(f"{name}/{staging_name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by this process."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but on process exit. Creates the folder if needed, as Hadoop only registers existing paths."""
        if not self.exists():
            self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")
