"""File operations for any Hadoop-compatible file system, and scratch space shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.errors import WarehouseError
from stowhouse.session import is_local, session_settings

_RESULTS_DIR_KEY = "spark.stowhouse.results.dir"


class Storage:
    """Wrapper for the Hadoop file system containing ``root``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, adding the scheme and resolving it against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(self._streams.toByteArray(stream)).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file into an existing folder. Raise ``WarehouseError`` if the target exists or the move fails."""
        destination = self._path(target)
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise WarehouseError(f"cannot move {source} to {target}")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Move files to their target paths concurrently, since moves are I/O-bound."""
        with ThreadPoolExecutor(
            max_workers=min(32, 1 + len(source_to_target) // 32)
        ) as pool:
            list(
                pool.map(self.move, source_to_target.keys(), source_to_target.values())
            )

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match the glob ``pattern``, relative to ``folder``."""
        statuses = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def make_path_resolver() -> Callable[[str], tuple]:
    """Return an executor-side function that resolves a Spark path to an Arrow file system and a path within it."""
    filesystem_cache = {}

    # Nested, with a local import, so that executors do not need this package installed.
    def resolve_path(path):
        import pyarrow.fs

        scheme, _, rest = path.partition(":")
        host, _, relative_path = (
            rest[2:].partition("/")
            if rest.startswith("//")
            else ("", "", rest.lstrip("/"))
        )
        if (scheme, host) not in filesystem_cache:
            uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
            filesystem_cache[scheme, host] = pyarrow.fs.FileSystem.from_uri(uri)
        filesystem, root = filesystem_cache[scheme, host]
        return filesystem, f"{root.rstrip('/')}/{relative_path}"

    return resolve_path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path`` and ``size_bytes`` for every data file under a path, without opening any file."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.select("path", F.col("length").alias("size_bytes"))
    # Coalesce because Spark plans tasks by file size, even though no content is read.
    return files.coalesce(spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for intermediate data, in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise WarehouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="stowhouse-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{spark.conf.get(_RESULTS_DIR_KEY, None) or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in the shared folder and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, purpose)
    storage = Storage(spark, folder)
    storage.make_folder(folder)
    try:
        yield folder
    finally:
        storage._fs.delete(storage._path(folder), True)


@contextmanager
def owned_results(spark: SparkSession) -> Iterator[None]:
    """Clean up the files backing the DataFrames that this session's jobs return inside the ``with`` block.

    The files are deleted on exit, so write or collect any results before then.
    """
    with scratch_folder(spark, "results") as folder, session_settings(
        spark, {_RESULTS_DIR_KEY: folder}
    ):
        yield


def materialize(df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write an intermediate result to shared storage and read it back.

    The result is computed once and survives executor loss. The planner also gets accurate size statistics:
    a join broadcasts the result only if its files are small, and otherwise uses a plain shuffle join that
    adaptive query execution can optimize for skew. Files are written under ``scratch``. Omit it if the result
    is read after the caller returns, to use the enclosing ``owned_results`` folder or else the shared folder.
    """
    path = (
        f"{scratch}/step-{uuid.uuid4().hex}"
        if scratch
        else new_scratch_path(df.sparkSession, "step")
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
