"""Tables that ``foreachBatch`` writes micro-batch by micro-batch.

A batch's rows appear at once, by renaming a finished folder, and only once:
when the batch runs again, what it wrote before stays. So another stream can
read a table's folder while it grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import COMPRESSION, store


def file_system(spark: SparkSession, path: str):
    """Hadoop path and the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


class BatchTable:
    """Rows appended batch by batch; a batch that runs again adds nothing.
    Within a batch, rows may lie in folders by the columns ``parts``."""

    def __init__(self, spark: SparkSession, path: str, parts: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts

    def create(self) -> str:
        """Make the folder, so that a stream can watch it."""
        place, fs = file_system(self.spark, self.path)
        fs.mkdirs(place)
        return self.path

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Store a batch's rows and return them as stored."""
        path = f"{self.path}/batch={batch_id}"
        place, fs = file_system(self.spark, path)
        if not self.has(batch_id):
            unfinished = f"{self.path}/_{uuid.uuid4().hex}"
            store(df, unfinished, self.parts)
            if not fs.rename(file_system(self.spark, unfinished)[0], place):
                raise OSError(f"could not name {path}")
        return self.spark.read.parquet(path)

    def has(self, batch_id: int) -> bool:
        place, fs = file_system(self.spark, f"{self.path}/batch={batch_id}")
        return fs.exists(place)

    def write_state(self, batch_id: int, df: DataFrame) -> DataFrame:
        """``write`` for rows that a stateful operator gives. It has to run once
        per batch, also when a batch that runs again needs no rows from it."""
        if self.has(batch_id):
            df.write.format("noop").mode("overwrite").save()
        return self.write(batch_id, df)

    def batches(self, numbers: list[int]) -> DataFrame:
        """The rows of some batches, with their ``batch``."""
        paths = [f"{self.path}/batch={n}" for n in numbers]
        return self.spark.read.option("basePath", self.path).parquet(*paths)

    def rows(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those of batches before one; None before the first."""
        root, fs = file_system(self.spark, self.path)
        if not fs.exists(root) or not any(s.getPath().getName()[0] not in "._" for s in fs.listStatus(root)):
            return None
        found = self.spark.read.parquet(self.path)
        found = found if before is None else found.filter(F.col("batch") < before)
        return found.drop("batch")

    def unseen(self, batch_id: int, df: DataFrame, keys: list[str], time: str) -> DataFrame:
        """One row per key of ``df``, without those that earlier batches hold.

        A row seen again has the same ``time``, so only history from the
        earliest time in ``df`` on is read.
        """
        once, earlier = df.dropDuplicates(keys), self.rows(before=batch_id)
        if earlier is None:
            return once
        first = df.agg(F.min(time)).first()[0]
        return once.join(earlier.filter(F.col(time) >= F.lit(first)).select(*keys), keys, "left_anti")


class KeyedTable:
    """One row per key, in hash buckets: a batch rewrites only the buckets that
    its keys fall into.

    ``merge`` reduces rows with equal keys to one; it must give the same result
    when rows are merged again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        buckets: int = 64,
    ):
        self.stored = BatchTable(spark, path, ("bucket",))
        self.key, self.merge, self.buckets = key, merge, buckets
        self._written: set[str] = set()

    def _versions(self, before: float = float("inf")) -> dict[int, list[str]]:
        """Every bucket's folders by batches before one, oldest first."""
        pattern, fs = file_system(self.stored.spark, f"{self.stored.path}/batch=*/bucket=*")
        found: dict[int, list[tuple[int, str]]] = {}
        for status in fs.globStatus(pattern) or ():
            place = status.getPath()
            batch, bucket = (int(p.getName().split("=")[1]) for p in (place.getParent(), place))
            if batch < before:
                found.setdefault(bucket, []).append((batch, place.toString()))
        return {bucket: [path for _, path in sorted(paths)] for bucket, paths in found.items()}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.stored.spark.read.parquet(*paths)

    def upsert(self, batch_id: int, rows: DataFrame) -> list[int]:
        """Merge a batch's rows into the table; returns the buckets rewritten."""
        number = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in rows.select(number).distinct().collect())  # at most all buckets
        versions = self._versions(batch_id)
        old = [versions[bucket][-1] for bucket in touched if bucket in versions]
        merged = self.merge(self._read(old).unionByName(rows) if old else rows)
        self.stored.write(batch_id, merged.withColumn("bucket", number))
        self._written |= {f"batch={batch_id}/bucket={bucket}" for bucket in touched}
        self._free(versions)
        return touched

    def _free(self, versions: dict[int, list[str]]) -> None:
        """Delete what this process wrote and a finished batch has replaced."""
        for paths in versions.values():
            for path in paths[:-1]:
                name = "/".join(path.split("/")[-2:])
                if name in self._written:
                    place, fs = file_system(self.stored.spark, path)
                    fs.delete(place, True)
                    self._written.discard(name)

    def rows(self) -> DataFrame | None:
        """The table as it stands; None before its first row."""
        newest = [paths[-1] for paths in self._versions().values()]
        return self._read(newest) if newest else None


class VersionedTable:
    """A table kept as versions, one per micro-batch: batch N writes version N
    from the newest earlier one, so a batch that runs again writes the same."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        jvm = self.spark._jvm
        root, fs = file_system(self.spark, self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v") and name[1:].isdigit() and fs.exists(done):
                out.append(int(name[1:]))
        return sorted(out)

    def _dir(self, version: int) -> str:
        return f"{self.path}/v{version:012d}"

    def previous(self, batch_id: int) -> DataFrame | None:
        """The newest version written by an earlier batch, if any."""
        earlier = [v for v in self._versions() if v < batch_id]
        return self.spark.read.parquet(self._dir(earlier[-1])) if earlier else None

    def version(self, batch_id: int) -> DataFrame | None:
        """The version that a batch wrote, if it has run before."""
        return self.spark.read.parquet(self._dir(batch_id)) if batch_id in self._versions() else None

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Store a version; of those written here, only the one before is kept."""
        df.write.mode("overwrite").parquet(self._dir(batch_id), compression=COMPRESSION)
        self._written = [v for v in self._written if v != batch_id] + [batch_id]
        while len(self._written) > 2:
            place, fs = file_system(self.spark, self._dir(self._written.pop(0)))
            fs.delete(place, True)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(self._dir(versions[-1])) if versions else None
