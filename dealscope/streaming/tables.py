"""Streaming sources and bucketed state tables.

``BucketedTable`` keeps the result of a stateful stream.  Groups are dealt to
buckets by a hash, and a micro-batch reads and rewrites only the buckets of the
groups it touches, so its work follows what changed, not the size of the state.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.schemas import TABLES
from dealscope.sources.workspace import complete_folders

BUCKETS = 64
_MANIFEST = "bucket int, folders array<string>"


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly the table ``name`` in ``folder``.

    A file stream needs a folder or a glob; the glob matches a table stored
    as one file as well as one stored as a folder of files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream with its fixed schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_glob(folder, name))


def event_time(c: str) -> Column:
    """A zoned event time for watermarks: the zone-free wall clock read as UTC.

    Watermarks need a zoned timestamp; reading the wall clock as UTC keeps
    hour boundaries on wall-clock hours whatever the session time zone.
    """
    t = F.col(c)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.date_part(F.lit("SECOND"), t), F.lit("UTC"),
    )


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB unless the session chose a provider.

    De-duplication state holds every id ever seen; RocksDB keeps it on
    local disk with checkpoints in shared storage instead of on the heap.
    A provider set explicitly on the session is left alone.
    """
    if spark.conf.get(STATE_PROVIDER_SETTING, None) is None:
        spark.conf.set(STATE_PROVIDER_SETTING, ROCKSDB_PROVIDER)


def run_to_end(query_writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written below ``path`` the first time, read back from there after that.

    Each attempt has a folder of its own, and only one that finished counts.
    """
    spark = df.sparkSession
    if not complete_folders(spark, f"{path}/*"):
        df.write.parquet(f"{path}/{uuid.uuid4().hex[:12]}")
    return spark.read.schema(df.schema).parquet(complete_folders(spark, f"{path}/*")[0])


class BucketedTable:
    """Per-group results under ``root``, in buckets by a hash of the group.

    A batch writes the buckets of the groups it touched, whole, to
    ``root/versions/<batch>``, and then a manifest that names the folders of
    every bucket's latest version.  Reads go through the newest manifest, so
    they open a bucket's current files only, however old the table is.  A
    retried batch starts from the manifest before it and replaces its own
    output.  Folders that this object wrote go once no manifest needs them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, groups: list[str], buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.groups = groups
        self.bucket = F.pmod(F.xxhash64(*groups), F.lit(buckets)).cast("int").alias("bucket")
        self._written: dict[int, str] = {}

    def _manifest(self, before: int | None = None) -> dict[int, list[str]]:
        """Folders of each bucket after the last batch (older than ``before`` if given)."""
        done = complete_folders(self.spark, f"{self.root}/manifests/*")
        if before is not None:
            done = [path for path in done if int(path.rsplit("/", 1)[1]) < before]
        return {r["bucket"]: r["folders"] for r in self.spark.read.schema(_MANIFEST).parquet(done[-1]).collect()} if done else {}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _matches(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Rows whose group is (or is not) among ``keys``; null is a value like others."""
        named = keys.select(*[F.col(g).alias(f"_t{i}") for i, g in enumerate(self.groups)]).distinct()
        same = [F.col(g).eqNullSafe(F.col(f"_t{i}")) for i, g in enumerate(self.groups)]
        return rows.join(named, reduce(Column.__and__, same), how)

    def current(self, before: int | None = None) -> DataFrame:
        """All rows after the last batch (older than ``before`` if given)."""
        return self._read([folder for folders in self._manifest(before).values() for folder in folders])

    def touched(self, keys: DataFrame, before: int) -> DataFrame:
        """Rows of the groups present in ``keys``, read from their buckets only."""
        wanted = {r["bucket"] for r in keys.select(self.bucket).distinct().collect()}
        folders = [folder for bucket, of in self._manifest(before).items() if bucket in wanted for folder in of]
        return self._matches(self._read(folders), keys, "left_semi")

    def _write_buckets(self, rows: DataFrame, path: str) -> dict[int, str]:
        """Write rows with a folder for each bucket; returns those folders."""
        rows.select(*self.schema.fieldNames(), self.bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/bucket=*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return {int(f.getPath().getName().split("=")[1]): f.getPath().toString() for f in found}

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the groups that ``rows`` holds, as batch ``batch_id``; all others stay."""
        before, path = self._manifest(batch_id), f"{self.root}/versions/{batch_id:012d}"
        changed = self._write_buckets(rows, f"{path}/changed")
        old = [folder for bucket in changed for folder in before.get(bucket, [])]
        others = self._matches(self._read(old), self._read(list(changed.values())), "left_anti")
        kept = self._write_buckets(others, f"{path}/kept") if old else {}
        after = before | {bucket: [folder, *([kept[bucket]] if bucket in kept else [])] for bucket, folder in changed.items()}
        manifest = self.spark.createDataFrame(list(after.items()), _MANIFEST)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifests/{batch_id:012d}")
        self._written[batch_id] = path
        self._forget([before, after])

    def _forget(self, manifests: list[dict[int, list[str]]]) -> None:
        """Delete versions written by this object that neither the last manifest nor the one before it names."""
        needed = {folder.rsplit("/", 3)[1] for manifest in manifests for folders in manifest.values() for folder in folders}
        for batch_id, path in list(self._written.items()):
            if f"{batch_id:012d}" not in needed:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                del self._written[batch_id]
