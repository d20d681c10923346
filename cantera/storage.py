"""Where stored tables, checkpoints and quarantines live.

Everything is written under one shared folder: the folder the cluster names in
``spark.checkpoint.dir``. Only when a session has none, a fresh folder under the session's
table location (``spark.sql.warehouse.dir``) is used and set on the session. Tables are Parquet folders registered in the session catalog under
their zone (``raw_zone``, ``staging_zone``, ``analytics_zone``).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ZONES = ("raw_zone", "staging_zone", "analytics_zone")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh one if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # The session's table location is shared storage on a cluster; a run gets its own folder.
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{base}/_cantera_checkpoints/{uuid.uuid4().hex}"
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # a session may refuse core settings at runtime; the context keeps it
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives the loss of executors)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _session_conf(spark: SparkSession, settings: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


class TableStore:
    """Parquet tables under ``root/<zone>/<name>``, registered in the session catalog.

    Listing a stored table lists its partition folders on the driver up to
    ``driver_listing_limit`` folders (a day-partitioned table has a few thousand); beyond that
    Spark's distributed listing job takes over. Partition values are read back as text.
    """

    def __init__(self, spark: SparkSession, root: str, driver_listing_limit: int = 4096):
        self.spark = spark
        self.root = root.rstrip("/")
        self.driver_listing_limit = driver_listing_limit

    def _listing(self):
        current = int(self.spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", "32"))
        return _session_conf(self.spark, {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": str(max(current, self.driver_listing_limit)),
            "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        })

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def ensure_zones(self, zones=ZONES) -> None:
        for zone in zones:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {zone} LOCATION '{self.root}/{zone}'")

    def _register(self, zone: str, name: str, partitioned: bool) -> bool:
        """Enters the table in the catalog; False if nothing was written to it yet."""
        self.spark.sql(f"DROP TABLE IF EXISTS {zone}.`{name}`")
        try:
            with self._listing():
                self.spark.sql(f"CREATE TABLE {zone}.`{name}` USING parquet LOCATION '{self.path(zone, name)}'")
        except Exception as exc:  # nothing written yet: the table is registered by its first rows
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            return False
        if partitioned and self.spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
            self.spark.sql(f"MSCK REPAIR TABLE {zone}.`{name}`")
        return True

    def replace(self, df: DataFrame, zone: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh: the table afterwards holds exactly ``df``."""
        self.ensure_zones([zone])
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(zone, name))
        if not self._register(zone, name, bool(partition_by)):
            self._keep_columns(df, zone, name, partition_by)
            self._register(zone, name, True)
        return self.read(zone, name)

    def append(self, df: DataFrame, zone: str, name: str, partition_by: list[str] | None = None) -> None:
        """Adds ``df``'s rows; never de-duplicates."""
        self.ensure_zones([zone])
        writer = df.write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(zone, name))
        self._register(zone, name, bool(partition_by))

    def overwrite_partitions(self, df: DataFrame, zone: str, name: str, partition_by: list[str]) -> None:
        """Replaces only the partitions present in ``df``; other partitions keep their files."""
        self.ensure_zones([zone])
        (df.write.mode("overwrite").format("parquet")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by)
           .save(self.path(zone, name)))
        self._keep_columns(df, zone, name, partition_by)
        self._register(zone, name, True)

    def _keep_columns(self, df: DataFrame, zone: str, name: str, partition_by: list[str]) -> None:
        """Gives a partitioned table that has no row yet its columns, by an empty file."""
        if not self.exists(zone, name):
            empty = "/".join(f"{column}=__HIVE_DEFAULT_PARTITION__" for column in partition_by)
            none = self.spark.createDataFrame([], df.drop(*partition_by).schema)
            none.write.mode("overwrite").parquet(f"{self.path(zone, name)}/{empty}")

    def empty_partitions(self, zone: str, name: str, column: str, values: list[str]) -> None:
        """Replaces the rows of the given partitions by none; other partitions keep their files."""
        schema = self.spark.createDataFrame([], self.read(zone, name).drop(column).schema)
        for value in values:
            schema.write.mode("overwrite").parquet(f"{self.path(zone, name)}/{column}={value}")
        self._register(zone, name, True)

    def version(self, zone: str, name: str) -> str | None:
        """Tells apart the writes of a table: the time at which the last one was committed. None while a write is
        under way, after one that was interrupted, and for a table never written."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(zone, name)}/_SUCCESS")
        files = done.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return str(files.getFileStatus(done).getModificationTime()) if files.exists(done) else None

    def exists(self, zone: str, name: str) -> bool:
        try:
            self.read(zone, name)
            return True
        except Exception as exc:  # missing folder
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def read(self, zone: str, name: str) -> DataFrame:
        """The stored table; partition values are read back as text (ids such as '007' or
        '201804' must not turn into numbers)."""
        with self._listing():
            return self.spark.read.format("parquet").load(self.path(zone, name))


# Layout version of stored tables, logs and stream checkpoints; a new layout gets a new folder,
# so state written by an older layout is never resumed by newer code.
STORE_VERSION = 2


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The warehouse that belongs to one source folder, under the shared root."""
    location = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(location.encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_root(spark)}/cantera-warehouse-{tag}-v{STORE_VERSION}")

