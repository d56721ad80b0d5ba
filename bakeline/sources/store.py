"""Writing result tables.

Results are written as Parquet under a root folder, one folder per table,
inside a namespace folder. The root is a shared, durable location; jobs read
it from the session setting ``spark.checkpoint.dir`` unless a caller passes
one. Each replacement is a new version folder inside the table's folder, so a
failing write leaves the earlier contents in place.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bakeline.sources.tables import path_exists

LOCAL_ROOT_KEY = "spark.bakeline.localWorkDir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: results and stream state go to
    storage every executor and the driver can see, never to a machine-local
    folder. Only a local-mode session without the setting gets a fresh
    temporary folder of its own, kept for the rest of the session.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get(LOCAL_ROOT_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running jobs"
            )
        root = tempfile.mkdtemp(prefix="bakeline-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder of the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


class TableStore:
    """Parquet tables under ``<root>/<namespace>/<table>``."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = "oee"):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/warehouse").rstrip("/")
        self.namespace = namespace

    @property
    def location(self) -> str:
        return f"{self.root}/{self.namespace}"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create_namespace(self) -> None:
        """Register the namespace in the catalog when it is absent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.location}'"
        )

    def current(self, name: str) -> str | None:
        """Folder of the newest complete version of a table, if there is one."""
        if not path_exists(self.spark, self.path(name)):
            return None
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        versions = sorted(str(f.getPath().toString()) for f in files.listStatus(folder) if f.isDirectory())
        return next((v for v in reversed(versions) if path_exists(self.spark, f"{v}/_SUCCESS")), None)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The newest version. A table written in partitions needs its schema:
        without rows it has no files, and values of partitions lose their type."""
        found = self.current(name)
        if found is None:
            raise FileNotFoundError(f"no table {name} under {self.location}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(found)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Replace table ``name`` with the rows of ``df``; return the row count.

        The rows go to a version folder of their own, which counts only once
        the write is complete. Until then, and if it fails at any point,
        readers get the version before; ``df`` may itself read that one.
        Earlier versions stay, for a retention job to remove. In a namespace
        known to the catalog the table can then be queried by name."""
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        version = f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        observed.write.partitionBy(*partition_by or []).parquet(version)
        self.show(name, [version])
        return int(obs.get["rows"])

    def show(self, name: str, folders: list[str]) -> None:
        """Let a name stand for the Parquet files in ``folders``, which lie
        side by side.

        The name is a view, so that it moves to new files and columns in one
        step: readers never find it missing. Without the namespace in the
        catalog there is no name to move."""
        if self.spark.catalog.databaseExists(self.namespace) and all(self._has_files(folder) for folder in folders):
            parent, names = folders[0].rsplit("/", 1)[0], [folder.rsplit("/", 1)[1] for folder in folders]
            files = f"{parent}/{{{','.join(names)}}}" if len(names) > 1 else folders[0]
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.namespace}`.`{name}` AS SELECT * FROM parquet.`{files}`")

    def _has_files(self, folder: str) -> bool:
        """Whether a written folder holds more than the mark of its completion;
        one written in partitions, without rows, does not."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).listStatus(path)
        return any(not f.getPath().getName().startswith(("_", ".")) for f in found)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))


class VersionedTable:
    """A table that grows by loads, any of which can be undone.

    Each load's rows lie in a folder of their own, and a version is a list of
    such folders: publishing one writes only the new rows, however large the
    table is, and then moves the table's name in one step. The ``keep`` latest
    versions stay, the undone ones too; data that none of them uses is removed
    if this object wrote it. With ``restart`` the table begins anew."""

    VERSIONS_SCHEMA = "number long, label string, folders array<string>, row_count long, new_rows long, is_current boolean"

    def __init__(self, store: TableStore, name: str, keep: int = 3, restart: bool = False):
        self.store, self.name, self.keep = store, name, keep
        self.log = f"{name}_versions"
        known = [] if restart or not store.exists(self.log) else store.read(self.log).orderBy("number").collect()
        self.versions = [row.asDict() for row in known]
        self.written: set[str] = set()
        store.create_namespace()

    def current(self) -> dict | None:
        return next((v for v in self.versions if v["is_current"]), None)

    def kept(self) -> DataFrame:
        """The versions kept, one row each."""
        return self.store.spark.createDataFrame(self.versions, self.VERSIONS_SCHEMA)

    def publish(self, rows: DataFrame, label: str) -> None:
        """Show a new version: the current one and ``rows``."""
        last = self.current() or {"folders": [], "row_count": 0}
        folder = f"{self.store.path(self.name)}_loads/{uuid.uuid4().hex}"
        obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        self.written.add(folder)
        new = int(obs.get["rows"])
        number = self.versions[-1]["number"] + 1 if self.versions else 1
        self.versions.append({
            "number": number, "label": label, "folders": [*last["folders"], folder], "row_count": last["row_count"] + new, "new_rows": new, "is_current": False,
        })
        self._switch(number)

    def undo(self) -> None:
        """Show the version before the current one again, if it is kept."""
        at = next((i for i, v in enumerate(self.versions) if v["is_current"]), 0)
        if at:
            self._switch(self.versions[at - 1]["number"])

    def _switch(self, number: int) -> None:
        self.versions = [{**v, "is_current": v["number"] == number} for v in self.versions]
        self.store.show(self.name, self.current()["folders"])
        self.versions = [v for i, v in enumerate(self.versions, self.keep - len(self.versions)) if i >= 0 or v["is_current"]]
        self.store.replace(self.kept().coalesce(1), self.log)
        for folder in self.written - {f for v in self.versions for f in v["folders"]}:
            self._remove(folder)

    def _remove(self, folder: str) -> None:
        """Delete the rows of a load that this object wrote and no version uses."""
        target = self.store.spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(self.store.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
        self.written.discard(folder)
