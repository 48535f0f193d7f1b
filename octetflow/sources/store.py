"""Published tables: each write is a new immutable version, made current only after its checks pass.

A table ``name`` lives under ``<root>/<name>/``. Every publish writes a fresh version
folder, evaluates the checks on metrics gathered during that same write, and only
then drops a ``_PUBLISHED`` marker into the folder. Readers take the newest marked
version, so a failed check or a stop mid-write leaves the previous version current,
and a rerun never has to delete anything it did not make itself.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from octetflow.sources import fs

log = logging.getLogger(__name__)

# Row hashes and ids fill most of a table's files; this codec halves them, where Spark's default one leaves them as they are.
CODEC = "zstd"
PUBLISHED_MARKER = "_PUBLISHED"
COMPACTED_MARKER = "_COMPACTED"


class CheckFailed(RuntimeError):
    """A named check failed; nothing was published."""

    def __init__(self, check_name: str, detail: str):
        super().__init__(f"check '{check_name}' failed: {detail}")
        self.check_name = check_name
        self.detail = detail


def new_run_id() -> str:
    """Sortable, unique id for one run: milliseconds since the epoch plus a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by spark.checkpoint.dir.

    A local session without one gets a fresh scratch folder (everything runs on one
    machine there); on a cluster the setting is required, since a machine-local folder
    would not be shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir to a folder every executor "
                "can reach, or pass an explicit root"
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="octetflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared root and read back, for jobs that use it more than once."""
    path = f"{shared_root(df.sparkSession)}/{label}-{new_run_id()}"
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def namespace_for(data_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    base = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


@dataclass
class Published:
    name: str
    path: str
    metrics: dict = field(default_factory=dict)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> TableStore:
        """The store for tables derived from ``data_dir``, under ``root`` or the shared folder."""
        base = root or f"{shared_root(spark)}/octetflow"
        return cls(spark, f"{base}/{namespace_for(data_dir)}")

    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def versions(self, name: str) -> list[str]:
        """Published version folders of a table, oldest first."""
        out = []
        for entry in fs.list_dir(self.spark, self.folder(name)):
            if entry.is_dir and fs.exists(self.spark, f"{entry.path}/{PUBLISHED_MARKER}"):
                out.append(entry.path)
        return out

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table '{name}' has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def stage(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        check: Callable[[dict, DataFrame], None] | None = None,
        partition_by: tuple[str, ...] = (),
        version: str | None = None,
    ) -> Published:
        """Write ``df`` as a new, not yet current, version of ``name`` and run its checks.

        ``metrics`` are aggregated during the write itself (one pass over the data) and
        handed to ``check`` together with the written rows read back from storage;
        ``check`` raises :class:`CheckFailed` to stop the publish, and the version is
        then removed. Call :meth:`commit` to make a staged version current. ``version``
        names its folder, where tables that belong together share one.
        """
        version = self.folder(name, version or f"v{new_run_id()}")
        observation = None
        if metrics:
            observation = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
            df = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version, compression=CODEC)
        values = dict(observation.get) if observation is not None else {}
        try:
            if check is not None:
                check(values, self.spark.read.parquet(version))
        except Exception:
            fs.remove_own(self.spark, version)
            raise
        return Published(name, version, values)

    def commit(self, *staged: Published) -> None:
        """Make staged versions current, in the order given."""
        for one in staged:
            fs.write_text(self.spark, f"{one.path}/{PUBLISHED_MARKER}", one.name)
            log.info("published %s at %s with %s", one.name, one.path, one.metrics)

    def publish(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        check: Callable[[dict, DataFrame], None] | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> Published:
        """Stage a version of ``name`` and, once its checks pass, make it current."""
        staged = self.stage(name, df, metrics, check, partition_by)
        self.commit(staged)
        return staged

    def publish_and_read(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        published = self.publish(name, df, **kwargs)
        return self.spark.read.parquet(published.path)


class AppendTable:
    """A table that grows by committed runs: ``<path>/run=<key>~<attempt>/`` plus a marker each.

    A run's rows become visible only when its marker exists, so a run that fails its
    checks or stops midway adds nothing. Runs are ordered by key; when a run with the
    same key is repeated (a replayed stream batch), readers take its first committed
    attempt, so replays never duplicate rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self) -> tuple[dict[str, str], list[tuple[str, str]]]:
        """Committed runs, one attempt per key, and committed compactions as (key, path)."""
        chosen: dict[str, str] = {}
        compactions: list[tuple[str, str]] = []
        # Attempt ids sort by creation time, so the first committed attempt wins.
        for e in fs.list_dir(self.spark, self.path):
            name = e.path.rstrip("/").rsplit("/", 1)[-1]
            if not (e.is_dir and name.startswith("run=")):
                continue
            key = name[len("run="):].split("~", 1)[0]
            if not fs.exists(self.spark, f"{e.path}/{PUBLISHED_MARKER}"):
                continue
            if fs.exists(self.spark, f"{e.path}/{COMPACTED_MARKER}"):
                compactions.append((key, e.path))
            elif key not in chosen:
                chosen[key] = e.path
        return chosen, compactions

    def has_run(self, key: str) -> bool:
        """Whether a run with this key is committed."""
        return key in self._runs()[0]

    def committed_runs(self, before: str | None = None, upto: str | None = None) -> list[str]:
        """Committed run folders in key order, one attempt per key, optionally bounded by key.

        Where a compaction covers every key up to some key inside the bound, it stands in
        for those runs.
        """

        def inside(key: str) -> bool:
            return (before is None or key < before) and (upto is None or key <= upto)

        chosen, compactions = self._runs()
        usable = sorted((k, p) for k, p in compactions if inside(k))
        covered_upto, head = (usable[-1][0], [usable[-1][1]]) if usable else (None, [])
        later = [k for k in sorted(chosen) if inside(k) and (covered_upto is None or k > covered_upto)]
        return head + [chosen[k] for k in later]

    def compact(self, keep=None, partition_by: tuple[str, ...] = ()) -> Published | None:
        """Write everything committed so far as one run that readers then use instead.

        ``keep`` maps the covered rows to the rows worth keeping (for a change log, its
        current view); by default every row is kept. Nothing is deleted: the covered runs
        stay where they are, unread.
        """
        runs = self.committed_runs()
        if len(runs) < 2:
            return None
        chosen, compactions = self._runs()
        last_key = max([*chosen, *(k for k, _ in compactions)])
        rows = self.read(upto=last_key)
        if keep is not None:
            rows = keep(rows)
        path = f"{self.path}/run={last_key}~{new_run_id()}"
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=CODEC)
        fs.write_text(self.spark, f"{path}/{COMPACTED_MARKER}", last_key)
        fs.write_text(self.spark, f"{path}/{PUBLISHED_MARKER}", "committed")
        return Published(self.path, path, {})

    def read(self, schema=None, before: str | None = None, upto: str | None = None) -> DataFrame | None:
        runs = self.committed_runs(before, upto)
        if not runs:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        # The table folder is the base path, so each run folder reads as a value of a
        # `run` partition column (dropped here) above any partitions of the run itself.
        return self.spark.read.option("basePath", self.path).parquet(*runs).drop("run")

    def append(
        self,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        check: Callable[[dict], None] | None = None,
        columns: list[str] | None = None,
        run_key: str | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> Published:
        """Write ``df`` as a new run; commit it only if ``check`` passes on the observed metrics.

        Metrics see every column of ``df``; only ``columns`` (default all) are written.
        With ``partition_by`` each run is laid out in partition folders, so readers that
        filter on those columns read only the matching folders.
        """
        run = f"{self.path}/run={run_key or new_run_id()}~{new_run_id()}"
        observation = None
        if metrics:
            observation = Observation(f"append-{uuid.uuid4().hex[:8]}")
            df = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])
        if columns is not None:
            df = df.select(*columns)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(run, compression=CODEC)
        values = dict(observation.get) if observation is not None else {}
        try:
            if check is not None:
                check(values)
        except Exception:
            fs.remove_own(self.spark, run)
            raise
        fs.write_text(self.spark, f"{run}/{PUBLISHED_MARKER}", "committed")
        return Published(self.path, run, values)
