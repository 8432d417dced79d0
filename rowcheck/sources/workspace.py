"""Where published tables, intermediate results and stream state live.

A workspace is a catalog namespace plus two folders under the session's
``spark.checkpoint.dir`` (the shared folder a cluster names for lineage cuts
and state). One belongs to this Spark application and holds intermediate data.
The other holds published tables, lookups and progress marks; later
applications that work on the same inputs find them there.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

from rowcheck.sources.published import Publisher


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; an error if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def namespace_for(folder: str, prefix: str = "rowcheck") -> str:
    """A stable namespace name for the tables derived from one input folder."""
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{prefix}_{digest}"


class Workspace:
    """A namespace for published tables and a folder for intermediate data."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"bad namespace name: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        base = root.rstrip("/") if root else checkpoint_root(spark)
        app = re.sub(r"[^A-Za-z0-9_.-]", "_", spark.sparkContext.applicationId)
        self.folder = f"{base}/rowcheck/{app}/{namespace}"
        self.lasting_folder = f"{base}/rowcheck/lasting/{namespace}"
        self.publisher = Publisher(spark, namespace, self.lasting_path("published"))
        if not spark.catalog.databaseExists(namespace):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.folder}/tables'")
            self.publisher.reopen()

    @classmethod
    def for_inputs(cls, spark: SparkSession, folder: str) -> Workspace:
        return cls(spark, namespace_for(folder))

    @classmethod
    def fresh(cls, spark: SparkSession, folder: str) -> Workspace:
        """A new, empty workspace for one run over ``folder``."""
        return cls(spark, f"{namespace_for(folder)}_{uuid.uuid4().hex[:8]}")

    def table(self, name: str) -> str:
        """Qualified name of a table in this workspace."""
        return f"`{self.namespace}`.`{name}`"

    def expose(self, *names: str) -> None:
        """Make published tables readable by their plain names in this session
        (as session views), as if the namespace were the current one."""
        for name in names:
            self.spark.table(self.table(name)).createOrReplaceTempView(name)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def path(self, *parts: str) -> str:
        """A fixed folder of this application's workspace."""
        return "/".join([self.folder, *parts])

    def lasting_path(self, *parts: str) -> str:
        """A fixed folder that later applications find again, for progress marks and state."""
        return "/".join([self.lasting_folder, *parts])

    def new_path(self, kind: str) -> str:
        """A fresh folder for one run's intermediate data."""
        return self.path("runs", f"{kind}-{uuid.uuid4().hex}")
