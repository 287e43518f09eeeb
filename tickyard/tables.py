"""Reading tables and locating the shared work folder.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Every read applies the declared schema.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickyard.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table root with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Journals, stream checkpoints and lineage cuts are written below it, so
    they survive the loss of any executor.  A single-machine session
    (``local`` master) without the setting gets a fresh folder of its own;
    any other session must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            sc = spark.sparkContext
        except Exception as exc:
            raise RuntimeError("spark.checkpoint.dir must be set for this session") from exc
        d = sc.getCheckpointDir()
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; jobs that write journals, "
                    "checkpoints or lineage cuts need a folder every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
            d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from it."""
    spark = df.sparkSession
    folder = shared_dir(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
