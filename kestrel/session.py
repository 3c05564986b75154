"""Session helpers: the shared workspace folder and table loading.

Jobs write durable intermediate results (cleaned tables, saved models,
histories, streaming checkpoints) below the folder that the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so written
tables survive the loss of an executor and can be re-read to cut lineage.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session settings.  Only on a local master, where no shared
    folder is needed, an unset value is filled with a fresh folder of our own.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="kestrel-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "kestrel", job, uuid.uuid4().hex)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one input table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must not exist yet) and return the written table.

    Re-reading the written table cuts lineage: later stages start from the
    stored files instead of recomputing the plan, and a lost executor only
    costs the re-read of its files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(app: str = "kestrel", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs out; clusters build their own."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Jobs with Arrow UDFs call this before building their plan, so executors
    need not have the package installed: cloudpickle serialises the
    functions themselves instead of a reference to an importable module.
    """
    import kestrel
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(kestrel)


def model_store(spark: SparkSession, kind: str, inputs: DataFrame | list[DataFrame], version: int, settings=None) -> str:
    """The folder where models of ``kind`` trained on ``inputs`` are kept.

    Named by a digest of the input files (path, size and time of change), ``version`` (raised when training
    changes) and ``settings``: a model is trained once per input and reused
    by every job that scores with it, and new input files get a new store.
    Each training run writes a fresh folder (:func:`new_model_run`) and is
    registered only once complete (:func:`register_model_run`); nothing in
    the store is ever replaced.
    """
    names = [name for table in (inputs if isinstance(inputs, list) else [inputs]) for name in table.inputFiles()]
    listed = spark.read.format("binaryFile").load(names).select("path", "length", "modificationTime")
    files = sorted(tuple(map(str, file)) for file in listed.collect())
    digest = hashlib.sha256(repr((version, files, settings)).encode()).hexdigest()[:24]
    return os.path.join(checkpoint_root(spark), "kestrel", "models", kind, digest)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a complete Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def new_model_run(store: str) -> str:
    """A fresh folder for one training run in ``store``; names sort by start time."""
    return os.path.join(store, "runs", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def register_model_run(spark: SparkSession, store: str, run: str) -> None:
    """Record a completed training run of ``store`` (an append to its run list)."""
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(os.path.join(store, "registry"))


def latest_model_run(spark: SparkSession, store: str) -> str | None:
    """The newest completed training run of ``store``, or None when there is none."""
    path = os.path.join(store, "registry")
    if not is_stored(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("run")).first()[0]


def stored_table(spark: SparkSession, kind: str, inputs: list[DataFrame], version: int, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` derives from ``inputs``: stored once and read from then on.

    Stored like a model (see :func:`model_store`), so changed input files give a new table.
    """
    store = model_store(spark, kind, inputs, version)
    latest = latest_model_run(spark, store)
    if latest is None:
        latest = new_model_run(store)
        build().write.parquet(os.path.join(latest, "table"))
        register_model_run(spark, store, latest)
    return spark.read.parquet(os.path.join(latest, "table"))
