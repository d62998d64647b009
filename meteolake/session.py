"""Session helpers: UTC pinning, evaluation instants and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from meteolake import settings

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
PIECES_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every stored instant is UTC and buckets are UTC hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_small_splits(spark: SparkSession) -> SparkSession:
    """Read files in pieces of ``settings.SPLIT_BYTES``, unless the session names a size itself.

    Keyed aggregations over text sort what a task has read, and a stored reading takes
    about thirty times its compressed size there.
    """
    spark.conf.set(SPLIT_CONF, spark.conf.get(SPLIT_CONF, settings.SPLIT_BYTES))
    return spark


def shuffle_small_pieces(spark: SparkSession) -> SparkSession:
    """Deal shuffled rows into ``settings.SHUFFLE_PIECES`` pieces, unless the session names a number itself.

    Spark joins small pieces until a task has its fair size, but never divides a large one:
    with few pieces, what a task sorts would grow with the input.
    """
    spark.conf.set(PIECES_CONF, spark.conf.get(PIECES_CONF, None) or settings.SHUFFLE_PIECES)
    return spark


def parse_instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from an ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        text = value.strip().replace(" ", "T")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def resolve_as_of(spark: SparkSession, as_of=None, *, conf_key: str = settings.AS_OF_CONF,
                  default: datetime = settings.FEED_AS_OF) -> datetime:
    """The evaluation instant: the argument, else the session setting, else the feed default."""
    if as_of is None:
        as_of = spark.conf.get(conf_key, None) or default
    return parse_instant(as_of)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session may lack
    one; it then gets a fresh folder of its own, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor shares")
    folder = tempfile.mkdtemp(prefix="meteolake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    path = f"{base}/meteolake-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
