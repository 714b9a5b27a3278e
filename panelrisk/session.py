"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts, joins or trains on at most, some 100 MB.
ROWS_PER_TASK = 200_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them here, so
    they survive the loss of an executor. When the setting is absent and
    Spark runs in local mode (tests, a laptop), a fresh local folder is
    created and registered; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="panelrisk-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """`<root>/<name>.parquet` as a stream of its files, be it one file or a folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    if path_status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store that Spark reads, or None if there is none."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(where) if fs.exists(where) else None


def materialise(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of `df` in the shared folder.

    Cuts the lineage back to the raw lines, so a result read by several
    later steps is computed once, and the data survives the loss of an
    executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_small_parts(
    rows: DataFrame, count: int, limit: int = ROWS_PER_TASK, keys: Sequence[str] = ("country_code", "year")
) -> DataFrame:
    """`rows`, of which there are `count`, dealt by `keys` into parts of about `limit` rows; as they are if that's no more parts than cores.

    Spark merges the parts of its own shuffles by their compressed size, so these hold more rows the larger the table is.
    """
    parts = -(-count // limit)
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(parts, *keys)
