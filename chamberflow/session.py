"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by the
cluster in ``spark.checkpoint.dir``. Only on a local master, where no cluster
folder exists, is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Values of a partition column that are listed in a filter, at most.
MOST_LISTED_VALUES = 1_000


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the library is tuned for; a cluster sizes the partition count."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


def _get_conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is local,
    a private folder is created and registered as the checkpoint folder; on a
    cluster an unset value is an error, since a machine-local folder would not be
    visible to the executors.
    """
    value = _get_conf(spark, _CHECKPOINT_KEY)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    path = tempfile.mkdtemp(prefix="chamberflow-")
    spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run's output."""
    base = shared_dir(spark)
    return f"{base}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists where Spark looks for it.

    A path without a scheme is looked up on the cluster's default file system.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a disk or mount, which tasks can open; None for any other store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored Parquet table's columns of ``schema``; no rows if nothing was written yet.

    A write without rows leaves no partitioned file that a schema could be inferred from.
    """
    declared = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return declared
    return spark.read.schema(declared.schema).parquet(path).select(*declared.columns)


def among(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of a stored table whose ``column`` may occur in ``wanted``, by constants that prune its scan.

    A join alone reads every partition of the table. A few values are listed; of many, only the range is
    given, so rows of other values may remain and the join is still needed.
    """
    values = [r[0] for r in wanted.select(column).distinct().limit(MOST_LISTED_VALUES + 1).collect()]
    if len(values) <= MOST_LISTED_VALUES:
        return df.where(F.col(column).isin([v for v in values if v is not None]))
    least, most = wanted.agg(F.min(column), F.max(column)).first()
    return df.where(F.col(column).between(F.lit(least), F.lit(most)))


def between_all(df: DataFrame, column: str, ranges: DataFrame, lo_col: str, hi_col: str) -> DataFrame:
    """Rows of a stored table from the least ``lo_col`` to the greatest ``hi_col`` of ``ranges``.

    The bounds are constants, so that files and row groups outside are skipped. A NULL bound is open.
    """
    open_lo, open_hi, least, most = ranges.agg(
        F.count_if(F.col(lo_col).isNull()), F.count_if(F.col(hi_col).isNull()), F.min(lo_col), F.max(hi_col)
    ).first()
    if least is not None and not open_lo:
        df = df.where(F.col(column) >= F.lit(str(least)).cast("timestamp_ntz"))
    if most is not None and not open_hi:
        df = df.where(F.col(column) <= F.lit(str(most)).cast("timestamp_ntz"))
    return df


def materialize(df, name: str = "intermediate"):
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used for small intermediate tables (such as numbered periods) that several
    branches of a plan read: they are computed once, in one job, and the
    lineage behind them is cut, so a lost executor re-reads the table instead
    of recomputing the run detection.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_table(df: DataFrame, name: str = "intermediate") -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a large table that nothing reads after the ``with`` block.

    Only the folder that was written here is removed, so results of the block must be written within it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
