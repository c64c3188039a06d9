"""Session helpers: checkpoint folder resolution and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
#: Lets Spark remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Models keep their rows in memory, where they take far more room than in a file.
MOST_ROWS_PER_FILE = 50_000
#: The folders of the tables that ``stored`` made in this process, by their unique names.
_tables: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a fresh private folder under the system temporary directory; a cluster session
    without it is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="steerage-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for jobs that read it several times.

    Unlike a cached table it takes no executor memory and survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _shuffles_end_with_query(spark: SparkSession) -> Iterator[None]:
    """Queries begun inside leave no shuffle files. Else these stay until the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared folder.

    For wide tables: later jobs scan only the columns that they need, and Spark knows the
    table's size, so that it broadcasts a small one without shuffling the other side first.
    Files end after ``rows_per_file`` rows, if that is not 0.
    """
    path = scratch_path(df.sparkSession, "table")
    with _shuffles_end_with_query(df.sparkSession):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    _tables[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replaced(df: DataFrame) -> DataFrame:
    """``df`` stored in place of the tables that it reads and ``stored`` made; nothing else may need these."""
    spark, read = df.sparkSession, {file.split("/")[-2] for file in df.inputFiles()}
    out = stored(df)
    for name in read & _tables.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(_tables.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return out


def pass_partitions(spark: SparkSession) -> int:
    """How many parts give every core work in each pass over a table that a model reads many times.

    Adaptive execution packs narrow rows into a few partitions, which leaves most cores idle.
    """
    return max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored in ``pass_partitions`` parts by ``key``, for models that read its rows many times.

    Rows are sorted by ``key``, so a seeded sample does not depend on how they arrived. Spark
    packs files into the parts of a scan by their size, in which opening one counts as 4 MB. So
    files of few rows bound what a task holds, however well the rows compress.
    """
    parts = df.repartition(pass_partitions(df.sparkSession), F.col(key)).sortWithinPartitions(key)
    return stored(parts, MOST_ROWS_PER_FILE)
