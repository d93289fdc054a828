"""Session settings the jobs rely on."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetstream") -> SparkSession:
    """A session for local runs: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All times in the data model are UTC; text formats and dates follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session may leave it unset:
    its one machine then uses a fresh temporary folder, the same one for the whole session.
    """
    context = spark.sparkContext
    path = context.getConf().get(_CHECKPOINT_KEY) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not path and context.getCheckpointDir():
        path = context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="fleetstream-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def scratch_table(spark: SparkSession, name: str) -> str:
    """A location for one intermediate table of one run (not yet existing).

    What is written there is deleted when this Python process ends.
    """
    path = scratch_path(spark, name)
    _tables.append((spark, path))
    return f"{path}/table"


_tables: list[tuple[SparkSession, str]] = []


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder through Spark's own file systems, wherever it is stored."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _delete_scratch_tables() -> None:
    while _tables:
        spark, path = _tables.pop()
        with contextlib.suppress(Exception):  # the session may have been stopped already
            delete_tree(spark, path)


class Scratch:
    """The intermediate tables of one job: each is written once, read back, and can be dropped early.

    A written table cuts the lineage, and a lost executor takes nothing of it along.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = scratch_table(spark, name)

    def store(self, df: DataFrame, table: str, *folders: str) -> DataFrame:
        """``df`` as written; each value of the columns ``folders`` gets its own folder."""
        df.write.partitionBy(*folders).parquet(f"{self.base}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.base}/{table}")

    def drop(self, *tables: str) -> None:
        for table in tables:
            delete_tree(self.spark, f"{self.base}/{table}")


def ship_by_value(module_name: str) -> None:
    """Send the code of ``module_name`` with the tasks that use it.

    Python tasks (Arrow batch functions, partition senders) are pickled with their module's
    functions included, so executors need no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def stored(df, name: str):
    """Write ``df`` once to a new table under the checkpoint folder and read it back.

    Used where a costly input (parsed text) feeds several stages: they read the stored rows
    instead of parsing again, and the lineage is cut at the table.
    """
    spark = df.sparkSession
    path = scratch_table(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
