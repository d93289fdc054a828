"""Run a streaming query over files until the input is drained, with a checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetstream.session import scratch_path, use_utc


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream, with the schema of what is there now."""
    use_utc(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(spark, path))


def _as_glob(spark: SparkSession, path: str) -> str:
    """A file source watches a folder or a glob; a single file, wherever it is stored, becomes a glob matching only itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read text files under ``path`` as a stream of lines (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def drain(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> None:
    """Run ``stream`` with an available-now trigger into a file sink and wait for it.

    The file sink and the checkpoint together make the output exactly-once: a restarted
    run resumes from the checkpoint and never rewrites a committed batch.
    """
    w = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    q = w.trigger(availableNow=True).start(out_path)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_to_files(spark: SparkSession, stream: DataFrame, name: str, **kw) -> DataFrame:
    """Drain ``stream`` into a new folder under the checkpoint folder and read the result."""
    base = scratch_path(spark, name)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    drain(stream, out, ckpt, **kw)
    return spark.read.schema(stream.schema).parquet(out) if not kw.get("partition_by") else spark.read.parquet(out)
