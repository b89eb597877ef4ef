"""Stream sources and batch-keyed tables for exactly-once stream jobs.

A :class:`BatchTable` stores what one micro-batch produced in a partition of
its own, named for the stream and the batch.  A batch writes its partition
with overwrite, so a batch replayed after a failure replaces its own earlier
attempt instead of adding to it, and readers of "everything before this batch"
never see the batch itself.  Together with the checkpointed source offsets this makes
``foreachBatch`` jobs exactly-once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.session import read_table


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<folder>/<name>.parquet`` in file order."""
    schema = read_table(spark, folder, name).schema
    return file_stream(spark, f"{folder.rstrip('/')}/{{{name}}}.parquet", schema, max_files_per_trigger)


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files as they land in ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def message_source(spark: SparkSession, fmt: str = "kafka", path: str | None = None, **options: str) -> DataFrame:
    """A keyed message stream: ``key BINARY, value STRING, topic, partition, offset, timestamp``.

    ``fmt="kafka"`` subscribes through Spark's Kafka source (``options``
    such as ``kafka.bootstrap.servers`` and ``subscribe``); any file format
    holding the same columns can stand in for it.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            "key", F.col("value").cast("string").alias("value"), "topic", "partition", "offset", "timestamp"
        )
    return spark.readStream.format(fmt).options(**options).load(path)


class BatchTable:
    """A table written one micro-batch at a time, partitioned by ``batch_id``.

    A ``batch_id`` is the stream's name and the batch's number in it.  Streams
    with different checkpoints can so share a table: none replaces the rows of
    another, and the batches of a newer stream sort after those of an older one.
    ``checkpoint`` is the writing stream's; readers of the whole table need none.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, checkpoint: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.checkpoint = checkpoint

    @cached_property
    def stream(self) -> str:
        """When the stream's checkpoint was made, and its id; the same after every restart."""
        if self.checkpoint is None:
            raise ValueError("only a table that was opened with its stream's checkpoint knows its own batches")
        made = F.unix_millis("_metadata.file_modification_time").alias("made")
        row = self.spark.read.schema("id string").json(f"{self.checkpoint.rstrip('/')}/metadata").select("id", made).first()
        return f"{row['made']:015d}-{row['id']}"

    def _name(self, batch_id: int) -> str:
        return f"{self.stream}-{batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={self._name(batch_id)}")

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._full_schema()).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch_id", T.StringType())])

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self._full_schema())

    def before(self, batch_id: int) -> DataFrame:
        """Rows of this stream's batches earlier than ``batch_id``, and all rows of other streams."""
        own = F.col("batch_id").startswith(self.stream)
        return self.all().where(~own | (F.col("batch_id") < self._name(batch_id)))

    def others(self) -> DataFrame:
        """Rows that other streams wrote; the files of this one are not read."""
        return self.all().where(~F.col("batch_id").startswith(self.stream))

    def all(self) -> DataFrame:
        df = self._read()
        return df if df is not None else self._empty()


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For upsert-style batch outputs: each key's row from its latest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def message_sink(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    path: str | None = None,
    trigger: dict | None = None,
    **options: str,
):
    """Write a keyed message stream to a topic or a file sink; returns the ``StreamingQuery``.

    With ``fmt="kafka"`` the ``key`` and ``value`` columns are sent (value as
    UTF-8 text or bytes) with ``options`` such as ``kafka.bootstrap.servers``
    and ``topic``; Kafka delivery is at least once.  File formats give
    Spark's exactly-once file sink at ``path``.
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).options(**options)
    if trigger:
        w = w.trigger(**trigger)
    if fmt == "kafka":
        return w.format("kafka").start()
    return w.format(fmt).start(path)
