"""Topics: where raw and processed messages live.

Two transports share one interface:

* :class:`KafkaTopic` uses Spark's Kafka connector (``spark-sql-kafka-0-10``
  must be on the classpath at the running Spark version). Source and sink
  options are built in one place, so the broker address is never spelled two
  ways.
* :class:`DirectoryTopic` is a folder of Parquet files holding the Kafka source
  columns (``key, value, topic, partition, offset, timestamp, timestampType``).
  It stands in for a broker in offline runs and is also the layout in which a
  topic is landed for batch jobs. A stream over it reads existing files first
  (like ``earliest``); ``latest`` skips every position that existed when the
  query first started, and that starting point is kept with the checkpoint so a
  restart continues where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwire.schema import MESSAGE_SCHEMA, RAW_TOPIC
from postwire.session import work_root
from postwire.sources.tables import if_present


@dataclass
class KafkaTopic:
    """A Kafka topic on ``bootstrap_servers``; extra client settings pass through as ``kafka.*``.

    Spark reads each Kafka partition in one task. ``min_partitions`` asks the
    source to split the offset ranges of a trigger into at least that many
    tasks, so a partition holding a large share of the topic is read in
    parallel; set it to about the cluster's core count for skewed topics.
    """

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    client_options: dict[str, str] = field(default_factory=dict)
    min_partitions: int | None = None
    max_per_trigger: int | None = None  # offsets per micro-batch, for every stream that doesn't set its own

    def _client(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers}
        for key, value in self.client_options.items():
            options[key if key.startswith("kafka.") else f"kafka.{key}"] = str(value)
        return options

    def source_options(self, starting: str | None = None) -> dict[str, str]:
        options = {
            **self._client(),
            "subscribe": self.topic,
            "startingOffsets": starting or self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.min_partitions:
            options["minPartitions"] = str(self.min_partitions)
        return options

    def sink_options(self) -> dict[str, str]:
        return {**self._client(), "topic": self.topic}

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.source_options("earliest")
        return spark.read.format("kafka").options(**options).load()

    def read_stream(self, spark: SparkSession, starting: str | None = None, checkpoint: str | None = None,
                    max_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options(starting))
        if limit := max_per_trigger or self.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(limit))
        return reader.load()

    def publish(self, messages: DataFrame) -> None:
        """Append ``key``/``value`` rows; a failed send fails the job (the connector does not drop)."""
        messages.select("key", "value").write.format("kafka").options(**self.sink_options()).save()

    def write_stream(self, values: DataFrame, checkpoint: str):
        return values.select("value").writeStream.format("kafka").options(**self.sink_options()).option(
            "checkpointLocation", checkpoint
        )


@dataclass
class DirectoryTopic:
    """A topic kept as Parquet files with the Kafka source columns under ``path``."""

    path: str
    topic: str = RAW_TOPIC
    partitions: int = 5
    files: str | None = None  # glob on file names, to use one file of a shared folder
    starting_offsets: str = "earliest"
    max_per_trigger: int | None = None  # files per micro-batch, for every stream that doesn't set its own

    @classmethod
    def for_table(cls, folder: str, name: str, **kwargs) -> "DirectoryTopic":
        """The topic landed as ``<folder>/<name>.parquet``."""
        return cls(folder.rstrip("/"), files=f"{name}.parquet", **kwargs)

    def _reader(self, reader):
        reader = reader.schema(MESSAGE_SCHEMA)
        return reader.option("pathGlobFilter", self.files) if self.files else reader

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark.read).parquet(self.path)

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Per topic partition, the next offset to assign (largest offset + 1)."""
        return self.read(spark).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))

    def read_stream(self, spark: SparkSession, starting: str | None = None, checkpoint: str | None = None,
                    max_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream; once the checkpoint holds progress, ``starting`` no longer matters."""
        starting = starting or self.starting_offsets
        reader = self._reader(spark.readStream)
        if limit := max_per_trigger or self.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(limit))
        stream = reader.parquet(self.path)
        if starting == "earliest":
            return stream
        if starting != "latest":
            raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
        if checkpoint is None:
            raise ValueError("starting='latest' needs the query's checkpoint folder to keep its start")
        starts_path = f"{checkpoint.rstrip('/')}/starting-offsets"
        starts = if_present(lambda: spark.read.parquet(starts_path))
        if starts is None:
            progress = if_present(lambda: spark.read.text(f"{checkpoint.rstrip('/')}/offsets"))
            if progress is not None and progress.take(1):
                return stream  # begun from the earliest offsets: the checkpoint knows where to go on
            self.end_offsets(spark).write.mode("errorifexists").parquet(starts_path)
            starts = spark.read.parquet(starts_path)
        # One row per topic partition, so the stream-static join broadcasts a short table.
        joined = stream.join(F.broadcast(starts), ["topic", "partition"], "left")
        kept = joined.where(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset")))
        return kept.select(*MESSAGE_SCHEMA.fieldNames())

    def publish(self, messages: DataFrame, index: str | None = None) -> DataFrame:
        """Append ``key``/``value`` rows, assigning partitions round-robin and dense offsets.

        Row ``i`` of the batch goes to topic partition ``i % partitions`` at
        offset ``end + i // partitions``, where ``end`` is the partition's next
        free offset. ``index`` names a column that already numbers the rows
        0..n-1; without it the rows are checkpointed so their numbering is
        stable, each Spark partition counts its rows, and a prefix sum over
        those counts (one row per Spark partition) gives every row its index.
        Returns the appended rows.
        """
        spark = messages.sparkSession
        if index is None:
            indexed = _dense_index(messages.select("key", "value"))
        else:
            indexed = messages.select("key", "value", F.col(index).alias("_index"))
        earlier = if_present(lambda: self.read(spark))
        if earlier is None:
            ends = spark.createDataFrame([], "partition int, _end long")
        else:
            ends = earlier.where(F.col("topic") == self.topic).groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        placed = indexed.withColumn("partition", (F.col("_index") % self.partitions).cast("int"))
        # ``ends`` has one row per topic partition.
        placed = placed.join(F.broadcast(ends), "partition", "left").select(
            "key", "value", F.lit(self.topic).alias("topic"), "partition",
            (F.coalesce("_end", F.lit(0)) + (F.col("_index") / self.partitions).cast("long")).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        placed.write.mode("append").parquet(self.path)
        return indexed.select("key", "value")

    def write_stream(self, values: DataFrame, checkpoint: str):
        """A file sink of the ``value`` column; readers see only committed files."""
        return values.writeStream.format("parquet").option("path", self.path).option("checkpointLocation", checkpoint)


def _dense_index(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_index`` numbering them 0..n-1, computed without a single-task sort."""
    work_root(rows.sparkSession)  # checkpoint() needs the shared checkpoint folder
    staged = rows.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = (F.col("_id") / F.lit(1 << 33)).cast("long")
    within = F.col("_id") - part * F.lit(1 << 33)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per Spark partition of the staged rows: this window runs over a short table.
    prefix = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_base"))
    return staged.withColumn("_part", part).join(F.broadcast(prefix), "_part").select(
        *rows.columns, (F.col("_base") + within).alias("_index")
    )
