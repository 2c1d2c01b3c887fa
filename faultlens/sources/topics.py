"""Sources and sinks for raw log messages: a Kafka topic or a directory of JSON Lines files."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

DEFAULT_TOPIC = "e-commerce-logs"


class MessageSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with at least ``received_at`` and a binary ``payload``."""


class Topic(ABC):
    """A topic of unkeyed messages that supports batch and streaming reads and writes."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic as a batch DataFrame."""
        return self.as_messages(spark.read.load(**self.read_options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(spark.readStream.load(**self.stream_options()))

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``payload`` of every row. Raises if the topic is unreachable."""
        _to_value_column(messages).write.save(mode="append", **self.write_options())

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that, once started, publishes the ``payload`` of every row."""
        options = self.write_options()
        return (
            _to_value_column(messages)
            .writeStream.format(options.pop("format"))
            .options(**options)
        )

    @abstractmethod
    def as_messages(self, records: DataFrame) -> DataFrame:
        """Map the connector's records to the message schema used by the jobs."""

    @abstractmethod
    def read_options(self) -> dict[str, str]: ...

    @abstractmethod
    def stream_options(self) -> dict[str, str]: ...

    @abstractmethod
    def write_options(self) -> dict[str, str]: ...


def _to_value_column(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("payload").cast("string").alias("value"))


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector; the topic should use ``LogAppendTime`` timestamps.

    ``starting_offsets`` only applies to a new checkpoint; a restarted job resumes from its saved offsets.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "latest"
    max_messages_per_delivery: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def as_messages(self, records: DataFrame) -> DataFrame:
        return records.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").alias("payload"),
        )

    def read_options(self) -> dict[str, str]:
        return {**self._connection(), "subscribe": self.name}

    def stream_options(self) -> dict[str, str]:
        options = {**self.read_options(), "startingOffsets": self.starting_offsets}
        if self.max_messages_per_delivery:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_delivery)
        return options

    def write_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {
            **self.options,
            "format": "kafka",
            "kafka.bootstrap.servers": self.brokers,
        }


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A directory of text files with one message per line. ``received_at`` is the file modification time."""

    path: str
    max_files_per_delivery: int | None = None

    def as_messages(self, records: DataFrame) -> DataFrame:
        return records.select(
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").cast("binary").alias("payload"),
        )

    def read_options(self) -> dict[str, str]:
        return {"format": "text", "path": self.path}

    def stream_options(self) -> dict[str, str]:
        options = self.read_options()
        if self.max_files_per_delivery:
            options["maxFilesPerTrigger"] = str(self.max_files_per_delivery)
        return options

    def write_options(self) -> dict[str, str]:
        return self.read_options()
