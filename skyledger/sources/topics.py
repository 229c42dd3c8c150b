"""File-based and Kafka topics. Both use the same envelope schema, so every job runs on either."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.times import utc_time
from skyledger.schemas import ENVELOPE_SCHEMA
from skyledger.sources.folders import list_child_names, stream_parquet

MAX_KAFKA_PARTITIONS = 2**16

# Once a file sink has written this metadata log to a folder, Spark reads only the files it lists.
SINK_LOG = "_spark_metadata"

# A large Kafka partition is split across tasks of at most this many records.
KAFKA_RECORDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of envelopes, in a folder or in a single archive file.

    A stream reads files in the order they were written. Jobs that depend on `seq` order require
    later files to contain higher `seq` values. A topic is written either by `append` or by a
    streaming sink, never by both.
    """

    spark: SparkSession
    location: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.location)

    def read_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.location, ENVELOPE_SCHEMA, self.files_per_batch
        )

    def append(self, envelopes: DataFrame) -> None:
        """Append envelopes, skipping those already in the topic.

        A `seq` already used by a different message fails the write rather than losing a row.
        """
        names = list_child_names(self.spark, self.location)
        if SINK_LOG in names:
            raise ValueError(
                f"{self.location} is a stream's sink, which hides appended files"
            )
        if names:
            min_seq, max_seq = envelopes.agg(F.min("seq"), F.max("seq")).first()
            fingerprint = F.struct(
                "publisher_id", "arrived_at", F.xxhash64("value").alias("payload")
            )
            stored_df = self.read().filter(F.col("seq").between(min_seq, max_seq))
            is_new = (
                F.when(F.col("holder").isNull(), True)
                .when(F.col("holder") == fingerprint, False)
                .otherwise(
                    F.raise_error(
                        F.format_string("position %s is already taken", "seq")
                    )
                )
            )
            joined_df = envelopes.join(
                stored_df.select("seq", fingerprint.alias("holder")), "seq", "left"
            )
            envelopes = joined_df.filter(is_new).drop("holder")
        envelopes.write.mode("append").parquet(self.location)

    def stream_writer(self, envelopes: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once delivery, including across restarts."""
        names = list_child_names(self.spark, self.location)
        if names and SINK_LOG not in names:
            raise ValueError(
                f"{self.location} holds appended files, which a sink would hide"
            )
        return envelopes.writeStream.format("parquet").option("path", self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless messages. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._read_options())
        return kafka_envelopes(reader.load())

    def read_stream(self) -> DataFrame:
        options = self._read_options() | {"startingOffsets": self.starting_offsets}
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return kafka_envelopes(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, envelopes: DataFrame) -> None:
        writer = envelopes.select("value").write.format("kafka")
        writer.options(**self._write_options()).save()

    def stream_writer(self, envelopes: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the payloads, with at-least-once delivery."""
        writer = envelopes.select("value").writeStream.format("kafka")
        return writer.options(**self._write_options())

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(KAFKA_RECORDS_PER_TASK),
        }

    def _write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


Topic = FolderTopic | KafkaTopic


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes.

    `seq` is unique, stable across replays and follows arrival order within each Kafka partition.
    Keyless messages do not identify their producer, so the partition is used as `publisher_id`.
    """
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("partition").cast("bigint").alias("publisher_id"),
        utc_time(F.col("timestamp")).alias("arrived_at"),
        "value",
    )


def open_topic(
    spark: SparkSession, address: str, batch_size: int | None = None
) -> Topic:
    """Open `kafka://<servers>/<topic>` as a Kafka topic, and any other address as a folder topic.

    `batch_size` limits each micro-batch: it counts messages for Kafka and files for a folder.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, files_per_batch=batch_size)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://<servers>/<topic>, got {address!r}")
    return KafkaTopic(spark, servers, name, messages_per_batch=batch_size)
