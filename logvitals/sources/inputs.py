"""Batch and streaming readers. Every input is read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get
from pyspark.sql.streaming import DataStreamReader

from logvitals.sources import schemas
from logvitals.sources.scratch import hadoop_path


def input_path(data_dir: str, name: str) -> str:
    """Return the file or directory path under ``data_dir`` for an input in :data:`schemas.INPUTS`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from ``data_dir``."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from ``data_dir`` as a stream."""
    return stream_parquet(spark, input_path(data_dir, name), schemas.INPUTS[name])


def repartition_for_parsing(deliveries: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer partitions than cores, since parsing costs much more than reading.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    return (
        deliveries.repartition(parallelism, "raw_payload")
        if deliveries.rdd.getNumPartitions() < parallelism / 2
        else deliveries
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory, oldest first."""
    file_system, location = hadoop_path(spark, path)
    if file_system.isFile(location):
        # The file source rejects a single-file path, but accepts a glob that matches only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return _file_stream(spark, files_per_batch).schema(schema).parquet(path)


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the text files in a directory as ``(line, source_file)``."""
    lines = _file_stream(spark, files_per_batch).text(directory)
    return lines.select(
        col("value").alias("line"), col("_metadata.file_path").alias("source_file")
    )


def stream_kafka(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """Stream broker records from Kafka. Spark's Kafka connector must be on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
    }
    return to_broker_records(
        spark.readStream.format("kafka")
        .options(includeHeaders="true", **options)
        .load()
    )


def to_broker_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to broker records. The schema ID comes from the ``schema_id`` header, if present."""
    schema_id_header = get(
        F.filter("headers", lambda header: header["key"] == "schema_id"), 0
    )
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        schema_id_header["value"].cast("string").try_cast("bigint").alias("schema_id"),
        col("timestamp").alias("appended_at"),
    )


def _file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark silently skips files more than a week older than the newest one, such as late-arriving files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
