"""Topic sources and record decoders shared by batch and streaming jobs.

A topic source yields broker records as (topic, part_no, msg_offset,
msg_ts, msg_key, value). From a Kafka broker the connector's columns are
renamed to these; without a broker, a folder of such records (Parquet)
stands in and is read as a file stream."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.dates import parse_release_date
from reelspark.functions.json import decode_json, field_type, parse_for_check
from reelspark.schemas import (
    COMBINED_TOPIC,
    MOVIES_TOPIC,
    TOPIC_MESSAGES,
    TOPIC_SCHEMAS,
)
from reelspark.tables import table_path

COORDINATES = ["topic", "part_no", "msg_offset", "msg_ts"]


@dataclass
class TopicSource:
    """Where broker records come from.

    * ``format='kafka'``: `bootstrap_servers` and the subscribed `topics`;
      `starting_offsets` is 'earliest' or 'latest'.
    * any file format (default 'parquet'): a folder `path` of records with
      the broker columns, optionally narrowed by `glob`; `max_files_per_trigger`
      bounds each micro-batch. A folder source always starts at its earliest
      file.

    `min_partitions` spreads each micro-batch over at least that many tasks,
    for CPU-heavy decoding of batches that arrive in few partitions: Kafka
    splits its offset ranges natively, a folder source is repartitioned
    round-robin.
    """

    format: str = "parquet"
    path: str | None = None
    glob: str | None = None
    bootstrap_servers: str | None = None
    topics: list[str] = field(default_factory=list)
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "kafka":
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", ",".join(self.topics))
                .option("startingOffsets", self.starting_offsets)
                .options(**self.options)
            )
            if self.min_partitions:
                reader = reader.option("minPartitions", str(self.min_partitions))
            return _from_kafka(reader.load())
        if self.starting_offsets != "earliest":
            raise ValueError("a folder source always starts from its earliest file")
        reader = spark.readStream.schema(TOPIC_MESSAGES).format(self.format).options(**self.options)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        records = self._only_topics(reader.load(self.path))
        if self.min_partitions:
            records = records.repartition(self.min_partitions)
        return records

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """The same records as a batch DataFrame (for backfills and checks)."""
        if self.format == "kafka":
            reader = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", ",".join(self.topics))
                .option("startingOffsets", "earliest")
                .options(**self.options)
            )
            return _from_kafka(reader.load())
        reader = spark.read.schema(TOPIC_MESSAGES).format(self.format).options(**self.options)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return self._only_topics(reader.load(self.path))

    def _only_topics(self, records: DataFrame) -> DataFrame:
        if self.topics:
            return records.where(F.col("topic").isin(*self.topics))
        return records


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def table_folder_source(root: str, topics: list[str] | None = None, **kwargs) -> TopicSource:
    """A source over the `topic_messages` table of a table folder."""
    # As a pattern, the path fits a table of one file and one of a folder of part files.
    return TopicSource(format="parquet", path=table_path(root, "topic_messages")[:-1] + "[t]", topics=topics or [], **kwargs)


def raw_records(records: DataFrame, topic: str) -> DataFrame:
    """Raw records of one topic: part_no, msg_offset, msg_ts, value as text."""
    return records.where(F.col("topic") == topic).select(
        "part_no", "msg_offset", "msg_ts", F.col("value").cast("string").alias("value")
    )


def decode_topic(records: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of one topic by its declared schema, one per message.

    Numbers that are not integers, strings given for numbers, bare NaN and
    broken values give nulls (see `decode_json`). Text and array fields are
    also null when the JSON value is not a string (or an array of strings),
    rather than the value's JSON text. Movies and combined records get their
    release date parsed to a date. `keep` lists message coordinates (e.g.
    part_no, msg_offset) to carry. Field types already present on `records`
    as `_type_<field>` columns (see `classify_messages`) are reused."""
    schema = TOPIC_SCHEMAS[topic]
    keep = keep or []
    textual = [f.name for f in schema.fields if isinstance(f.dataType, (T.StringType, T.ArrayType))]
    type_columns = [f"_type_{name}" for name in textual]
    known_types = all(c in records.columns for c in type_columns)
    selected = [*keep, decode_json("value", schema).alias("_rec")]
    if textual and known_types:
        selected += type_columns
    elif textual:
        selected.append(parse_for_check("value").alias("_json"))
    decoded = records.where(F.col("topic") == topic).select(*selected)
    if textual and not known_types:
        decoded = decoded.withColumns({f"_type_{name}": field_type("_json", name) for name in textual})
    columns = []
    for f in schema.fields:
        c = F.col(f"_rec.{f.name}")
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.col(f"_type_{f.name}") == "STRING", c)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.when(F.col(f"_type_{f.name}").isin("ARRAY<STRING>", "ARRAY<VOID>"), c)
        if f.name == "release_date" and topic in (MOVIES_TOPIC, COMBINED_TOPIC):
            c = parse_release_date(c)
        columns.append(c.alias(f.name))
    return decoded.select(*keep, *columns)

