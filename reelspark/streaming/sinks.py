"""Streaming sinks: checkpointed index sinks, fan-out, the four-topic
ingest, keyed upsert tables and the quarantine of bad messages.

Every sink that must survive restarts writes through a checkpoint folder, so
a restarted query resumes after the last committed micro-batch and never
appends a committed batch twice. Batch-wise writers (``foreachBatch``) may
write a batch again after a failure: keyed tables are not changed by that, and
the quarantine's folders, keyed by batch id, are skipped once complete."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.json import field_type, object_schema, parse_for_check, type_is_bad, type_is_missing
from reelspark.schemas import (
    COMBINED_TOPIC,
    MOVIES_TOPIC,
    RATINGS_TOPIC,
    TOPIC_SCHEMAS,
    USERS_TOPIC,
)
from reelspark.streaming.source import decode_topic

ELASTICSEARCH_FORMAT = "org.elasticsearch.spark.sql"


@dataclass
class IndexSink:
    """An append-only sink: a search index or a folder.

    For ``format='org.elasticsearch.spark.sql'`` the documents go to `index`
    on `host`:`port`; the index is not created unless `auto_create` is set,
    and `document_id` names the field used as document id (so a replayed
    record overwrites instead of adding a copy). Any other format writes
    files under `path`."""

    format: str = "parquet"
    path: str | None = None
    index: str | None = None
    host: str | None = None
    port: int | None = None
    auto_create: bool = False
    document_id: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        opts = dict(self.options)
        if self.format == ELASTICSEARCH_FORMAT:
            opts.update({
                "es.resource": self.index or "",
                "es.nodes": self.host or "localhost",
                "es.port": str(self.port or 9200),
                "es.nodes.wan.only": "true",
                "es.index.auto.create": "true" if self.auto_create else "false",
            })
            if self.document_id:
                opts["es.mapping.id"] = self.document_id
        return opts

    def start(
        self,
        df: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start an append-mode query from the streaming DataFrame `df`."""
        writer = (
            df.writeStream.outputMode("append")
            .format(self.format)
            .options(**self.writer_options())
            .option("checkpointLocation", checkpoint)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        if query_name:
            writer = writer.queryName(query_name)
        if self.format == ELASTICSEARCH_FORMAT:
            return writer.start(self.index)
        return writer.start(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The sink's content (folder sinks only)."""
        return spark.read.format(self.format).load(self.path)


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has stopped; if one fails, stop the others and
    raise its error."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                finished = q.awaitTermination(poll_seconds)
            except Exception:
                for other in pending:
                    if other is not q:
                        other.stop()
                raise
            if finished or not q.isActive:
                pending.remove(q)


def await_inspection(query: StreamingQuery) -> bool:
    """Wait for a query that nothing depends on; whether it ended well. Its
    failure is logged and stops nothing else."""
    try:
        query.awaitTermination()
        return True
    except StreamingQueryException as error:
        logging.getLogger(__name__).warning("inspection query %s failed: %s", query.id, error)
        return False


def stream_to_index(
    records: DataFrame,
    topic: str,
    sink: IndexSink,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode one topic of a record stream and append it to `sink`."""
    return sink.start(decode_topic(records, topic), checkpoint, trigger, query_name=None)


def fan_out(
    decoded: DataFrame,
    sink: IndexSink,
    checkpoint: str,
    trigger: dict | None = None,
    console_rows: int = 20,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries on one decoded stream: the checkpointed index sink and an
    uncheckpointed console copy for inspection. Each can fail or be stopped
    on its own."""
    index_query = sink.start(decoded, checkpoint, trigger)
    console = (
        decoded.writeStream.outputMode("append")
        .format("console")
        .option("numRows", str(console_rows))
        .option("truncate", "false")
    )
    if trigger:
        console = console.trigger(**trigger)
    return index_query, console.start()


def ingest_all(
    records: Callable[[str], DataFrame],
    sinks: dict[str, IndexSink],
    checkpoint_root: str,
    trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """The ingest job: one decoding query per topic in `sinks`, each with its
    own checkpoint folder and append-only sink, all running at once. `records`
    gives the stream of one topic, so that no query reads another's. With
    `wait`, blocks until all stop and raises the first failure."""
    queries = [
        stream_to_index(records(topic), topic, sink, os.path.join(checkpoint_root, topic), trigger)
        for topic, sink in sinks.items()
    ]
    if wait:
        await_all(queries)
    return queries


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a batch folder was fully written (has its success marker)."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS")).limit(1).collect()
        return True
    except AnalysisException:
        return False


def _write_batch_once(df: DataFrame, path: str) -> None:
    if not _complete(df.sparkSession, path):
        df.write.mode("append").parquet(path)


# Keyed upsert tables -----------------------------------------------------------

@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by `key`, fed by micro-batches.

    Each micro-batch appends its latest record per key (by the `order`
    columns, compared left to right; records missing a key or a `required`
    column are skipped). Reading takes the latest record per key of all that
    was appended. So an older record never replaces a newer one, whatever
    batch it arrives in, and a batch that is written again changes nothing."""

    path: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    value: tuple[str, ...]
    required: tuple[str, ...] = ()

    def _latest(self, df: DataFrame) -> DataFrame:
        best = F.max(F.struct(*[F.col(c) for c in self.order], *[F.col(c) for c in self.value]))
        return df.groupBy(*self.key).agg(best.alias("_best")).select(*self.key, "_best.*")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch (records with key, order and value columns)."""
        complete = batch.dropna(subset=[*self.key, *self.required])
        self._latest(complete).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table: one row per key with the latest record's order and
        value columns; None before the first batch."""
        try:
            return self._latest(spark.read.parquet(self.path))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None


def upsert_stream(
    decoded: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of `decoded` into `table`, checkpointed."""
    writer = (
        decoded.writeStream.foreachBatch(table.merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Quarantine -------------------------------------------------------------------

# Id fields a record of each topic must carry.
TOPIC_ID_FIELDS = {
    USERS_TOPIC: ["user_id"],
    MOVIES_TOPIC: ["movie_id"],
    RATINGS_TOPIC: ["user_id", "movie_id"],
    COMBINED_TOPIC: ["user_id", "movie_id"],
}


def classify_messages(records: DataFrame, keep_types: bool = False) -> DataFrame:
    """Broker records of the four topics plus `reason`: the first problem of
    the value (empty, not_json, bad_field, missing_id) or null when good.

    Each message is parsed once, each field's JSON type is read once, and
    each field's bad/missing flag is one small column; the per-topic rules
    only combine flags, which keeps the generated code compact. With
    `keep_types`, the type columns (`_type_<field>`) stay on the result so
    decoding can reuse them."""
    dtypes = {}
    for schema in TOPIC_SCHEMAS.values():
        for f in schema.fields:
            dtypes.setdefault(f.name, f.dataType)
    types = {name: f"_type_{name}" for name in sorted(dtypes)}
    parsed = (
        records.where(F.col("topic").isin(*TOPIC_SCHEMAS))
        .withColumn("_json", parse_for_check("value"))
        .withColumn("_schema", object_schema("_json"))
    )
    typed = parsed.withColumns({column: field_type("_json", name) for name, column in types.items()})
    flags = typed.withColumns({
        **{f"_bad_{name}": type_is_bad(types[name], dtypes[name]) for name in types},
        **{f"_missing_{name}": type_is_missing(types[name]) for name in types},
    })
    bad_field = None
    missing_id = None
    for topic, schema in TOPIC_SCHEMAS.items():
        bad = F.lit(False)
        for f in schema.fields:
            bad = bad | F.col(f"_bad_{f.name}")
        missing = F.lit(False)
        for name in TOPIC_ID_FIELDS[topic]:
            missing = missing | F.col(f"_missing_{name}")
        is_topic = F.col("topic") == topic
        bad_field = F.when(is_topic, bad) if bad_field is None else bad_field.when(is_topic, bad)
        missing_id = F.when(is_topic, missing) if missing_id is None else missing_id.when(is_topic, missing)
    raw = F.col("value")
    reason = (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit("empty"))
        .when(F.col("_json").isNull() | ~F.col("_schema").startswith("OBJECT<"), F.lit("not_json"))
        .when(bad_field, F.lit("bad_field"))
        .when(missing_id, F.lit("missing_id"))
    )
    flag_columns = [c for c in flags.columns if c.startswith(("_bad_", "_missing_"))]
    result = flags.withColumn("reason", reason).drop("_json", "_schema", *flag_columns)
    return result if keep_types else result.drop(*types.values())


@dataclass(frozen=True)
class QuarantineSinks:
    """Good records go to one folder per topic, bad ones (raw value and
    reason) to the quarantine folder; both are keyed by batch id. A write cut
    off half-way is repeated and can leave messages twice; their coordinates
    tell (topic, part_no, msg_offset)."""

    path: str

    def good_path(self, topic: str) -> str:
        return os.path.join(self.path, "good", topic)

    @property
    def quarantine_path(self) -> str:
        return os.path.join(self.path, "quarantine")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Classify one micro-batch once (kept in executor storage for the
        five writes; a lost block is recomputed from the replayable source)."""
        classified = classify_messages(batch, keep_types=True).persist()
        try:
            for topic in TOPIC_SCHEMAS:
                good = decode_topic(
                    classified.where(F.col("reason").isNull()), topic, keep=["part_no", "msg_offset", "msg_ts"]
                )
                _write_batch_once(good, os.path.join(self.good_path(topic), f"batch_id={batch_id}"))
            bad = classified.where(F.col("reason").isNotNull()).select(
                "topic", "part_no", "msg_offset", "msg_ts", F.col("value").cast("string").alias("value"), "reason"
            )
            _write_batch_once(bad, os.path.join(self.quarantine_path, f"batch_id={batch_id}"))
        finally:
            classified.unpersist()


def quarantine_stream(
    records: DataFrame, sinks: QuarantineSinks, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Sort every message of the record stream into its topic's good sink or
    the quarantine sink, checkpointed."""
    writer = records.writeStream.foreachBatch(sinks.write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
