"""Document quality by the votes of labelled neighbours.

A text is described by its words, and besides by how they are written: the pattern of
capitals, small letters, digits and marks of each word and of each pair of neighbours,
and words that repeat the one before. Latent-semantic analysis of labelled documents
turns these counts into a short vector. Every document is compared with all labelled
vectors, block by block, and the nearest vote with their cosines as weights.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import bound_batches, maybe_among, read, with_columns
from reelspark.llm.words import REMEMBERED_WORDS

WORDS = 4096  # words are hashed to so many counts
PATTERNS = 1024  # patterns and pairs of them, to so many more
PATTERN_WEIGHT = 0.5  # length of the patterns' part of a vector, where the words' part has 1
LATENT = 64
SPARE, TURNS = 16, 6  # further axes while they are searched for, and rounds of the search
NEIGHBOURS = 25
MOST_LABELLED = 8192  # labelled documents learned from; more add nothing to the votes
BLOCK = 256

_SMALL, _CAPITAL, _DIGIT = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"[0-9]+")
_REPEAT = re.compile(r"(.)\1+")
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")


class WordPatterns(dict):
    """Word to a hash of itself without case and outer marks (high bits) and of its
    pattern (low 32 bits)."""

    def __missing__(self, raw: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        word = raw.decode(errors="replace")
        pattern = _DIGIT.sub("9", _SMALL.sub("a", _CAPITAL.sub(lambda m: "A" if len(m[0]) == 1 else "AA", word)))
        pattern = pattern if "AA" in pattern else _REPEAT.sub(r"\1", pattern)
        bare = _OUTER.sub("", word).lower() or word
        self[raw] = value = xxhash.xxh32_intdigest(bare) << 32 | xxhash.xxh32_intdigest(pattern[:16])
        return value


def counts_of(text: bytes | None, known: WordPatterns) -> np.ndarray:
    """How often each hashed word, then each hashed pattern and pair of patterns comes,
    damped by a root."""
    raw = (text or b"").split()
    values = np.fromiter(map(known.__getitem__, raw), np.uint64, len(raw))
    if not len(values):
        return np.zeros(WORDS + PATTERNS, np.float32)
    pattern = values & np.uint64(0xFFFFFFFF)
    pattern[1:][values[1:] == values[:-1]] = 7  # the same word again
    pairs = pattern[1:] * np.uint64(0x9E3779B1) + pattern[:-1] * np.uint64(0x85EBCA77)
    patterns = np.concatenate([pattern, (pairs >> np.uint64(7)) + np.uint64(1)]) % np.uint64(PATTERNS)
    places = np.concatenate([(values >> np.uint64(32)) % np.uint64(WORDS), patterns + np.uint64(WORDS)])
    return np.sqrt(np.bincount(places.astype(np.int64), minlength=WORDS + PATTERNS) / len(values)).astype(np.float32)


def packed(counts: np.ndarray) -> bytes:
    """The places that aren't 0, then their counts in half precision."""
    places = np.flatnonzero(counts)
    return places.astype(np.uint16).tobytes() + counts[places].astype(np.float16).tobytes()


def unpacked(rows: list[bytes]) -> np.ndarray:
    counts = np.zeros((len(rows), WORDS + PATTERNS), np.float32)
    for own, row in zip(counts, rows):
        half = len(row) // 2
        own[np.frombuffer(row[:half], np.uint16)] = np.frombuffer(row[half:], np.float16)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = counts * weights
    return np.concatenate([_unit(rows[:, :WORDS]), PATTERN_WEIGHT * _unit(rows[:, WORDS:])], axis=1)


@dataclass(frozen=True)
class NeighbourVote:
    """Labelled vectors and the way to them. At most MOST_LABELLED vectors of LATENT
    numbers: about 2 MB, however large the corpus."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    @classmethod
    def fitted(cls, rows: list[bytes], good: np.ndarray) -> NeighbourVote:
        """From `packed` counts, which are unpacked in blocks, so that the driver never
        holds them all at full length."""
        def blocks():
            return (unpacked(rows[i : i + BLOCK]) for i in range(0, len(rows), BLOCK))

        held = sum(((b > 0).sum(axis=0) for b in blocks()), np.zeros(WORDS + PATTERNS))
        weights = np.log((1 + len(rows)) / (1 + held)).astype(np.float32) + np.float32(0.1)
        axes = np.random.default_rng(0).standard_normal((WORDS + PATTERNS, LATENT + SPARE)).astype(np.float32)
        for _ in range(TURNS if rows else 0):  # towards the first right singular vectors
            products = np.zeros(axes.shape)
            for block in blocks():
                part = _weighted(block, weights)
                products += part.T @ (part @ axes)
            axes, sizes, _ = np.linalg.svd(products, full_matrices=False)
            axes = (axes * (sizes > 1e-6 * sizes[0])).astype(np.float32)
        axes = axes[:, :LATENT]
        parts = [_unit(_weighted(block, weights) @ axes) for block in blocks()]
        return cls(weights, axes, np.concatenate(parts) if parts else np.zeros((0, LATENT), np.float32), good.astype(np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of good votes, 0 to 1; without any likeness, the share of
        good documents among the labelled, or 0.5 if there are none."""
        usual = float(self.good.mean()) if len(self.good) else 0.5
        out = np.full(len(counts), usual)
        if not len(self.good):
            return out
        near = min(NEIGHBOURS, len(self.good))
        for i in range(0, len(counts), BLOCK):
            rows = counts[i : i + BLOCK]
            # A product's last digits depend on a row's place among the others. They are
            # rounded off, so that equal texts get equal scores.
            places = _unit(_weighted(rows, self.weights).astype(np.float64) @ self.axes.astype(np.float64))
            cosines = np.round(places @ self.vectors.T.astype(np.float64), 9)
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64)
            total = votes.sum(axis=1)
            heard = total > 1e-6
            out[i : i + BLOCK][heard] = (votes * self.good[nearest]).sum(axis=1)[heard] / total[heard]
        return np.clip(out, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", most: int = MOST_LABELLED) -> NeighbourVote:
    """Learn from `labels` (`doc_id`, `quality` 1 or 0). With more than `most` labels, those
    with the smallest hashes of their ids are taken. Null labels and ids are left out."""
    bound_batches(docs.sparkSession)
    usable = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("good"))
    chosen = usable.orderBy(F.xxhash64("_id"), "_id", "good").limit(most)
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).cast("binary").alias("text"))
    sample = maybe_among(texts, "_doc", chosen.select("_id")).join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))

    def count(batches):
        known = WordPatterns()
        for batch in batches:
            counts = [packed(counts_of(t, known)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], names=["good", "counts"])

    rows = sample.select("good", "text").mapInArrow(count, "good int, counts binary").limit(most).collect()
    return NeighbourVote.fitted([bytes(r.counts) for r in rows], np.array([r.good for r in rows], np.float32))


def scored_quality(docs: DataFrame, model: NeighbourVote, text: str = "text", column: str = "score") -> DataFrame:
    """`docs` with a `score` (double, 0 to 1; higher is better), from the text alone.

    Null, empty and blank texts get the share of good documents among those learned
    from. Repeated rows get equal scores. A column of the score's name is replaced."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known = WordPatterns()
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            made = [sent.value.scores(np.stack([counts_of(t, known) for t in texts[i : i + BLOCK]])) for i in range(0, len(texts), BLOCK)]
            at = batch.schema.get_field_index(column)
            yield batch.set_column(at, column, pa.array(np.concatenate(made) if made else [], pa.float64()))

    rows = with_columns(docs.withColumn("_text", F.col(text).cast("binary")), {column: F.lit(None).cast("double")})
    return rows.mapInArrow(score, rows.schema).drop("_text")


def held_out(key: Column) -> Column:
    """A third of all ids, kept from learning so that scores can be checked on them."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_quality(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """A model of the labels that aren't held out."""
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those that score under 0.5."""
    return scored_quality(docs, learned_quality(docs, labels), column="_score").where("_score >= 0.5").drop("_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = scored_quality(docs, learned_quality(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
