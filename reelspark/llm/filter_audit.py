"""What filters of a corpus remove alone and together, in every order.

Texts are read once, by a transducer over their UTF-8 bytes: two tables give, for its
state and the next byte, the new state and what is to be counted. It finds words,
capitals, code points and symbols, and the span of each word goes into a hash table
whose hits are verified byte by byte, which counts distinct words.

Each document then is only a set of failed filters. The sets are counted per part of
the corpus, and all orders of the filters are worked out from these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm.frames import bound_batches, read, settled
from reelspark.llm.words import scrambled

SYMBOLS = "#$%&*|"
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols")

# A document fails a filter if its condition holds. The last filter is for copies: it
# fails all documents of a text but the one with the smallest id.
CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
}
COPIES = "E"

BETWEEN, WITHIN = 0, 1  # words
STARTS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16

PASS_BYTES = 1 << 20  # texts read in one go
LONG = 64  # bytes; longer words are rare and go through a set
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


class Transducer:
    """Counts COUNTS in many texts at once."""

    def __init__(self, symbols: str = SYMBOLS):
        byte = np.arange(256)
        space = np.isin(byte, list(b" \t\n\v\f\r"))
        # White space leads out of a word and everything else into one, from either state.
        self.next_state = np.where(space, BETWEEN, WITHIN).astype(np.uint16)
        always = (
            CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z")))
            + CODE_POINT * (byte & 0xC0 != 0x80)
            + SYMBOL * np.isin(byte, list(symbols.encode("ascii")))
        )
        self.output = np.empty((2, 256), np.uint8)
        self.output[BETWEEN] = always + STARTS * ~space
        self.output[WITHIN] = always + ENDS * space
        self.output = self.output.ravel()

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """One row per text."""
        # A line feed behind each text ends its last word.
        joined = b"\n".join([*texts, b""])
        ends = np.cumsum([len(t) + 1 for t in texts])
        data = np.frombuffer(joined, np.uint8)
        state = np.empty(len(data), np.uint16)
        state[0] = BETWEEN
        state[1:] = self.next_state[data[:-1]]
        output = self.output[(state << 8) + data]

        def places(event: int) -> np.ndarray:
            return np.flatnonzero(output & event)

        def per_text(at: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(at, ends), prepend=0)

        starts, stops = places(STARTS), places(ENDS)
        words = per_text(starts)
        text_of = np.repeat(np.arange(len(texts)), words)
        distinct = np.bincount(text_of[first_of_equal(joined, starts, stops - starts, text_of)], minlength=len(texts))
        rest = np.flatnonzero(output & CODE_POINT == 0)  # mostly few
        points = np.diff(ends, prepend=0) - 1 - per_text(rest)
        return np.stack([words, distinct, per_text(places(CAPITAL)), points, per_text(places(SYMBOL))], axis=1)


def first_of_equal(joined: bytes, starts: np.ndarray, sizes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which spans of `joined` stand for all equal ones of their text (boolean)."""
    chosen = np.zeros(len(starts), bool)
    seen = set()
    for i in np.flatnonzero(sizes > LONG):
        word = (text_of[i], joined[starts[i] : starts[i] + sizes[i]])
        chosen[i] = word not in seen
        seen.add(word)

    # Eight bytes from every place on, for comparing and hashing spans by whole numbers.
    padded = np.frombuffer(joined + bytes(8), np.uint8)
    eights = np.ndarray(len(joined) + 1, "<u8", padded, strides=(1,))

    def piece(spans: np.ndarray, at: int) -> np.ndarray:
        return eights[starts[spans] + at] & _FIRST_BYTES[np.minimum(sizes[spans] - at, 8)]

    def same(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        equal = (text_of[one] == text_of[other]) & (sizes[one] == sizes[other])
        for at in range(0, LONG, 8):
            open_ = np.flatnonzero(equal & (sizes[one] > at))
            if not len(open_):
                break
            equal[open_] = piece(one[open_], at) == piece(other[open_], at)
        return equal

    waiting = np.flatnonzero(sizes <= LONG)
    hashes = text_of.astype(np.uint64)
    for at in range(0, LONG, 8):
        longer = waiting[sizes[waiting] > at]
        if not len(longer):
            break
        hashes[longer] = scrambled(hashes[longer] * np.uint64(31) + piece(longer, at))

    # All equal spans look at the same slot in every round; one of those that find it
    # empty takes it, and whatever differs from its holder goes on to the next slot.
    slots = 1 << max(1, 2 * len(waiting)).bit_length()
    table = np.full(slots, -1, np.int64)
    slot = (hashes & np.uint64(slots - 1)).astype(np.int64)
    while len(waiting):
        at = slot[waiting]
        empty = table[at] < 0
        table[at[empty]] = waiting[empty]
        holder = table[at]
        chosen[waiting[holder == waiting]] = True
        waiting = waiting[~same(waiting, holder)]
        slot[waiting] = (slot[waiting] + 1) & (slots - 1)
    return chosen


def _passes(texts: list[bytes]) -> Iterator[list[bytes]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= PASS_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def text_counts(docs: DataFrame, text: str = "text", symbols: str = SYMBOLS) -> DataFrame:
    """`docs` with the columns COUNTS (long) in place of `text`.

    Words are runs of anything but ASCII white space, told apart by case; capitals are
    A-Z. A null text counts as empty, and an empty one has zeros. Other columns named
    like the counts are replaced. No rows in, none out."""
    bound_batches(docs.sparkSession)
    kept = [f"`{c}`" for c in docs.columns if c != text and c.lower() not in COUNTS]
    rows = docs.select(*kept, F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("_text"))
    schema = rows.drop("_text").withColumns({name: F.lit(0).cast("long") for name in COUNTS}).schema

    def count(batches):
        transducer = Transducer(symbols)
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(transducer, _passes(texts))])
            columns = [*batch.columns[: len(kept)], *[pa.array(c, pa.int64()) for c in counts.T]]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(count, schema)


def failed_filters(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """Per document `id`, `part` (a null one is empty text), `digest` (of the text) and
    `fails`: a bit for each of CONDITIONS that holds, the first one lowest."""
    counted = text_counts(docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"), F.col(text).alias("text"),
    ))
    fails = sum((F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(CONDITIONS.values())), F.lit(0))
    return counted.select("id", "part", "digest", fails.alias("fails"))


def failure_sets(rows: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: `part`, `good`, `toxic`,
    `fails` (the filter for copies is the highest bit) and `n`.

    `rows` has the columns of failed_filters and booleans `good` and `toxic`. All copies of
    a text but the one with the smallest id fail the filter for copies. A null id comes
    before others; of rows that repeat an id and a text, one is the first. No document is
    joined with its copies: the first of each text are counted, and all others are copies."""
    cell = ["part", "good", "toxic", "fails"]
    rows = settled(rows.select("id", "digest", *cell))
    every = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    firsts = (
        rows.groupBy("digest").agg(F.min(F.struct("id", *cell)).alias("first")).select("first.*")
        .groupBy(*cell).agg(F.count("*").alias("n"))
    )
    as_copy = F.col("fails") + (1 << len(CONDITIONS))
    return (
        every.withColumn("fails", as_copy)
        .union(firsts.select("part", "good", "toxic", as_copy, -F.col("n"))).union(firsts)
        .groupBy(*cell).agg(F.sum("n").alias("n"))
    )


def ordered_steps() -> list[tuple[str, int, int, int]]:
    """(order, step, filter, earlier filters as bits) for every order of the filters."""
    names = [*CONDITIONS, COPIES]
    return [
        ("".join(order), i + 1, names.index(name), sum(1 << names.index(n) for n in order[:i]))
        for order in permutations(names) for i, name in enumerate(order)
    ]


def interactions(sets: DataFrame) -> DataFrame:
    """What each step of each order of the filters does to each part of `sets` (see
    failure_sets): one row per `part`, `filter_order` and `step`.

    `kept` documents are left after the step and `removed` go in it, `good_lost` and
    `toxic_lost` among them. `redundant` ones fail its filter but went earlier;
    `unique_fails` fail no other. `shapley` adds up what the filter removes over all
    orders. A step depends only on which filters came before, not on their order."""
    filters = len(CONDITIONS) + 1
    own, fails, before = F.expr("shiftleft(1, filter)"), F.col("fails"), F.col("before")
    failing, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    steps = (
        sets.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(filters - 1))))
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2**filters - 1))))
        .where(before.bitwiseAND(own) == 0)
        .groupBy("part", "filter", "before")
        .agg(
            total(~failing & ~gone).alias("kept"), total(failing & ~gone).alias("removed"), total(failing & gone).alias("redundant"),
            total(fails == own).alias("unique_fails"), total(failing & ~gone & F.col("good")).alias("good_lost"),
            total(failing & ~gone & F.col("toxic")).alias("toxic_lost"),
        )
    )
    # The filters before can come in so many orders, and so can those behind.
    earlier = F.bit_count("before")
    orders = (F.factorial(earlier) * F.factorial(filters - 1 - earlier)).cast("long")
    steps = steps.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter")))
    order_rows = sets.sparkSession.createDataFrame(ordered_steps(), "filter_order string, step int, filter int, before int")
    return steps.join(F.broadcast(order_rows), ["filter", "before"]).select(  # a row for each step of 120 orders
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of the filters over all documents, by source, with what their labels
    say about the documents lost."""
    labels = read(spark, folder, "labels")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Texts stay where they are: labels are joined with what is known of them.
    failed = failed_filters(read(spark, folder, "documents")).join(marks, "id", "left")
    return interactions(failure_sets(failed.fillna(False, ["good", "toxic"])))
