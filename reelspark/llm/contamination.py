"""Finding benchmark items in documents, also with other numbers, names and units.

Both sides become templates: numbers, units of measure and names turn into typed
placeholders, all other words lose case and outer punctuation. Windows of eight
template words are joined by hash, and so are windows of the plain words, as a template
of hardly more than placeholders says too little and names are told by their case. Where a run of windows lines up with an item, the
values behind the placeholders must be consistent: windows that contradict the most
frequent replacement of an item's value don't count, unless they change nothing. A document holds an item when half of the item's
windows or more are found that way, or when it quotes fifty words of it or more. Items of fewer than eight words are found by their
plain words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import FILTER_BITS, bit_set, bound_batches, read, settled
from reelspark.llm.words import REMEMBERED_WORDS, windows

WINDOW_WORDS = 8
MOST_PLACEHOLDERS = 4  # windows with more say too little as templates
LEAST_COVERED = 0.5
LEAST_QUOTED = 50  # words in a row, whatever share of the item they are

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees celsius fahrenheit kmh mph watt watts volt volts".split()
)
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBER = re.compile(r"[0-9][0-9.,:/]*")

# The low bits of a word's value say what it is; the rest is a hash of the bare word.
_IS_NUMBER, _IS_UNIT, _IS_TITLE, _ENDS_SENTENCE, _IS_SMALL, _HAS_MARK = 1, 2, 4, 8, 16, 32
_KIND = np.uint64(63)
_NAME = np.uint64(3)
_LINE_END = b"\0"  # put behind the last word of a line, as a mark
_RUNS_ON = np.uint64(0x5851F42D4C957F2D)  # changes hashes of short windows whose sentence runs on

WINDOWS = "id long, at int, hash long, size int, telling boolean, slots array<long>"
FOUND = "id long, item_id long, place int, telling boolean, same boolean, quoted int"


class TemplateWords(dict):
    """Raw word to its value; 0 for words of punctuation only."""

    def __missing__(self, raw: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        word = raw.decode(errors="replace")
        bare = _OUTER.sub("", word)
        value = 0
        if bare:
            kind = _IS_NUMBER * bool(_NUMBER.fullmatch(bare)) | _IS_UNIT * (bare.lower() in UNITS)
            kind |= _IS_TITLE * (len(bare) > 1 and bare[0].isupper() and bare[1:].islower())
            kind |= _ENDS_SENTENCE * word.rstrip("\"')]»”\0").endswith((".", "!", "?", ":"))
            kind |= _IS_SMALL * bare[0].islower() | _HAS_MARK * (not word.endswith(bare))
            value = (xxhash.xxh3_64_intdigest(bare.lower()) | 64) & ~63 | kind
        self[raw] = value
        return value


def word_values(text: bytes | None, known: TemplateWords) -> tuple[np.ndarray, np.ndarray]:
    """The values of a text's words, and after which of them the sentence runs on: a word
    in small letters follows with no mark or line end between."""
    raw = (text or b"").split()
    values = np.fromiter(map(known.__getitem__, raw), np.uint64, len(raw))
    places = np.flatnonzero(values)
    values = values[places]
    runs_on = np.zeros(len(values), bool)
    runs_on[:-1] = (np.diff(places) == 1) & (values[:-1] & np.uint64(_HAS_MARK) == 0) & (values[1:] & np.uint64(_IS_SMALL) > 0)
    return values, runs_on


def template_windows(values: np.ndarray):
    """Of the windows of a text: hashes as templates and as plain words, and whether each
    says enough as a template. Of its words: their templates, and the values behind
    placeholders, 0 where the word stands for itself. Without placeholders both hashes
    are equal."""
    kind, bare = values & _KIND, values & ~_KIND
    starts = np.ones(len(values), bool)
    starts[1:] = (kind[:-1] & np.uint64(_ENDS_SENTENCE)) > 0
    number, unit = (kind & np.uint64(_IS_NUMBER)) > 0, (kind & np.uint64(_IS_UNIT)) > 0
    name = ((kind & np.uint64(_IS_TITLE)) > 0) & ~starts & ~unit
    template = np.select([number, unit, name], [np.uint64(1), np.uint64(2), _NAME], bare)
    held = number | unit | name
    plain = windows(bare, WINDOW_WORDS)
    hashes = windows(template, WINDOW_WORDS) if held.any() else plain
    filled = np.concatenate([[0], np.cumsum(held)])
    size = min(WINDOW_WORDS, len(values))
    # Whether the first word is a name depends on the word before the window.
    enough = filled[size:] - filled[: len(filled) - size] - name[: len(plain)] <= MOST_PLACEHOLDERS if size else np.zeros(0, bool)
    return hashes, plain, enough, template, np.where(held, bare, np.uint64(0))


def item_windows(text: bytes | None, known: TemplateWords) -> list[tuple]:
    """(`at`, `hash`, `size`, `telling`, `slots`) of an item's windows.

    A capitalised first word is read both as a name and as itself, since documents may
    have the item after any word. A short item that ends without a mark may run on."""
    values, _ = word_values(text, known)
    hashes, plain, enough, template, slots = template_windows(values)
    size = min(WINDOW_WORDS, len(values))
    rows = [(at, h, size, enough[at], slots[:0]) for at, h in enumerate(plain)]
    if 0 < len(values) < WINDOW_WORDS and not values[-1] & np.uint64(_HAS_MARK):
        rows.append((0, plain[0] ^ _RUNS_ON, size, enough[0], slots[:0]))
    for at in np.flatnonzero(enough):
        readings = [(hashes[at], slots[at : at + size])]
        if values[at] & np.uint64(_IS_TITLE) and not values[at] & np.uint64(_IS_UNIT):
            words, own = template[at : at + size].copy(), slots[at : at + size].copy()
            bare = values[at] & ~_KIND
            words[0], own[0] = (bare, 0) if own[0] else (_NAME, bare)
            readings.append((windows(words, size)[0], own))
        rows += [(at, h, size, True, own[own != 0]) for h, own in readings if h != plain[at]]
    return rows


def document_windows(text: bytes | None, known: TemplateWords, bits: np.ndarray, lengths: list[int]) -> list[tuple]:
    """As `item_windows`, of those in the bit set `bits`; also windows of the `lengths`
    of short items, each once."""
    values, runs_on = word_values(text.replace(b"\n", _LINE_END + b" ") if text and lengths else text, known)
    hashes, plain, enough, _, slots = template_windows(values)
    size = min(WINDOW_WORDS, len(values))
    rows = [(at, plain[at], size, enough[at], slots[:0]) for at in np.flatnonzero(_in(bits, plain))]
    for at in np.flatnonzero(enough & (hashes != plain) & _in(bits, hashes)):
        own = slots[at : at + size]
        rows.append((at, hashes[at], size, True, own[own != 0]))
    for length in lengths:
        if length < len(values):
            short = windows(values & ~_KIND, length)
            short = np.where(runs_on[length - 1 :], short ^ _RUNS_ON, short)
            rows += [(0, h, length, True, slots[:0]) for h in np.unique(short[_in(bits, short)])]
    return rows


def _in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in a bit set."""
    place = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _windows_of(texts: DataFrame, among: np.ndarray | None = None, lengths: list[int] = ()) -> DataFrame:
    """WINDOWS of (`id`, `text` as bytes): of items, or with a bit set `among` of documents.

    Each window comes as plain words, without slots, and if it has placeholders and says
    enough (`telling`) also as a template."""
    sent = texts.sparkSession.sparkContext.broadcast(among)

    def cut(batches):
        known, bits = TemplateWords(), sent.value
        for batch in batches:
            rows = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = item_windows(text, known) if bits is None else document_windows(text, known, bits, lengths)
                rows += [(i, int(at), int(h.view(np.int64)), size, bool(telling), slots.view(np.int64)) for at, h, size, telling, slots in own]
            columns = list(zip(*rows)) or [()] * 6
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int64())
            names = ["id", "at", "hash", "size", "telling", "slots"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return texts.mapInArrow(cut, WINDOWS)


def _bits_of(hashes: DataFrame) -> np.ndarray:
    """The bit set of the `hash` column: FILTER_BITS bits, whatever its length."""
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    for row in bit_set(hashes, F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))).collect():
        bits[row.word] = row.bits & 0xFFFFFFFFFFFFFFFF
    return bits


def matching(run: list[dict]) -> list[tuple[int, bool, bool]]:
    """Of windows that line up with an item, those that match: place in the item, whether
    it says enough as a template, and whether no value is changed."""
    times = Counter(pair for w in run for pair in zip(w["item_slots"], w["slots"]))
    usual: dict[int, tuple[int, int | None]] = {}  # None where two replacements are equally frequent
    for (old, new), n in times.items():
        most = usual.get(old, (0, None))[0]
        if n >= most:
            usual[old] = n, new if n > most else None
    matched = []
    for w in run:
        same = w["item_slots"] == w["slots"]
        if same or all(usual[old][1] == new for old, new in zip(w["item_slots"], w["slots"])):
            matched.append((w["item_at"], w["telling"], same))
    return matched


def quoted_words(matched: list[tuple[int, bool, bool]]) -> int:
    """The length of the longest passage without a changed value."""
    places = np.unique([at for at, _, same in matched if same])
    if not len(places):
        return 0
    ends = np.flatnonzero(np.append(np.diff(places) != 1, True))
    return int(np.diff(ends, prepend=-1).max()) + WINDOW_WORDS - 1


def _judged(batches):
    for batch in batches:
        ids, items, runs = (batch.column(i).to_pylist() for i in range(3))
        rows = []
        for i, item, run in zip(ids, items, runs):
            matched = matching(run)
            quoted = quoted_words(matched)
            rows += [(i, item, *w, quoted) for w in matched]
        columns = list(zip(*rows)) or [()] * 6
        kinds = pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.int32()
        names = ["id", "item_id", "place", "telling", "same", "quoted"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _texts(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
    item_text: str = "text", item_key: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item found in it: `doc_id`, `item_id`,
    `covered` (share of the item's windows, up to 1; under 0.5 only where
    LEAST_QUOTED words or more are quoted in a row) and `verbatim` (no value changed).

    The share is taken of all windows and of those that say enough as templates; the
    larger counts, so that changed values in the others don't hide an item.

    An item of fewer than eight words is found where its words stand unchanged, and with
    other values in documents that consist of it alone. If it ends with a mark, it isn't
    found where the sentence runs on in small letters: that makes another question.
    Null and empty texts and items match nothing, and neither do rows without an id.
    Rows that repeat an id count as one document. Extra columns are ignored."""
    bound_batches(docs.sparkSession)
    items = settled(
        _windows_of(_texts(benchmark, item_key, item_text).where("id is not null"))
        .toDF("item_id", "item_at", "hash", "size", "telling", "item_slots")
    )
    telling_at = F.when(F.col("telling"), F.col("item_at"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"), F.countDistinct(telling_at).alias("n_telling"))
    lengths = [r.size for r in items.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]
    cut = _windows_of(_texts(docs, key, text).where("id is not null"), _bits_of(items), lengths)
    hits = cut.drop("size", "telling").join(items, "hash")
    runs = hits.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", "telling", "item_slots", "slots")).alias("windows")  # at most two per word of the item
    )
    share = F.greatest(F.col("found") / F.col("n_windows"), F.try_divide("found_telling", "n_telling"))
    return (
        runs.drop("shift").mapInArrow(_judged, FOUND)
        .groupBy("id", "item_id", "place").agg(F.max("telling").alias("telling"), F.max("same").alias("same"), F.max("quoted").alias("quoted"))
        .groupBy("id", "item_id").agg(
            F.count("*").alias("found"), F.count_if("telling").alias("found_telling"),
            F.min("same").alias("verbatim"), F.max("quoted").alias("quoted"),
        )
        .join(sizes, "item_id")
        .where((share >= LEAST_COVERED) | (F.col("quoted") >= LEAST_QUOTED))
        .select(F.col("id").alias("doc_id"), "item_id", share.alias("covered"), "verbatim")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` without those that hold a benchmark item; rows without an id stay."""
    found = contaminated(docs, benchmark, text, key).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col(key) == F.col("_found"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the items."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
