"""Small fingerprints of documents that tell how much text they share.

A fingerprint is a bottom-k sketch: the smallest hashes among a document's shingles of
five words. The smallest of a union are the smallest of its parts' smallest, so that
fingerprints of parts merge into that of the whole without the texts. Two fingerprints
estimate the resemblance of the documents (shared shingles among all), the containment
of one in the other, and each the number of its distinct shingles. Documents of no more
than k shingles are known in full, and everything about them is exact.

All of it runs on Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm.frames import with_columns

# The standard error of a resemblance r is about the root of r * (1 - r) / HASHES.
HASHES = 128
SHINGLE_WORDS = 5

_LEAST, _LARGEST = -(2**63), 2**63 - 1  # of all hashes


def _words(text: Column) -> Column:
    """The hashes of a text's words, in order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: str) -> Column:
    """A hash for each run of words; one for a text of fewer words."""
    many = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(words, i + n) for n in range(1, SHINGLE_WORDS)]),
    )
    few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))
    return F.when(F.size(words) >= SHINGLE_WORDS, many).otherwise(few)


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint", hashes: int = HASHES) -> DataFrame:
    """`docs` with the fingerprint of `text` in the column `to`: an ascending array of at
    most `hashes` longs.

    Words are split at white space, and case doesn't count. Null, empty and blank texts
    have an empty fingerprint. Equal texts have equal ones. Rows stand for themselves;
    a column of the input named `to` is replaced. No rows in, none out."""
    hashed = with_columns(docs, {"_words_of": _words(F.col(text))})
    least = F.slice(F.array_distinct(F.sort_array(_shingles("_words_of"))), 1, hashes)
    return with_columns(hashed, {to: least}).drop("_words_of")


def merged(one: Column, other: Column, hashes: int = HASHES) -> Column:
    """The fingerprint of two documents or parts taken together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, hashes)


def merged_by(rows: DataFrame, by: list[str], fingerprint: str = "fingerprint", hashes: int = HASHES) -> DataFrame:
    """One fingerprint for all rows that agree in the columns `by`: those and `fingerprint`.

    Hashes are made distinct before groups are formed, and every task passes on the
    smallest of a group only, so that a group may hold any share of the rows. Nulls in
    `by` form a group; a group of empty texts has an empty fingerprint."""
    each = rows.select(*by, F.explode_outer(fingerprint).alias("_hash")).distinct()
    order = Window.partitionBy(*by).orderBy(F.asc_nulls_last("_hash"))
    return (
        each.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= hashes)
        .groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias("fingerprint"))
    )


def distinct_shingles(fingerprint: Column, hashes: int = HASHES) -> Column:
    """The estimated number of distinct shingles (double); exact below `hashes`."""
    share = (F.element_at(fingerprint, -1).cast("double") - float(_LEAST) + 1) / 2.0**64
    return F.when(F.size(fingerprint) < hashes, F.size(fingerprint).cast("double")).otherwise((hashes - 1) / share)


def resemblance(one: Column, other: Column, hashes: int = HASHES) -> Column:
    """The estimated share of all shingles of two documents that both have (0 to 1).

    Two empty documents resemble each other fully, and no other one."""
    union = merged(one, other, hashes)
    both = F.array_intersect(F.array_intersect(one, other), union)
    return F.when(F.size(union) == 0, 1.0).otherwise(F.size(both) / F.size(union))


def containment(part: Column, whole: Column, hashes: int = HASHES) -> Column:
    """The estimated share of the shingles of `part` that `whole` has, too (0 to 1).

    Hashes count up to where both fingerprints are complete. An empty document is
    contained in all. Of a part with no hash that low, nothing is known: null."""
    def complete_to(f: Column) -> Column:
        return F.when(F.size(f) < hashes, F.lit(_LARGEST)).otherwise(F.element_at(f, -1))

    most = F.least(complete_to(part), complete_to(whole))
    known = F.size(F.filter(part, lambda h: h <= most))
    shared = F.size(F.filter(F.array_intersect(part, whole), lambda h: h <= most))
    return F.when(F.size(part) == 0, 1.0).when(known > 0, shared / known)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its hashes of eight bytes each, in Base64."""
    digits = F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))
