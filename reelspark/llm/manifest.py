"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a part, in the order of their key, form a tree whose
nodes digest up to RUN nodes below them; the parts' digests form another, whose root
stands for the dataset. A proof holds the digests beside a leaf's path, so that the row
can be checked against the root alone.

The trees are worked through by time-forward processing. Nodes are numbered, and what a
node has to tell another is a message under the other's number. Spark's sorted exchange
is the external priority queue: it hands every task its messages in the order of their
receivers. A first sweep brings digests up to the root; a second, in reverse, brings
proofs down to the leaves. A receiver is a stretch of LEVELS levels at once, so that ten
billion leaves need three exchanges, and no task holds more than one stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.llm.frames import settled
from reelspark.operators.joins import broadcast_if_bounded
from reelspark.operators.ordering import add_sorted_position

RUN = 16
LEVELS = 3
STRETCH = RUN**LEVELS

NODE = ["tree", "place", "size", "digest"]


def leaf_digest(columns: list[str | Column]) -> Column:
    """The SHA-256 digest (binary) of some values: each with its length in UTF-8 bytes
    and a colon before it, `-` for a null."""
    def framed(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(framed, columns)), 256))


def joint_digest(digests: bytes) -> bytes:
    """The digest of digests of 32 bytes each, written as hexadecimal text."""
    return hashlib.sha256(digests.hex().encode()).digest()


def levels_of(digests: list[bytes], size: int) -> list[list[bytes]]:
    """The nodes of a stretch, level by level from its leaves up. `size` is the number of
    nodes in the whole tree, which ends where a single one is left."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([joint_digest(b"".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def proofs_of(levels: list[list[bytes]], above: bytes) -> list[bytes]:
    """The proof of each leaf of a stretch, whose top has the proof `above`.

    For each level upwards: the node's place in its run and the number of others there,
    a byte each, then their digests."""
    proofs = [above]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
        proofs = [
            bytes([i, len(run) - 1]) + b"".join(run[:i] + run[i + 1 :]) + proof
            for run, proof in zip(runs, proofs) for i in range(len(run))
        ]
    return proofs


def _steps(proof: bytes) -> Iterator[tuple[int, bytes]]:
    at = 0
    while at < len(proof):
        end = at + 2 + 32 * proof[at + 1]
        yield proof[at], proof[at + 2 : end]
        at = end


def folded(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf with this proof leads to."""
    return reduce(lambda digest, step: joint_digest(step[1][: 32 * step[0]] + digest + step[1][32 * step[0] :]), _steps(proof), leaf)


@F.pandas_udf(T.BinaryType())
def root_from(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """The root that each leaf leads to by its proof: the dataset's, if nothing changed."""
    return pd.Series([folded(*pair) for pair in zip(leaf, proof)], dtype=object)


@F.pandas_udf(T.BinaryType())
def proof_digest(proof: pd.Series) -> pd.Series:
    """The digest of all digests in a proof, from the leaf's run up to the root's."""
    return pd.Series([joint_digest(b"".join(beside for _, beside in _steps(p))) for p in proof], dtype=object)


def _delivered(messages: DataFrame) -> DataFrame:
    """Messages in the order of the stretches they go to, each stretch whole in one task."""
    return messages.repartition("tree", "stretch").sortWithinPartitions("tree", "stretch", "place")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Delivered rows, one table for each stretch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        tree, stretch = (rest.column(c).to_numpy() for c in ("tree", "stretch"))
        cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (stretch[1:] != stretch[:-1])) + 1
        for start, end in zip([0, *cuts], cuts):
            yield rest.slice(start, end - start)
        rest = rest.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def _tops(nodes: DataFrame) -> DataFrame:
    """The first sweep through one stretch: the nodes at the top of all stretches."""
    def rise(batches):
        for table in _stretches(batches):
            size = table.column("size")[0].as_py()
            top = levels_of(table.column("digest").to_pylist(), size)[-1]
            yield pa.RecordBatch.from_pydict({
                "tree": [table.column("tree")[0].as_py()], "place": [table.column("stretch")[0].as_py()],
                "size": [-(-size // STRETCH)], "digest": top,
            })

    addressed = nodes.select(*NODE, F.call_function("div", "place", F.lit(STRETCH)).alias("stretch"))
    return _delivered(addressed).mapInArrow(rise, "tree long, place long, size long, digest binary")


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The second sweep: `nodes` with `proof` and `top`, as told by the tops of their
    stretches, `above` (`tree`, `place`, `proof`, `top`)."""
    addressed = nodes.withColumn("stretch", F.call_function("div", "place", F.lit(STRETCH)))
    told = above.select("tree", F.col("place").alias("stretch"), F.lit(-1).cast("long").alias("place"), "proof", "top")
    messages = addressed.unionByName(told, allowMissingColumns=True)  # -1 comes before all nodes

    def fall(batches):
        for table in _stretches(batches):
            first, own = table.slice(0, 1).to_pylist()[0], table.slice(1)
            levels = levels_of(own.column("digest").to_pylist(), own.column("size")[0].as_py())
            proofs = pa.array(proofs_of(levels, first["proof"]), pa.binary())
            tops = pa.array([first["top"]] * own.num_rows, pa.binary())
            for name, values in (("proof", proofs), ("top", tops)):
                own = own.set_column(own.schema.get_field_index(name), name, values)
            yield from own.to_batches()

    return _delivered(messages).mapInArrow(fall, messages.schema).drop("stretch")


def _risen(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """`nodes`, the tops of their stretches, and so on until every tree has one node."""
    rounds = [nodes]
    while len(rounds) == 1 or largest > 1:
        rounds.append(settled(_tops(rounds[-1])))
        largest = -(-largest // STRETCH)
    return rounds


def _fallen(rounds: list[DataFrame], told: DataFrame) -> DataFrame:
    """The leaves of `rounds` with `proof` and `top`, as `told` to the last nodes."""
    return reduce(lambda above, nodes: _proved(nodes, above), reversed(rounds[:-1]), told)


def manifest(rows: DataFrame, leaf: str = "leaf", key: str = "doc_id", part: str = "source") -> DataFrame:
    """`rows` with `subroot` (of their part), `root` and `proof`, all binary. The column
    `leaf` holds their digests (see leaf_digest).

    Parts come in the order of their names as UTF-8 bytes, a null one first. Rows of a
    part come by key, a null one first, and rows that repeat a key by their digests. Other
    columns are kept; those named like the new ones are replaced. The only row of a part
    is its subroot, and the only subroot is the root. No rows in, none out."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in {"subroot", "root", "proof"}]
    in_order = add_sorted_position(
        rows.select(F.struct(*columns).alias("row"), F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("digest")),
        [F.asc_nulls_first("part"), F.asc_nulls_first("key")], "at", tiebreak="digest",
    )
    # A part's tree is numbered by the place of its first row.
    parts = settled(in_order.groupBy("part").agg(F.min("at").alias("tree"), F.count("*").alias("size")))
    n_parts, largest = parts.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    sized = broadcast_if_bounded(parts.withColumnRenamed("part", "of"), 64)
    leaves = settled(
        in_order.join(sized, F.col("part").eqNullSafe(F.col("of")))
        .select("tree", (F.col("at") - F.col("tree")).alias("place"), "size", "digest", "row")
    )
    rounds = _risen(leaves, largest)

    subroots = add_sorted_position(rounds[-1].select(F.col("tree").alias("of"), "digest"), ["of"], "place", tiebreak="of")
    whole = F.lit(0).cast("long")
    upper = _risen(settled(subroots.select(whole.alias("tree"), "place", F.lit(n_parts).cast("long").alias("size"), "digest", "of")), n_parts)
    nothing = F.lit("").cast("binary")
    proved = _fallen(upper, upper[-1].select("tree", "place", nothing.alias("proof"), F.col("digest").alias("top")))
    told = settled(proved.select(F.col("of").alias("tree"), whole.alias("place"), "proof", F.col("digest").alias("top"), F.col("top").alias("root")))
    root = told.select("root").first()
    found = _fallen(rounds, told.drop("root"))
    return found.select("row.*", F.col("top").alias("subroot"), F.lit(root and root.root).cast("binary").alias("root"), "proof")
