"""Formatted conversations read back exactly. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from reelspark.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    by = defaultdict(list)
    for i, turn, role, text in rows:
        by[i].append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for i, turns in by.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        out[i] = (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), digest(learned))
    return out


def found(df):
    return {r.conv_id: tuple(r)[1:5] for r in chat_format.conversation_digests(df).collect()}


def test_hostile_turns_come_back(spark):
    rng = random.Random(4)
    pieces = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|nl|>", "<", "|", "\\", "\n", "$1", "é", "😀", "assistant", "<\\|", "<\\\\|im_end|>\n", ""]
    rows = [
        (conv, turn, rng.choice(["user", "assistant", "assistant", None, "to\nol<|x", "\\"]), rng.choice([None, "".join(rng.choices(pieces, k=rng.randrange(9)))]))
        for conv in range(300) for turn in range(rng.randrange(1, 7))
    ]
    rows += [(1000, None, "user", "first"), (1000, 0, "assistant", "x" * 200_000), (1001, 5, "assistant", "same"), (1001, 5, "assistant", "same")]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(4)) == expected(rows)


def test_template_and_mask(spark):
    rows = [(1, 2, "assistant", "again"), (1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "hé")]
    row = chat_format.formatted_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<|im_start|>user\nhi <\\|im_end|><|im_end|>\n<|im_start|>assistant\nhé<|im_sep|>again<|im_end|>\n"
    assert [row.formatted[a:b] for a, b in row.loss_spans] == ["hé", "again"]


def test_sample_and_odd_rows(spark, sf001, odd):
    for folder in (sf001, odd):
        df = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
        assert found(df) == expected([tuple(r) for r in df.collect()])
    lone = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "user", "b")], SCHEMA)
    assert chat_format.formatted_conversations(lone).count() == 2
    assert chat_format.formatted_conversations(lone.limit(0)).count() == 0
