"""Personal data against plain patterns over whole texts. All data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from reelspark.llm.personal_data import SpanFinder, document_personal_data, passes_luhn, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def brute_force(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def base(spans):
    return [s for s in spans if s[0] in PATTERNS]


def test_random_strings_of_telling_characters():
    rng, finder = random.Random(3), SpanFinder()
    pieces = [*"0123456789" * 2, *"@@..--+ () a:", "é", "192.168.0.1", "4111 1111 1111 1111", "+49 (30) 1234567", "x@y.zz", "://", "255", "000256"]
    for _ in range(30000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert base(finder(text)) == brute_force(text), text


def test_further_kinds_and_long_texts():
    finder = SpanFinder()
    text = "IBAN: DE89 3704 0044 0532 0130 00, IBAN DE00 3704 0044 0532 0130 00, at 12 Old Mill Road, ftp://ann:secret@host.example/x, account no: 12345678."
    assert [(k, text[a:b]) for k, a, b in finder(text) if k not in PATTERNS] == [
        ("account", "DE89 3704 0044 0532 0130 00"), ("account", "12345678"), ("address", "12 Old Mill Road"), ("login", "ann:secret@host.example"),
    ]
    assert finder("") == []
    for long in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "@" * 100_000, "+1" + "(" * 200_000):
        finder(long)


def test_secrets_and_long_logins():
    finder, key = SpanFinder(), "9f" * 400  # made up
    text = f"""token = "{key}", https://bot:{key}@git.example/x, PASSWORD:hunter22; the secret: no. api_key='abc-123_x' tokens=12345678"""
    assert [(k, text[a:b]) for k, a, b in finder(text) if k not in PATTERNS] == [
        ("login", f"bot:{key}@git.example"), ("secret", key), ("secret", "hunter22"), ("secret", "abc-123_x"),
    ]
    for long in ("token=" * 100_000, 'token="' * 100_000, "://a:" * 100_000, "x://" + "a:" * 200_000):
        finder(long)


def test_sample_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        out = document_personal_data(spark, folder).collect()
        assert len(out) == len(texts)
        for r in out:
            spans = brute_force(texts[r.doc_id])
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
            written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
            assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
            assert set(filter(None, written.split(","))) <= set(r.spans.split(","))


def test_redaction_and_odd_rows(spark):
    rows = [(1, "é ann@mail.example and +49 30 1234567.", 1), (1, None, 2), (None, "", 3), (2, "nothing", 4), (2, "nothing", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert sorted("-" if r.text is None else r.text for r in redacted(docs).collect()) == ["", "-", "nothing", "nothing", "é <email> and <phone>."]
    assert redacted(docs.limit(0)).count() == 0
