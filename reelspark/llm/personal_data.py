"""Finding personal data: anchors first, then a parser around each anchor.

One Aho-Corasick pass finds what every kind must hold: an at-sign, a plus before a
digit, a digit, a scheme's ://, words such as IBAN or Street. A parser of that kind
then reads outwards from the anchor and checks what it finds. Text without anchors is
not looked at twice, and every parser takes time in proportion to what it reads.

Kinds: `email`, `ip` (four numbers up to 255), `card` (13 to 19 digits that pass the
Luhn check), `phone` (a plus and 9 to 15 digits), `account` (a valid IBAN, or 6 to 17
digits after a word for account), `address` (a house number and a street name),
`login` (user and password in a URL) and `secret` (what is assigned to a token, a key or
a password).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import bound_batches, read, with_columns

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "address", "login", "secret")

ACCOUNT_WORDS = ("IBAN", "account", "acct", "Konto", "Kontonummer", "cuenta", "compte")
SECRET_WORDS = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key", "access_key", "private_key")
STREET_WORDS = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS_AND_MARKS = re.compile(r"[0-9][0-9 .-]*")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_NUMBER_AFTER = re.compile(r"(?: (?:no|number|nr)\b)?[\s:.#]{1,3}([0-9]{6,17})(?![0-9])", re.IGNORECASE)
_HOUSE = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,5}[A-Za-z]?(?: [A-Z][A-Za-z'-]{0,30}){1,4} $")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_ASSIGNED = re.compile(r"""["']?[ \t]{0,3}[:=][ \t]{0,3}(["']?)([^\s"'<>,;]{6,})\1""")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    bare = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


class SpanFinder:
    """All spans of a text, by kind as in KINDS, then by start."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        parsers: dict[str, Callable[[str, int, int], Iterator[Span]]] = {"@": self.email, "://": self.login}
        parsers |= {str(d): self.numbers for d in range(10)} | {f"+{d}": self.phone for d in range(10)}
        for word in ACCOUNT_WORDS:
            parsers |= {w: self.account for w in (word, word.lower(), word.capitalize(), word.upper())}
        for word in SECRET_WORDS:
            parsers |= {w: self.secret for w in (word, word.capitalize(), word.upper())}
        parsers |= {w: self.address for w in STREET_WORDS}
        for anchor, parser in parsers.items():
            self.anchors.add_word(anchor, (len(anchor), parser))
        self.anchors.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        self.email_from = self.digits_to = self.secret_to = 0
        found = {span for last, (size, parser) in self.anchors.iter(text) for span in parser(text, last - size + 1, last + 1)}
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1:]))

    def email(self, text: str, at: int, after: int) -> Iterator[Span]:
        """The longest local part since the last at-sign or address, and a domain with a dot."""
        before = text[self.email_from : at]
        start = self.email_from + len(before.rstrip(_LOCAL))
        self.email_from = after
        if start < at and (domain := _DOMAIN.match(text, after)):
            self.email_from = domain.end()
            yield "email", start, domain.end()

    def numbers(self, text: str, at: int, after: int) -> Iterator[Span]:
        """IP addresses and cards in a run of digits, spaces, dots and hyphens."""
        if at < self.digits_to:
            return
        self.digits_to = end = _DIGITS_AND_MARKS.match(text, at).end()
        for chain in _DOTTED.finditer(text, at, end):
            parts, start = chain[0].split("."), chain.start()
            for i in range(0, len(parts) - 3, 4):
                size = sum(map(len, parts[i : i + 4])) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts[i : i + 4]):
                    yield "ip", start, start + size
                start += size + 1
        for run in _CARD.finditer(text, at, end):
            digits = run[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", run.start(), run.end()

    def phone(self, text: str, at: int, after: int) -> Iterator[Span]:
        if (run := _PHONE.match(text, at)) and 9 <= sum(map(str.isdigit, run[0])) <= 15:
            yield "phone", at, run.end()

    def account(self, text: str, at: int, after: int) -> Iterator[Span]:
        if (iban := _IBAN.match(text, after)) and valid_iban(iban[1]):
            yield "account", *iban.span(1)
        elif number := _NUMBER_AFTER.match(text, after):
            yield "account", *number.span(1)

    def address(self, text: str, at: int, after: int) -> Iterator[Span]:
        if not text[after : after + 1].isalpha() and (house := _HOUSE.search(text, max(0, at - 140), at)):
            yield "address", house.start(), after

    def login(self, text: str, at: int, after: int) -> Iterator[Span]:
        if login := _LOGIN.match(text, after):
            yield "login", after, login.end()

    def secret(self, text: str, at: int, after: int) -> Iterator[Span]:
        if at >= self.secret_to and (assigned := _ASSIGNED.match(text, after)):
            self.secret_to = assigned.end()
            yield "secret", *assigned.span(2)


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `spans`, an array of (kind, start, end): code points, end exclusive,
    by kind as in KINDS, then by start.

    Null and empty texts have no spans. Rows stand for themselves, repeated or not. A
    column of the input named `spans` is replaced."""
    bound_batches(docs.sparkSession)

    def find(batches):
        spans_of = SpanFinder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t or "")] for t in batch.column(text).to_pylist()]
            at = batch.schema.get_field_index("spans")
            yield batch.set_column(at, "spans", pa.array(found, kind))

    empty = F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")
    rows = with_columns(docs, {"spans": empty})
    return rows.mapInArrow(find, rows.schema)


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in angle brackets.

    Of overlapping spans, the one that starts first counts, then the longer one."""
    found = personal_data(docs, text)
    ordered = F.array_sort("spans", lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    whole = F.aggregate(
        ordered, start,
        lambda r, s: F.when(s.start < r["at"], r).otherwise(F.struct(
            F.concat(r.done, F.substring(F.col(text), r["at"] + 1, s.start - r["at"]), F.lit("<"), s.kind, F.lit(">")).alias("done"),
            s.end.alias("at"),
        )),
        lambda r: F.concat(r.done, F.substring(F.col(text), r["at"] + 1, F.length(text) - r["at"])),
    )
    return found.withColumn(text, F.when(F.size("spans") == 0, F.col(text)).otherwise(whole)).drop("spans")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: spans of the four base kinds counted and digested, and all spans."""
    found = personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
