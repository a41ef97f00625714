"""Secret scan: keyword automaton, anchored patterns at its hits, checksum tests.

An Aho-Corasick automaton finds every keyword of a text in one pass. Only at a
keyword is its pattern tried. Tokens that embed a checksum count only if the
checksum is right. Long hexadecimal runs have no keyword and are found directly.

Null and empty texts hold no secret. Offsets are code points, ends exclusive.
Equal rows give equal results; further columns are left alone.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in output order. The first three are found by shape, the others also by checksum.
KINDS = ("assign", "access", "hex", "github", "npm")
MARK = "[secret]"

_PATTERNS = {
    "assign": re.compile(
        rb"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
        rb"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
        rb"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "github": re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "npm": re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
_HEX = re.compile(rb"[0-9a-f]{16,}")
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: bytes) -> bytes:
    """CRC-32 of a token's random part as six base-62 digits."""
    n, out = zlib.crc32(body), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _DIGITS[digit] + out
    return out.encode()


def _valid(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[1]) >= 12
    if kind == "access":
        return len(found[0]) >= 18
    return checksum(found[1]) == found[2]


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(raw: bytes) -> list[tuple[int, int, int]]:
    """Spans of one UTF-8 text as (start, position in ``KINDS``, end), in bytes, sorted.

    Matches of one kind never overlap: the leftmost wins, whether or not it is
    long enough to be kept.
    """
    spans = [(m.start(), KINDS.index("hex"), m.end()) for m in _HEX.finditer(raw)]
    free = dict.fromkeys(_PATTERNS, 0)
    for last, (kind, length) in _automaton().iter(raw.lower().decode("latin-1")):
        start = last - length + 1
        if start >= free[kind] and (found := _PATTERNS[kind].match(raw, start)):
            free[kind] = found.end()
            if _valid(kind, found):
                spans.append((start, KINDS.index(kind), found.end()))
    return sorted(spans)


def _characters(raw: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """The same spans as (kind, start, end) in code points."""
    if raw.isascii():
        return [(KINDS[k], s, e) for s, k, e in spans]
    at, seen, place = 0, 0, {}
    for b in sorted({x for s, _, e in spans for x in (s, e)}):
        seen += len(raw[at:b].decode("utf-8", "replace"))
        at, place[b] = b, seen
    return [(KINDS[k], place[s], place[e]) for s, k, e in spans]


_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def secret_spans(text: str = "text") -> Column:
    """Array of the secrets in a text column, by start and then kind."""

    @F.arrow_udf(_SPANS)
    def scan(column: pa.Array) -> pa.Array:
        found = []
        for value in column:
            raw = value.as_py() or b""
            spans = find_secrets(raw)
            found.append([{"kind": k, "start": s, "end": e} for k, s, e in _characters(raw, spans)] if spans else [])
        return pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan(F.col(text).cast("binary"))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in ``text`` by a mark; overlapping secrets share one. All rows stay."""

    @F.arrow_udf("string")
    def redact(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            raw = value.as_py()
            if raw and (spans := find_secrets(raw)):
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [raw[at:start], MARK.encode()]
                    at = max(at, end)
                raw = b"".join([*parts, raw[at:]])
            out.append(None if raw is None else raw.decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return docs.withColumn(text, redact(F.col(text).cast("binary")))


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts of the shape-based kinds, a digest of their spans, and all spans as text."""
    found = docs.select(F.col(doc_id).alias("doc_id"), secret_spans(text).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(count(k) for k in KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
