"""Byte-pair encoding of texts to token ids, and decoding back to text.

A text is cut into pieces (words with the space before them, numbers, marks,
white space), and each piece starts as one symbol per byte. In every round each
piece joins its pair of neighbouring symbols of lowest rank, until none is left
that the vocabulary knows. Rounds work on all different pieces of a
megabyte of text at once: their symbols lie in one flat array, and ranks are
found by binary search over the sorted keys of all pairs.

Joining every occurrence of a piece's lowest pair in one round equals joining
them one by one, because a pair with a joined symbol always has a higher rank.
``read_vocabulary`` checks that the vocabulary is of this kind.

A null or empty text has no tokens. Texts are encoded whole, however long. Special
tokens that occur in a text become their ids. Decoding null gives null;
ids that are null or that the vocabulary lacks add nothing, and bytes that are not
UTF-8 become U+FFFD.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gradeline.llm.text import slices

#: The pieces of byte-level vocabularies: endings, words, numbers, other marks, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Letters and digits that Unicode got after version 16, which the published vocabularies split like marks.
NEWER_CHARACTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F "
    "12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 "
    "18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 "
    "1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F "
    "2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F "
)
#: Text encoded or decoded at a time, about. Its pieces are Python strings, which take many times its room.
SLICE_BYTES = 1 << 20
_MAYBE_NEWER = regex.compile("[\u0558-\U0010FFFF]")
_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is visible, else the next from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def _character_class(ranges: str) -> str:
    """A pattern for the characters of ranges such as ``61-7A``."""
    return "[%s]" % "".join("-".join(chr(int(c, 16)) for c in r.split("-")) for r in ranges.split())


@dataclass(frozen=True)
class Vocabulary:
    """Sorted keys of all pairs with their rank and joined id, the bytes of every id, and special tokens."""

    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    byte_ids: np.ndarray
    token_bytes: np.ndarray
    token_ends: np.ndarray
    special: dict[str, int]
    patterns: dict = field(default_factory=dict, compare=False)

    def pattern(self, name: str, source: str) -> regex.Pattern:
        """A compiled pattern, kept for later batches of the same task."""
        if name not in self.patterns:
            self.patterns[name] = regex.compile(source)
        return self.patterns[name]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"patterns": {}}


def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file on the machine that plans the job."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = dict(content["model"]["vocab"])
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    characters = byte_characters()
    made = set(characters)
    for left, right in merges:
        if left not in made or right not in made or left + right in made:
            raise ValueError(f"{path}: pair {left!r} {right!r} ranks before its parts or repeats a token")
        made.add(left + right)
    special = {t["content"]: t["id"] for t in content.get("added_tokens") or []}
    byte_of = {c: b for b, c in enumerate(characters)}
    spelled = {i: bytes(byte_of[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
    tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    keys = _key(np.array([ids[a] for a, _ in merges], np.int64), np.array([ids[b] for _, b in merges], np.int64))
    order = np.argsort(keys)
    return Vocabulary(keys[order], order, np.array([ids[a + b] for a, b in merges], np.int64)[order],
                      np.array([ids[c] for c in characters], np.int64), np.frombuffer(b"".join(tokens), np.uint8),
                      np.cumsum([len(t) for t in tokens]), special)


def split_pieces(text: str, vocabulary: Vocabulary) -> list[str]:
    """The pieces of a text, special tokens among them."""
    pieces = vocabulary.pattern("pieces", PIECES)
    held = [t for t in vocabulary.special if t in text]
    if held:
        either = "|".join(regex.escape(t) for t in sorted(held, key=len, reverse=True))
        parts = regex.split(f"({either})", text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else _plain_pieces(part, pieces, vocabulary))]
    return _plain_pieces(text, pieces, vocabulary)


def _plain_pieces(text: str, pieces: regex.Pattern, vocabulary: Vocabulary) -> list[str]:
    if _MAYBE_NEWER.search(text):
        newer = vocabulary.pattern("newer", _character_class(NEWER_CHARACTERS))
        if newer.search(text):
            return [text[m.start():m.end()] for m in pieces.finditer(newer.sub("\N{REPLACEMENT CHARACTER}", text))]
    return pieces.findall(text)


def _pairs(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The place of each pair of symbols in the sorted keys, -1 where the vocabulary lacks it."""
    keys = _key(left, right)
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == keys, at, -1)


def merge_pieces(pieces: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in one array, and where those of each piece end."""
    raw = [p.encode() for p in pieces]
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    # The pair that each symbol forms with the next one of its piece; ranks end with that of no pair.
    pair = np.full(len(symbols), -1)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    pair[inner] = _pairs(symbols[inner], symbols[inner + 1], vocabulary)
    rank_of = np.append(vocabulary.ranks, _NO_RANK)
    done = [(owner[:0], symbols[:0])]
    while len(symbols):
        ranks = rank_of[pair]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(symbols))))
        stays = lowest != _NO_RANK
        done.append((owner[~stays], symbols[~stays]))
        hits = np.flatnonzero((ranks == lowest) & stays)
        if not len(hits):
            break
        # Of overlapping pairs, as in a run of one symbol, every second is joined.
        opens = np.flatnonzero(np.concatenate([[True], np.diff(hits) != 1]))
        place = np.arange(len(hits)) - np.repeat(opens, np.diff(np.append(opens, len(hits))))
        hits = hits[place % 2 == 0]
        symbols[hits] = vocabulary.joined[pair[hits]]
        stays[hits + 1] = False
        new = (np.cumsum(stays) - 1)[hits]
        symbols, owner, pair = symbols[stays], owner[stays], pair[stays]
        pair[new] = -1
        left = np.concatenate([new, new[new > 0] - 1])
        left = left[left + 1 < len(symbols)]
        left = left[owner[left] == owner[left + 1]]
        pair[left] = _pairs(symbols[left], symbols[left + 1], vocabulary)
    owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.cumsum(np.bincount(owner, minlength=len(raw)))


def _gather(ends: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Places of the parts of ``items`` one after the other, where part k of a flat array ends at ``ends[k]``."""
    starts = np.append(0, ends[:-1])[items]
    sizes = ends[items] - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where those of each text end."""
    seen: dict[str, int] = {}
    codes, counts = [], []
    for text in texts:
        found = split_pieces(text, vocabulary) if text else []
        codes.extend([seen.setdefault(p, len(seen)) for p in found])
        counts.append(len(found))
    pieces = list(seen)
    special = [vocabulary.special.get(p) for p in pieces]
    ids, ends = merge_pieces(["" if s is not None else p for p, s in zip(pieces, special, strict=True)], vocabulary)
    if any(s is not None for s in special):
        places = [k for k, s in enumerate(special) if s is not None]
        ids = np.insert(ids, ends[places], [special[k] for k in places])
        ends = ends + np.cumsum([s is not None for s in special])
    codes = np.array(codes, np.int64)
    if not len(codes):
        return codes, np.zeros(len(texts), np.int64)
    sizes = np.concatenate([[0], np.cumsum(np.diff(ends, prepend=0)[codes])])
    return ids[_gather(ends, codes)], sizes[np.cumsum(counts)]


def decode_ids(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The text of each run of ids."""
    known = (ids >= 0) & (ids < len(vocabulary.token_ends))
    kept = ids[known]
    data = vocabulary.token_bytes[_gather(vocabulary.token_ends, kept)].tobytes()
    sizes = np.diff(vocabulary.token_ends, prepend=0)
    bounds = np.append(0, np.cumsum(sizes[kept]))[np.append(0, np.cumsum(known))[np.append(0, ends)]]
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def encode(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each text as an array."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def ids(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices([pa.record_batch({"text": column})], "text", SLICE_BYTES):
            found, ends = encode_texts(part.column("text").to_pylist(), shared.value)
            parts.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Otherwise Spark would encode again for each use of the ids.
    return F.arrow_udf(ids, "array<int>").asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of token ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def texts(column: pa.Array) -> pa.Array:
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        parts, row = [], 0
        while row < len(column):
            before = ends[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES // 4, side="right")))
            part = column.slice(row, last - row)
            ids = part.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            parts.append(pa.array(decode_ids(ids, ends[row:last] - before, shared.value), pa.string(), mask=part.is_null().to_numpy(False)))
            row = last
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(texts, "string")(ids)
