"""Encode texts with a byte-level pair vocabulary and decode them again.

A text is first cut into pieces (words with the space before them, numbers, signs,
white space), which are encoded one by one. Merging pairs in order of rank takes
many passes over a piece. Instead, an Aho-Corasick automaton finds the longest token
at every place in one pass, and tokens are set one after another. Two tokens may
stand side by side only if merging would not have joined anything across their
border; otherwise the next shorter token is tried, and where none is left the token
before gives way. Places that cannot be completed are marked, so each is tried once,
and the result is exactly that of the merges.

Decoding looks up all tokens' bytes in one string by their offsets.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.llm.memory import Remembered

#: Pieces, and pairs of tokens, that a worker remembers.
PIECES = 200_000
PAIRS = 500_000
#: Tokens decoded, and characters cut into pieces, at a time.
STEP = 1_000_000

#: How byte-level vocabularies cut texts into pieces.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between other characters always starts a piece.
_BORDER = regex.compile(r"(?<=\S) (?=\S)")
#: Unicode versions disagree on letters only beyond Latin, Greek and Cyrillic.
_OTHER_SCRIPTS = regex.compile(r"[^\x00-ԯ -⁯€]")
_NONE = -1


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, cutting, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = not any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip"))
        if model["type"] != "BPE" or cutting.get("type") != "ByteLevel" or cutting["add_prefix_space"] or spec["normalizer"] or not plain:
            raise ValueError("only plain byte-level pair vocabularies can be used")
        self.definition = definition
        # One character per byte, so that the automaton sees bytes.
        as_byte = str.maketrans({c: chr(b) for c, b in byte_characters().items()})
        ids = {token.translate(as_byte): number for token, number in model["vocab"].items()}
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (part.translate(as_byte) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = rank
            if whole not in self.parts:
                self.rank[whole], self.parts[whole] = rank, pair
        # Merging never makes some tokens, as parts of them are joined otherwise before.
        self.size: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        made: dict[str, int] = {}
        for token, number in sorted(ids.items(), key=lambda item: self.rank.get(item[1], _NONE)):
            parts = self.parts.get(number)
            if len(token) == 1 or parts and parts[0] in self.size and parts[1] in self.size and self._joined_first(*parts) == parts:
                made[token] = number
                self.size[number] = len(token)
                self.automaton.add_word(token, (len(token), number))
        self.automaton.make_automaton()
        self.shorter = {
            number: next((made[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in made), _NONE)
            for token, number in made.items()
        }
        self.fits = Remembered(lambda pair: self._joined_first(*pair) is None, PAIRS)
        self.pieces = Remembered(self._encoded, PIECES)
        self.added = {t["content"]: array("i", [t["id"]]).tobytes() for t in added}
        self.any_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        contents = {number: token.encode("latin-1") for token, number in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        in_order = [contents.get(number, b"") for number in range(max(contents) + 1)]
        self.content = np.frombuffer(b"".join(in_order), np.uint8)
        self.offsets = np.array([0, *accumulate(map(len, in_order))])

    def _joined_first(self, left: int, right: int) -> tuple[int, int] | None:
        """Which parts of two neighbours merging would join first across their border.

        Both grow from their bytes at the border up to the whole token; whichever merge
        has the lowest rank comes next, and of equal ones the leftmost.
        """
        ends, starts = [left], [right]
        while ends[-1] in self.parts:
            ends.append(self.parts[ends[-1]][1])
        while starts[-1] in self.parts:
            starts.append(self.parts[starts[-1]][0])
        end, start, never = ends.pop(), starts.pop(), len(self.merges)
        while True:
            across = self.merges.get((end, start), never)
            left_next = self.rank[ends[-1]] if ends else never
            right_next = self.rank[starts[-1]] if starts else never
            if across < left_next and across <= right_next:
                return end, start
            if not ends and not starts:
                return None
            if left_next <= right_next:
                end = ends.pop()
            else:
                start = starts.pop()

    def _encoded(self, piece: str) -> bytes:
        """Token ids of one piece as 32-bit numbers."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        size, shorter, fits, length = self.size, self.shorter, self.fits, len(text)
        longest = [_NONE] * length if length < STEP else array("i", bytes(4 * length))
        for end, (width, token) in self.automaton.iter(text):
            longest[end + 1 - width] = token
        token = longest[0]
        if size[token] == length:
            return array("i", [token]).tobytes()
        ids, at, last, dead = array("i"), 0, _NONE, set()
        while at < length:
            end = at + size[token]
            if end not in dead and (last == _NONE or fits[last, token]):
                ids.append(token)
                last, at = token, end
                if at < length:
                    token = longest[at]
                continue
            token = shorter[token]
            while token == _NONE:
                dead.add(at)
                token = ids.pop()
                last = ids[-1] if ids else _NONE
                at -= size[token]
                token = shorter[token]
        return ids.tobytes()

    def _cut(self, text: str) -> list[str]:
        if _OTHER_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in _library(self.definition).pre_tokenizer.pre_tokenize_str(text)]
        return _PIECE.findall(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit numbers."""
        out = []
        for part in self.any_added.split(text) if self.any_added else [text]:
            if part in self.added:
                out.append(self.added[part])
                continue
            at = 0
            while at < len(part):
                border = _BORDER.search(part, at + STEP) if len(part) - at > STEP else None
                end = border.start() if border else len(part)
                out.extend(map(self.pieces.__getitem__, self._cut(part[at:end])))
                at = end
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; unknown ids are left out, broken characters replaced."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        out = []
        for at in range(0, len(ids), STEP):
            starts = self.offsets[ids[at : at + STEP]]
            sizes = self.offsets[ids[at : at + STEP] + 1] - starts
            before = np.cumsum(sizes) - sizes
            out.append(self.content[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def _coder(definition: str) -> BytePairCoder:
    return BytePairCoder(definition)


@lru_cache(maxsize=1)
def _library(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``
    and ``ids`` (array of int, empty for a null or empty text), one row per row. The names
    of special tokens in a text become these tokens. ``tokenizer_file`` is read here;
    executors need no copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition)
        for part in (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256)):
            encoded = [coder.encode(text or "") for text in part.column(1).to_pylist()]
            ends = np.array([0, *accumulate(len(ids) // 4 for ids in encoded)], np.int32)
            ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` by their ``text``; null ids give an empty one.

    All other columns stay, except one that is called ``text`` already. Ids that the
    vocabulary does not have are left out.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = encoded.select(*[c for c in encoded.columns if c not in ("ids", "text")], "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition)
        for part in (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256)):
            lists = part.column(part.num_columns - 1)
            texts = [coder.decode(x.values.drop_null().to_numpy()) if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*others, "text string"]))
