"""Pack token sequences into as few fixed-length sequences as possible.

Pieces are dealt to groups of bounded size, each packed by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences a group needs: a
group that meets its bound is certified and done, apart from its emptiest
sequence. Groups with a gap keep their full sequences and hand in the rest. What
was handed in is dealt anew and packed again, so documents change places between
groups; the last round keeps everything.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import compress
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from epiweather.session import materialize

GROUP_ROWS = 20_000
ROUNDS = 3
#: Words, and parts of words, whose ids a worker remembers; as many older ones are kept until
#: they are asked for again. Most new parts are in new words, so few of them come back.
_WORDS, _PARTS = 250_000, 50_000
#: Bytes and number of texts that are encoded together, so that frequent words are looked up once.
_TOGETHER = 4 << 20, 1024


#: Words of ASCII and accented Latin letters, without apostrophes (which may start a
#: part of their own) and special tokens, and the parts that are encoded separately.
_PLAIN = r"[\x21-\x26\x28-\x3b\x3d-\x7e\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*"
_LATIN = re.compile(rf"{_PLAIN}(?:<(?!\|){_PLAIN})*")
_PART = re.compile(r"[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|\n|[^a-z0-9\n\u00df-\u00f6\u00f8-\u00ff]+")
#: What ends a clause, behind a letter.
_CLAUSE_END = re.compile(rb"[.,;:!?](?<=[a-z].)(?=[ \n])")
#: Stands between the ids of words. No id has such bytes, nor ends in one of them.
_BORDER = b"\xff\xff\xff\xff"
_ACCENTED = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
_PROBES = ("Plain", "don", "ABC12x", "(mixed-Case_9),", "a.b", "...", "zyzzyva###", "x|y", "e=mc2;", "\u00c9t\u00e9s!", "stra\u00dfe")


class _Known(dict[AnyStr, bytes]):
    """Ids by word or part. When it is full, those not asked for since the last time are forgotten."""

    def __init__(self, encode: Callable[[list[AnyStr]], Iterable[bytes]], room: int):
        super().__init__()
        self.encode, self.room, self.older = encode, room, {}

    def learn(self, wanted: set[AnyStr]) -> None:
        """Make sure that all of ``wanted`` are known."""
        new = wanted.difference(self)
        if new and len(self) + len(new) > self.room:
            self.older = dict(self)
            self.clear()
            new = wanted
        again = new & self.older.keys()
        self.update((x, self.older[x]) for x in again)
        if rest := list(new - again):
            self.update(zip(rest, self.encode(rest), strict=True))


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that drop white space and never
    join what it separates. Words are remembered.

    The library spends most of its time on normalizing and splitting. Where a test
    shows that runs of lower-case letters are encoded on their own, those go to the
    vocabulary directly. New words are taken apart together, not one by one.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = _Known(self._new_words, _WORDS)
        self.parts = _Known(self._new_parts, _PARTS)
        # How the vocabulary writes accented letters.
        written = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c) for c in _ACCENTED} if self.tokenizer.pre_tokenizer else {}
        self.written = str.maketrans({c: x[0][0] for c, x in written.items() if len(x) == 1})
        self.by_parts = self._joined(_PROBES) == self._whole(_PROBES)

    def _whole(self, words: Sequence[str]) -> list[bytes]:
        encoded = []
        for at in range(0, len(words), 1000):
            found = self.tokenizer.encode_batch_fast(list(words[at : at + 1000]), add_special_tokens=False)
            encoded += [array("I", x.ids).tobytes() for x in found]
        return encoded

    def _joined(self, words: Sequence[str]) -> list[bytes]:
        parts = _PART.findall("\n".join(words).lower())
        self.parts.learn(set(parts))
        return b"".join(map(self.parts.__getitem__, parts)).split(_BORDER)

    def _new_parts(self, parts: list[str]) -> Iterator[bytes]:
        tokenize = self.tokenizer.model.tokenize
        others = [part for part in parts if not part.isalpha()]
        encoded = dict(zip(others, self._whole(others), strict=True)) | {"\n": _BORDER}
        for part in parts:
            if part in encoded:
                yield encoded[part]
            else:
                plain = part if part.isascii() else part.translate(self.written)
                yield array("I", [token.id for token in tokenize(plain)]).tobytes()

    def _new_words(self, words: list[bytes]) -> Iterator[bytes]:
        texts = b"\n".join(words).decode().split("\n")
        latin = [self.by_parts and _LATIN.fullmatch(text) is not None for text in texts]
        joined = iter(self._joined(list(compress(texts, latin))))
        whole = iter(self._whole([text for text, plain in zip(texts, latin, strict=True) if not plain]))
        return (next(joined if plain else whole) for plain in latin)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if self.by_parts:
            # Far fewer words differ without their capitals and the marks behind them.
            texts = [text if b"<|" in text else _CLAUSE_END.sub(rb" \g<0>", text.lower()) for text in texts]
        # Words are looked up once for all texts; Arrow puts their ids in the place of each.
        lines = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = lines.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        self.words.learn(set(words))
        ids = pa.array(list(map(self.words.__getitem__, words)), pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(lines.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size, most = _TOGETHER
    for batch in batches:
        rows = min(most, batch.num_rows * size // max(batch.nbytes, 1)) or 1
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _pieces(definition: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for part in _slices(batches):
            rows, piece, start, ids = [], [], [], []
            texts = [text or b"" for text in part.column(1).cast(pa.binary()).to_pylist()]
            for row, encoded in enumerate(encoder.encode(texts)):
                tokens = encoded + end
                for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    ids.append(tokens[at : at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's token ids, ended by ``end_id``, in pieces of ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit). A null text is an empty one, whose only token is
    the end. ``tokenizer_file`` is read here; executors need no copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pieces(definition, capacity, end_id), "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each length, and the room left in each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has r left
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_rooms >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            b = with_room[left].pop()
            if not with_room[left]:
                open_rooms ^= 1 << left
        else:
            b, left = len(room), capacity
            room.append(capacity)
        bins[i], offsets[i] = b, capacity - left
        room[b] = left - need
        with_room[left - need].append(b)
        open_rooms |= 1 << (left - need)
    return bins, offsets, room


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins, the best of two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    total, number = np.cumsum(count * size), np.cumsum(count)
    # Lengths under e count nothing, those over capacity - e a whole bin.
    e = np.arange(1, capacity // 2 + 1)
    middle = total[capacity - e] - total[e - 1]
    best = int((-(-middle // capacity) + number[-1] - number[capacity - e]).max())
    best = max(best, -(-int(total[-1]) // capacity))
    for k in range(1, 33):
        scaled = size * (k + 1)
        part = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * part).sum()) // (capacity * k)))
    return best


def _packed(round_no: int, capacity: int, length_at: int, last: bool):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column(length_at).to_numpy()
        if len(lengths) and (lengths.min() < 0 or lengths.max() > capacity):
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        bins, offsets, room = best_fit_decreasing(lengths, capacity)
        room = np.array(room)
        done = np.ones(len(room), bool)
        if not last:
            if len(room) == bins_needed(lengths, capacity):
                done[room.argmax()] = False
            else:
                done = room == 0
        first = (round_no << 28 | key[0].as_py()) << 32
        added = {"sequence_id": pa.array(first + bins), "offset": pa.array(offsets), "_done": pa.array(done[bins])}
        table = table.drop_columns(["_dealt"])
        for name, column in added.items():
            table = table.append_column(name, column)
        return table

    return run


def pack_sequences(pieces: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """Give every row a ``sequence_id`` and its ``offset`` there.

    ``length`` (long) must lie between 0 and ``capacity``; the rows of a sequence
    follow each other without gaps and never exceed it. All columns of ``pieces``
    stay, so pass narrow rows; columns named like the new ones are replaced. Rows
    without any piece give an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = [("sequence_id", LongType()), ("offset", LongType()), ("_done", BooleanType())]
    schema = StructType([*pieces.schema, *(StructField(*x) for x in names)])
    waiting, done = materialize(pieces, "pieces"), None
    for round_no in range(ROUNDS):
        groups = -(-waiting.count() // GROUP_ROWS) or 1
        dealt = waiting.withColumn("_dealt", F.pmod(F.xxhash64(F.lit(round_no), *pieces.columns), F.lit(groups)))
        last = round_no == ROUNDS - 1
        packed = dealt.groupBy("_dealt").applyInArrow(
            _packed(round_no, capacity, pieces.columns.index(length), last), schema
        )
        packed = materialize(packed, "packed")
        kept = packed.where("_done").drop("_done")
        done = kept if done is None else done.unionByName(kept)
        waiting = packed.where("NOT _done").select(*pieces.columns)
    return done
