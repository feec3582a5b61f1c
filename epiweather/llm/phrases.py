"""Find phrases whose words stand together more often than chance would have it.

Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; within these pieces
words are what spaces and tabs separate. All phrases of up to five words are counted
over all documents. A phrase cannot be frequent if a part of it is not, so each of three
passes skips what the one before found rare: the first counts words, the second hashes of
pairs, and the third phrases. Most pairs are rare, and their hashes are shorter than they.

Every task counts words and phrases in a trie of word ids. Its leaves are hash tables;
one that grows too large bursts into one table for each next word. When the trie is full,
its largest subtrees are written out as sorted runs, one row for each partition of first
words. The runs of all tasks meet in their partition and are added up there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweather.session import materialize

LONGEST = 5
#: Phrases that a task's trie holds, words it knows, and phrases in a hash table.
ROOM, KNOWN_WORDS, BURST = 600_000, 600_000, 2_000
#: Characters counted at a time.
BLOCK = 6_000_000
#: Partitions of first words, and how many of them a word with many successors takes.
PARTITIONS, SPREAD = 2**14, 16
#: Bits of the largest filter, and tasks that share the ranking of one language.
FILTER_BITS, SHARES = 2**28, 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_HALF, _STEP = 2**31 - 1, 1_000_003
_RUN = "part long, lang string, phrases string, counts array<long>"
_PAIRS = "part long, hashes array<int>, counts array<int>"


@dataclass
class FrequentParts:
    """Words and pairs that may be part of a frequent phrase.

    Only bits at their hashes are kept. A rare phrase that passes by chance is counted
    in vain, so a full filter costs time but changes no result.
    """

    cells: np.ndarray

    def has(self, places: np.ndarray) -> np.ndarray:
        places = places & (64 * len(self.cells) - 1)
        return self.cells[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1) > 0

    def has_word(self, half: int) -> bool:
        """Like ``has`` for a single word, which plain numbers tell faster."""
        place = half & (64 * len(self.cells) - 1)
        return self.cells.item(place >> 6) >> (place & 63) & 1 > 0

    @classmethod
    def of(cls, words: DataFrame, pairs: DataFrame | None = None) -> FrequentParts:
        """The filter of frequent ``words`` (``lang``, ``phrase``) and of ``pairs`` (``place``)."""
        frequent = words.select(F.xxhash64("lang", "phrase").bitwiseAND(_HALF).alias("place"))
        if pairs is not None:
            frequent = frequent.unionByName(pairs)
        bits = 2**16
        while bits < min(FILTER_BITS, 32 * frequent.count()):
            bits *= 2
        place = F.col("place").bitwiseAND(bits - 1)
        set_bits = frequent.select(place.alias("place")).selectExpr("place >> 6 AS cell", "shiftleft(1L, CAST(place & 63 AS INT)) AS bit")
        found = set_bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        cells = np.zeros(bits // 64, np.uint64)
        cells[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
        return cls(cells)


class PhraseTrie:
    """Counts of phrases, given as their words' ids of four bytes each."""

    def __init__(self) -> None:
        self.tables: defaultdict[bytes, dict[bytes, int]] = defaultdict(dict)
        self.burst: set[bytes] = set()
        self.size = 0

    def add(self, phrases: dict[bytes, int]) -> None:
        tables, burst = self.tables, self.burst
        for phrase, n in phrases.items():
            at = 4 if len(phrase) > 4 else 0
            start = phrase[:at]
            while start in burst and at < len(phrase):
                at += 4
                start = phrase[:at]
            table, rest = tables[start], phrase[at:]
            before = table.get(rest, 0)
            table[rest] = before + n
            if not before:
                self.size += 1
                if at and len(table) > BURST:
                    self._split(start)

    def _split(self, start: bytes) -> None:
        self.burst.add(start)
        for rest, n in self.tables.pop(start).items():
            self.tables[start + rest[:4]][rest[4:]] = n

    def take(self, leave: int) -> Iterator[tuple[bytes, int]]:
        """Remove whole subtrees, the largest first, until ``leave`` phrases are left."""
        subtrees = defaultdict(list)
        for start in self.tables:
            subtrees[start[:4]].append(start)
        sizes = {first: sum(len(self.tables[start]) for start in starts) for first, starts in subtrees.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= leave:
                return
            self.size -= sizes[first]
            self.burst.difference_update(subtrees[first])
            yield from ((start + rest, n) for start in subtrees[first] for rest, n in self.tables.pop(start).items())


class _Words(dict[bytes, int]):
    """Ids of one language's words; rare ones get -1, as the ends of pieces do."""

    def __init__(self, lang: str, counter: PhraseCounter):
        super().__init__({b".": -1})
        self.number, self.counter = len(counter.words), counter
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        counter, half = self.counter, xxhash.xxh64_intdigest(word, self.seed) & _HALF
        counter.known += 1
        if counter.parts is None or counter.parts.has_word(half):
            self[word] = len(counter.names)
            counter.names.append(word.decode())
            counter.halves.append(half)
            counter.langs.append(self.number)
        else:
            self[word] = -1
        return self[word]


class PhraseCounter:
    """Counts the phrases of some lengths in the texts of one task."""

    def __init__(self, lengths: tuple[int, ...], parts: FrequentParts | None):
        self.lengths, self.parts = lengths, parts
        self._forget()

    def _forget(self) -> None:
        self.trie, self.known = PhraseTrie(), 0
        # By word id: the word, half of its hash, and which of the languages it is from.
        self.names: list[str] = []
        self.halves: list[int] = []
        self.langs: list[int] = []
        self.words: dict[str, _Words] = {}

    def _phrases(self, ids: np.ndarray, length: int, near: np.ndarray) -> dict[bytes, int]:
        """How often each phrase of ``length`` words stands in ``ids``."""
        n = len(ids) - length + 1
        if n <= 0:
            return {}
        whole = ids >= 0 if length == 1 else np.logical_and.reduce([near[k : n + k] for k in range(length - 1)])
        rows = np.stack([ids[k : n + k][whole] for k in range(length)], axis=1).astype(">u4")
        if length > 2:
            return Counter(rows.view(f"V{4 * length}").ravel().tolist())
        # One or two ids make one number, and numbers are sorted faster than bytes are hashed.
        number = f"u{4 * length}"
        found, counts = np.unique(rows.view(f">{number}").ravel().astype(number), return_counts=True)
        return dict(zip(found.astype(f">{number}").view(f"V{4 * length}").tolist(), counts.tolist(), strict=True))

    def _ids(self, lang: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids, and where a pair begins that is not known to be rare."""
        words = "\n".join(texts).encode().translate(_LOWER).replace(b".", b" . ").split()
        if lang not in self.words:
            self.words[lang] = _Words(lang, self)
        ids = np.fromiter(map(self.words[lang].__getitem__, words), np.int64, len(words))
        return ids, (ids[:-1] >= 0) & (ids[1:] >= 0)

    def _hashes(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes of the pairs that begin ``at`` these places."""
        halves = np.array(self.halves, np.int64)
        return halves[ids[at]] * _STEP + halves[ids[at + 1]]

    def pairs(self, texts: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        """How often the hash of each pair stands in the texts, a row for each partition."""
        found = [np.zeros(0, np.int64)]
        for lang, some in texts.items():
            ids, near = self._ids(lang, some)
            found.append(self._hashes(ids, np.flatnonzero(near)))
        hashes = np.concatenate(found)
        # The lower bits depend on both words, so a frequent first word spreads over all partitions.
        hashes, counts = np.unique(hashes % PARTITIONS << 31 | hashes // PARTITIONS & _HALF, return_counts=True)
        part = hashes >> 31
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = pa.array([*starts, len(part)], pa.int32())
        lists = (pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (hashes & _HALF, counts))
        yield pa.RecordBatch.from_arrays([pa.array(part[starts]), *lists], ["part", "hashes", "counts"])
        if self.known > KNOWN_WORDS:
            self._forget()

    def count(self, texts: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        """Add texts by language; returns runs when memory is full."""
        for lang, some in texts.items():
            ids, near = self._ids(lang, some)
            if max(self.lengths) > 1 and self.parts is not None:
                at = np.flatnonzero(near)
                near[at] = self.parts.has(self._hashes(ids, at))
            for length in self.lengths:
                self.trie.add(self._phrases(ids, length, near))
        if self.known > KNOWN_WORDS:
            yield from self.runs(0)
            self._forget()
        elif self.trie.size > ROOM:
            yield from self.runs(ROOM // 2)

    def runs(self, leave: int) -> Iterator[pa.RecordBatch]:
        """The counts of whole subtrees as sorted runs, until ``leave`` phrases are left."""
        by_length = defaultdict(list)
        for phrase, n in self.trie.take(leave):
            by_length[len(phrase) // 4].append((phrase, n))
        names, halves, langs = np.array(self.names, object), np.array(self.halves, np.int64), np.array(self.langs, np.int64)
        for length, counted in by_length.items():
            phrases, counts = zip(*counted, strict=True)
            ids = np.frombuffer(b"".join(phrases), ">u4").astype(np.int64).reshape(-1, length)
            part = halves[ids[:, 0]] + (halves[ids[:, 1]] % SPREAD if length > 1 else 0)
            run = part % PARTITIONS * len(self.words) + langs[ids[:, 0]]
            order = np.lexsort((*ids.T[::-1], run))
            ids, run, counts = ids[order], run[order], np.array(counts)[order]
            text = names[ids[:, 0]]
            for k in range(1, length):
                text = text + " " + names[ids[:, k]]
            text, starts = text.tolist(), np.flatnonzero(np.diff(run, prepend=-1))
            ends = [*starts[1:].tolist(), len(text)]
            columns = {
                "part": run[starts] // len(self.words),
                "lang": pa.array([*self.words]).take(pa.array(run[starts] % len(self.words))),
                "phrases": ["\n".join(text[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)],
                "counts": pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(counts)),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[str]]]:
    """Texts by language, about ``BLOCK`` characters at a time."""
    held, size = defaultdict(list), 0
    for part in (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256)):
        for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            held[lang].append(text)
            size += len(text)
            if size > BLOCK:
                yield held
                held, size = defaultdict(list), 0
    yield held


def frequent_pairs(texts: DataFrame, words: FrequentParts, least: int) -> DataFrame:
    """The ``place`` in a filter of every pair that is found ``least`` times.

    Pairs with equal hashes are counted together. So a rare pair may pass, but a frequent
    one is never missed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter((2,), words)
        for block in _blocks(batches):
            yield from counter.pairs(block)

    runs = texts.select("lang", "text").mapInArrow(run, _PAIRS).repartition("part")
    each = runs.select("part", F.explode(F.arrays_zip("hashes", "counts")).alias("pair")).select("part", "pair.*")
    counted = each.groupBy("part", "hashes").agg(F.sum("counts").alias("n")).where(F.col("n") >= least)
    return counted.select((F.col("hashes").cast("long") * PARTITIONS + F.col("part")).alias("place"))


def phrase_counts(texts: DataFrame, lengths: tuple[int, ...], parts: FrequentParts | None = None) -> DataFrame:
    """How often each phrase of the given ``lengths`` occurs per ``lang``.

    ``texts`` has ``lang`` and ``text`` without nulls. With ``parts``, phrases made of
    others are left out, apart from a few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(lengths, parts)
        for block in _blocks(batches):
            yield from counter.count(block)
        yield from counter.runs(0)

    runs = texts.select("lang", "text").mapInArrow(run, _RUN).repartition("part")
    counted = F.explode(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))).alias("counted")
    each = runs.select("part", "lang", counted).select("part", "lang", "counted.phrase", "counted.n")
    return each.groupBy("part", "lang", "phrase").agg(F.sum("n").alias("n")).drop("part")


def _scored(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the cut at which it scores lowest."""
    words = F.split("phrase", " ")
    counts = frequent.select("lang", "phrase", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = counts.withColumn("words", words).where(F.size("words") > 1).select("*", cut)
    left, right = (
        frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)) for part, count in (("first", "l"), ("rest", "r"))
    )
    pairs = (
        cuts.withColumn("first", F.array_join(F.slice("words", 1, F.col("k")), " "))
        .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))
        .join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .join(totals, "lang")
    )
    # Products may pass 64 bits; the score itself never does.
    score = F.expr("(1000 * CAST(a AS DECIMAL(38, 0)) * n) div (CAST(l AS DECIMAL(38, 0)) * r)")
    lowest = pairs.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _inside_longer(candidates: DataFrame) -> DataFrame:
    """For parts of candidates, the highest count of a candidate one word longer.

    Longer ones need no look: what holds them holds a phrase between, at least as often.
    """
    cut = F.explode(F.array(F.lit(1), F.lit(2))).alias("from")
    longer = candidates.select("lang", F.split("phrase", " ").alias("words"), "a").where(F.size("words") > 2)
    part = F.array_join(F.slice("words", F.col("from"), F.size("words") - 1), " ")
    return longer.select("*", cut).groupBy("lang", part.alias("phrase")).agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words per language, by how surprising they are.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null text is empty
    and a null ``lang`` is ``und``; repeated rows count each time. Phrases found fewer than
    ``least`` times are left out, as are those that stand within a longer one in ``share``
    percent of their places. Cut after its first words into a part found ``l`` times and one
    found ``r`` times, a phrase found ``a`` times among ``n`` words scores
    ``1000 * a * n / (l * r)``, rounded down; its lowest-scoring cut counts. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    enough = F.col("n") >= least
    words = materialize(phrase_counts(texts, (1,)), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(enough)
    pairs = materialize(frequent_pairs(texts, FrequentParts.of(frequent), least), "pair-places")
    phrases = phrase_counts(texts, tuple(range(2, LONGEST + 1)), FrequentParts.of(frequent, pairs)).where(enough)
    frequent = frequent.unionByName(materialize(phrases, "phrase-counts"))
    candidates = materialize(_scored(frequent, totals), "candidates")
    own = candidates.join(_inside_longer(candidates), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
    )
    # A language's best are among the best of its shares, which several tasks rank.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = own.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    best = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
