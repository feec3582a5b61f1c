"""Score documents by masked pseudo-likelihood.

A small window network predicts a word from the two words on either side. Every
word of a text is masked in turn; the sum of the words' conditional
log-probabilities, divided by their number, scores the text.

The vocabulary comes from word counts over the whole corpus: the most frequent
words, and hashed groups for all others. Documents are dealt by their hash to rounds and
shards of a fixed size, however the table is partitioned. In each round, every shard trains
a copy of the network on every word of its documents, and the copies are averaged by
their number of words, a bounded number at a time. A word's probability is that of
its class times that of the word within it, which keeps the output layer small.

The network gives a hashed group one probability. A word of the group has its share of
that: its count in the corpus over the group's. The counts of the LISTED most frequent
words are sent to all workers, those of other words are joined to the texts that hold them.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.session import materialize

CLASSES = 32
VOCABULARY = CLASSES * CLASSES
#: Word groups for words outside the vocabulary; the last id is a text's border.
GROUPS = 255
FREQUENT = VOCABULARY - GROUPS - 1
HIDDEN = 24
MASKED = 7
SIDES = (-2, -1, 1, 2)
#: Words whose counts every worker holds.
LISTED = 1 << 17
ROUNDS = 2
#: Words that one copy of the network learns from in a round.
SHARD_WORDS = 2_000_000
_FAN_IN = 16
#: Words of one training step.
_TRAINED = 1024
_STEP = 4096


def new_network(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {
        "context": (len(SIDES), VOCABULARY, HIDDEN), "bias": (HIDDEN,), "class": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
        "gate": (CLASSES, HIDDEN), "word": (HIDDEN, CLASSES), "word_bias": (CLASSES, CLASSES),
    }
    net = {k: rng.normal(0, 0.1, v).astype(np.float32) for k, v in shapes.items()}
    net["gate"] += 1
    for k in ("bias", "class_bias", "word_bias"):
        net[k][:] = 0
    return net


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def forward(net: dict[str, np.ndarray], around: np.ndarray, word: np.ndarray) -> tuple:
    """Hidden values and the probabilities of all classes and of the class's words."""
    hidden = net["context"][0][around[0]]
    for side in range(1, len(SIDES)):
        hidden += net["context"][side][around[side]]
    hidden = np.tanh(hidden + net["bias"])
    group = word // CLASSES
    gated = hidden * net["gate"][group]
    return (
        hidden,
        gated,
        _softmax(hidden @ net["class"] + net["class_bias"]),
        _softmax(gated @ net["word"] + net["word_bias"][group]),
    )


def log_probabilities(net: dict[str, np.ndarray], around: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Log-probability of each word given those around it."""
    out = np.empty(len(word), np.float32)
    for at in range(0, len(word), _STEP):
        w = word[at : at + _STEP]
        _, _, by_class, in_class = forward(net, around[:, at : at + _STEP], w)
        rows = np.arange(len(w))
        out[at : at + _STEP] = np.log(by_class[rows, w // CLASSES] * in_class[rows, w % CLASSES] + 1e-12)
    return out


def gradients(net: dict[str, np.ndarray], around: np.ndarray, word: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log-probability."""
    hidden, gated, by_class, in_class = forward(net, around, word)
    rows, group = np.arange(len(word)), word // CLASSES
    by_class[rows, group] -= 1
    in_class[rows, word % CLASSES] -= 1
    by_class /= len(word)
    in_class /= len(word)
    to_gated = in_class @ net["word"].T
    to_hidden = (by_class @ net["class"].T + to_gated * net["gate"][group]) * (1 - hidden * hidden)
    in_group = np.zeros((CLASSES, len(word)), hidden.dtype)
    in_group[group, rows] = 1
    context = np.zeros_like(net["context"])
    places = _context_rows(around).ravel()
    order = places.argsort(kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    context.reshape(-1, HIDDEN)[places[first]] = np.add.reduceat(to_hidden[order % len(word)], first)
    return {
        "class": hidden.T @ by_class,
        "class_bias": by_class.sum(0),
        "word": gated.T @ in_class,
        "bias": to_hidden.sum(0),
        "gate": in_group @ (to_gated * hidden),
        "word_bias": in_group @ in_class,
        "context": context,
    }


def _context_rows(around: np.ndarray) -> np.ndarray:
    """Rows of the words around in the context weights of all sides."""
    return (around + np.arange(len(SIDES))[:, None] * VOCABULARY).astype(np.int16)


def train(net: dict[str, np.ndarray], squares: dict[str, np.ndarray], around: np.ndarray, word: np.ndarray, rate: float = 0.15) -> None:
    """One pass of Adagrad steps, in place."""
    used = np.zeros(len(SIDES) * VOCABULARY, bool)
    for at in range(0, len(word), _TRAINED):
        slopes = gradients(net, around[:, at : at + _TRAINED], word[at : at + _TRAINED])
        # Context weights of words that are not around have no slope and stay.
        used[:] = False
        used[_context_rows(around[:, at : at + _TRAINED])] = True
        rows = np.flatnonzero(used)
        g = slopes.pop("context").reshape(-1, HIDDEN)[rows]
        square = squares["context"].reshape(-1, HIDDEN)[rows] + g * g
        squares["context"].reshape(-1, HIDDEN)[rows] = square
        net["context"].reshape(-1, HIDDEN)[rows] -= rate * g / np.sqrt(square + 1e-8)
        for k, g in slopes.items():
            squares[k] += g * g
            net[k] -= rate * g / np.sqrt(squares[k] + 1e-8)


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


class WordIds:
    """Ids of words: frequent ones have their own, others share one by their ending."""

    def __init__(self, frequent: list[bytes]):
        self.known = {w: k for k, w in enumerate(frequent)}
        self.size = len(frequent)

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > self.size + 500_000:
            self.known = dict(list(self.known.items())[: self.size])
        known = self.known
        for w in set(words).difference(known):
            known[w] = FREQUENT + crc32(w[-3:]) % GROUPS
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words around each word, and the words, of several texts; texts don't mix."""
    border = np.full(2, VOCABULARY - 1)
    line = np.concatenate([x for ids in texts for x in (border, ids)] + [border])
    inside = np.concatenate([np.repeat([False, True], [2, len(ids)]) for ids in texts] + [np.zeros(2, bool)])
    at = np.nonzero(inside)[0]
    return np.stack([line[at + side] for side in SIDES]), line[at]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts.keys()), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            if text:
                counts.update(text.lower().split())
        if len(counts) > 500_000:
            yield rows(counts)
            counts.clear()
    yield rows(counts)


def _trained(frequent: list[bytes], start: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, net, seen = WordIds(frequent), {k: v.copy() for k, v in start.items()}, 0
        squares = {k: np.full_like(v, 1e-4) for k, v in net.items()}
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for at in range(0, len(texts), 256):
                around, word = windows([ids.of(words_of(text)) for text in texts[at : at + 256]])
                # Every word is masked once, those of a step MASKED words apart.
                masked = np.concatenate([np.arange(first, len(word), MASKED) for first in range(MASKED)])
                train(net, squares, around[:, masked], word[masked])
                seen += len(word)
        if seen:
            yield _network_row(net, seen)

    return run


def _network_row(net: dict[str, np.ndarray], seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([seen], pa.int64()), pa.array([pickle.dumps({k: v.astype(np.float16) for k, v in net.items()})], pa.binary())],
        ["seen", "network"],
    )


def _average(table: pa.Table) -> pa.Table:
    """Mean of a bounded number of networks, by the words they have seen."""
    # In a fixed order, so that the sums are the same in every run.
    table = table.sort_by([("seen", "ascending"), ("network", "ascending")])
    total, seen = {}, sum(table.column("seen").to_pylist())
    for n, content in zip(table.column("seen").to_pylist(), table.column("network"), strict=True):
        for k, v in pickle.loads(content.as_py()).items():
            total[k] = total.get(k, 0) + v.astype(np.float32) * (n / seen)
    return pa.Table.from_batches([_network_row(total, seen)])


def fit_network(docs: DataFrame, frequent: list[bytes], n_words: int) -> dict[str, np.ndarray]:
    """Train on ``text`` of ``docs``, which have ``n_words`` words; one network a round reaches the driver."""
    net, schema = new_network(), "seen long, network binary"
    shards = max(1, round(n_words / ROUNDS / SHARD_WORDS))
    # By id as well, so that copies of a text spread over the shards.
    dealt = docs.select("text", F.xxhash64("doc_id", "text").alias("_dealt"))
    for turn in range(ROUNDS):
        own = dealt.where(F.pmod("_dealt", F.lit(ROUNDS)) == turn).repartition(shards, "_dealt")
        texts = own.sortWithinPartitions("_dealt").select("text")
        networks = materialize(texts.mapInArrow(_trained(frequent, net), schema), "networks")
        while (n := networks.count()) > 1:
            grouped = networks.withColumn("_part", F.pmod(F.xxhash64("network"), F.lit(-(-n // _FAN_IN))))
            networks = materialize(grouped.groupBy("_part").applyInArrow(_average, schema), "networks")
        if row := networks.first():
            net = {k: v.astype(np.float32) for k, v in pickle.loads(row.network).items()}
    return net


def listed_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, at most ``most``.

    Words are cut off at a count, so that no task sends words that aren't needed.
    """
    size = F.floor(F.log2("n") * 16)
    left, least = most, None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    return [] if least is None else [(bytes(row.word), row.n) for row in counts.where(size >= least).collect()]


def _scored(frequent: list[bytes], listed: list[tuple[bytes, int]], group_sizes: np.ndarray, net: dict[str, np.ndarray]):
    """Sums of log-probabilities that lack the log-counts of the words in ``unlisted``.

    ``group_sizes`` has the number of words in each hashed group.
    """
    of_group = np.zeros(VOCABULARY)
    of_group[FREQUENT : FREQUENT + GROUPS] = np.log(np.maximum(group_sizes, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(frequent)
        log_counts = {word: math.log(n) for word, n in listed} | dict.fromkeys(frequent, 0.0)
        for batch in batches:
            texts, sums, sizes, unlisted = batch.column(2).cast(pa.binary()).to_pylist(), [], [], []
            for at in range(0, len(texts), 64):
                words = [words_of(text) for text in texts[at : at + 64]]
                found = [ids.of(x) for x in words]
                around, word = windows(found)
                counted = np.fromiter((log_counts.get(w, 0.0) for x in words for w in x), float, len(word))
                values = log_probabilities(net, around, word) + counted - of_group[word]
                size = np.array([len(x) for x in found])
                sizes.append(size)
                sums.append(np.bincount(np.repeat(np.arange(len(size)), size), values, len(size)))
                unlisted += [[w for w in x if w not in log_counts] for x in words]
            size, total = (np.concatenate(x) if x else np.empty(0) for x in (sizes, sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(total, pa.float64()), pa.array(unlisted, pa.list_(pa.binary()))],
                ["_row", "doc_id", "n_words", "sum", "unlisted"],
            )

    return run


def score_fluency(docs: DataFrame, n_listed: int = LISTED) -> DataFrame:
    """Pseudo-likelihood of every text of ``docs`` (``doc_id``, ``text``) under a network
    trained on all of them.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the words' sum) and
    ``mean_log_likelihood`` (null without a word). Null, empty and blank texts have no
    words. Repeated rows get equal scores; other columns are ignored. Scores don't depend on
    the partitions of ``docs``. ``n_listed`` changes where counts are looked up, not the scores.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), "doc_id")
    counts = texts.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word-counts")
    top = [(bytes(row.word), row.n) for row in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    frequent, group_sizes = [word for word, _ in top], np.zeros(GROUPS)
    for group, n in counts.groupBy(F.crc32(F.expr("substring(word, -3, 3)")) % GROUPS).agg(F.sum("n")).collect():
        group_sizes[group] = n
    n_words = int(group_sizes.sum())
    for word, n in top:
        group_sizes[crc32(word[-3:]) % GROUPS] -= n
    net = fit_network(texts, frequent, n_words)
    schema = f"_row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, sum double, unlisted array<binary>"
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.col("text").cast("string"))
    scored = materialize(rows.mapInArrow(_scored(frequent, listed_words(counts, n_listed), group_sizes, net), schema), "scored")
    # Added as whole numbers, so that their order changes nothing. Words seen once add 0.
    log_count = F.round(F.ln("n") * 1e9).cast("long")
    unlisted = scored.select("_row", F.explode("unlisted").alias("word")).join(counts.where("n > 1"), "word")
    added = unlisted.groupBy("_row").agg((F.sum(log_count) / 1e9).alias("added"))
    total = F.col("sum") + F.coalesce("added", F.lit(0.0))
    mean = F.when(F.col("n_words") > 0, total / F.col("n_words"))
    return scored.drop("unlisted").join(added, "_row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), mean.alias("mean_log_likelihood")
    )
