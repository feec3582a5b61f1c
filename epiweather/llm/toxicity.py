"""Score toxicity with a subsequence string kernel.

Two words are alike if they share subsequences of three or four characters, even
with other characters in between, so ``id-iot`` or ``idxiot`` resemble ``idiot``.
The kernel of two sentences is the sum over all pairs of their words. A support vector
machine over Nystrom landmarks of that kernel is trained on sentences with their
document's label. Not every sentence of a toxic document is toxic: in rounds, the machine
learns from the one it finds most toxic in each, and from the worst ones of clean
documents. A text is judged by its two most toxic sentences.

The kernel is a product of explicit subsequence counts. The landmarks' weights
are therefore summed into one weight per subsequence, which gives the machine's
exact value for any sentence: the sum of its words' weights and the bias.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweather.llm.samples import sample_by_label

FEATURES = 1 << 15
LANDMARKS = 400
DECAY = 0.6
SAMPLE_DOCS = 1500
ROUNDS = 4
#: Texts that are scored at a time.
TEXTS = 32
#: Longer sentences are judged in parts of so many words.
SENTENCE_WORDS = 24
_REACH = 5
#: Offsets of the characters of a subsequence after its first.
_SHAPES = [s for k, reach in ((2, 4), (3, 5)) for s in combinations(range(1, reach + 1), k)]
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: The word that stands for the end of a sentence.
END = "."
_SENTENCE_END = re.compile(r"[.!?\n]+(?=\s|$)|\n")
_SPELT_OUT = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
_NOT_LETTER = re.compile(r"[\W\d_]+")
_LONGEST = 64
#: Characters of a very long word that are scored at a time.
_STRETCH = 1 << 14


def letters(word: str) -> str:
    return _NOT_LETTER.sub("", word)


def sentence_words(text: str | None) -> list[str]:
    """Lower-case words with END after each sentence; runs of single characters are also a sentence of one word."""
    text = (text or "").lower()
    words = _SENTENCE_END.sub(" . ", text).split()
    for spelt in _SPELT_OUT.findall(text):
        words += [END, spelt.replace(" ", "")]
    return words


def sentence_starts(ends: np.ndarray) -> np.ndarray:
    """Places of the first words of sentences, given which words are END."""
    at = np.arange(len(ends))
    since = at - np.maximum.accumulate(np.where(ends, at, -1))
    return np.flatnonzero(since % SENTENCE_WORDS == 1)


def sentence_sums(weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each sentence's weights, where equal ones count once, as a repeated word has them."""
    if not len(starts):
        return np.empty(0)
    sentence = np.zeros(len(weights), np.int64)
    sentence[starts] = 1
    sentence = np.cumsum(sentence)
    order = np.lexsort((weights, sentence))
    weights = weights[order]
    again = (np.diff(weights, prepend=np.nan) == 0) & (np.diff(sentence[order], prepend=0) == 0)
    return np.bincount(sentence, np.where(again | np.isnan(weights), 0, weights))[1:]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, feature and normed value of each word's subsequences."""
    gap = "\0" * _REACH
    codes = np.frombuffer((gap.join(f"^{w}$" for w in words) + gap * 2).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0] + [len(w) + 2 + _REACH for w in words[:-1]])
    owner = np.zeros(len(codes), np.int64)
    owner[starts[1:]] = 1
    row, feature, value = _found(codes, np.cumsum(owner))
    norm = np.sqrt(np.bincount(row, value * value, len(words)))
    return row, feature, (value / norm[row]).astype(np.float32)


def _found(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, feature and value of the subsequences that start before the last _REACH codes."""
    n = len(codes) - _REACH
    rows, features, values = [], [], []
    for shape in _SHAPES:
        code, whole = codes[:n] * _PRIMES[0], codes[:n] != 0
        for k, at in enumerate(shape, 1):
            part = codes[at : at + n]
            code = (code ^ (code >> np.uint32(15))) * _PRIMES[k] + part
            whole = whole & (part != 0)
        code = (code ^ (code >> np.uint32(13))) * _PRIMES[0]
        rows.append(owner[:n][whole])
        features.append((code[whole] >> np.uint32(8)).astype(np.int64) % FEATURES)
        values.append(np.full(len(rows[-1]), DECAY ** (shape[-1] - len(shape)), np.float32))
    return np.concatenate(rows), np.concatenate(features), np.concatenate(values)


@dataclass
class ToxicityModel:
    """Weights per subsequence, and of a document's two most toxic sentences."""

    weights: np.ndarray
    bias: float
    document: np.ndarray

    def word_weights(self, words: list[str]) -> np.ndarray:
        """What each word adds to its sentence; words of fewer than two letters add nothing."""
        out = np.zeros(len(words))
        for at in range(0, len(words), 4_000):
            plain = [letters(w) for w in words[at : at + 4_000]]
            row, feature, value = subsequences(plain)
            sums = np.bincount(row, self.weights[feature] * value, len(plain))
            out[at : at + len(plain)] = np.where([len(p) > 1 for p in plain], sums, 0)
        return out

    def long_word_weight(self, word: str) -> float:
        """The weight of one word of any length, in bounded memory."""
        plain = letters(word)
        if len(plain) < 2:
            return 0.0
        codes = np.frombuffer((f"^{plain}$" + "\0" * _REACH).encode("utf-32-le"), np.uint32)
        total = squares = 0.0
        for at in range(0, len(codes) - _REACH, _STRETCH):
            part = codes[at : at + _STRETCH + _REACH]
            _, feature, value = _found(part, np.zeros(len(part), np.int64))
            total += float(np.sum(self.weights[feature] * value, dtype=float))
            squares += float(np.sum(value * value, dtype=float))
        return total / squares**0.5

    def score(self, top: np.ndarray) -> np.ndarray:
        """Probability of toxicity from the margins of the two most toxic sentences."""
        return 1 / (1 + np.exp(-np.clip(top @ self.document[:2] + self.document[2], -30, 30)))


def two_largest(margins: np.ndarray, owner: np.ndarray, texts: int, bias: float) -> np.ndarray:
    """The two largest margins of each text's sentences; ones that lack count as sentences without words."""
    owner = np.append(owner, np.repeat(np.arange(texts), 2))
    margins = np.append(margins, np.full(2 * texts, bias))
    order = np.lexsort((-margins, owner))
    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
    return np.stack([margins[order[first]], margins[order[first + 1]]], axis=1)


class _LabelledSentences:
    """The sentences of labelled documents, as places in one long list of words.

    A document that repeats most of its sentences from others of its label is left out.
    Without that, any word of a text with many copies would look telling.
    """

    def __init__(self, docs: list[tuple[str | None, int]]):
        ids: dict[str, int] = {}
        known: dict[str, int] = {}
        seen: set[tuple[int, int]] = set()
        words, firsts, lasts, owners, self.labels = [], [], [], [], []
        size = 0
        for text, toxic in docs:
            found = sentence_words(text)
            for w in set(found).difference(known):
                known[w] = ids.setdefault(w if w == END else letters(w)[:_LONGEST], len(ids))
            line = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
            starts = sentence_starts(line == ids.get(END, -1))
            stops = np.append(starts[1:], len(line))
            marks = {(int(toxic), hash(line[a:b].tobytes())) for a, b in zip(starts, stops, strict=True)} if len(starts) else set()
            if not marks or 2 * len(marks & seen) > len(marks):
                continue
            seen |= marks
            words.append(line)
            firsts.append(starts + size)
            lasts.append(stops + size)
            owners.append(np.full(len(starts), len(self.labels)))
            self.labels.append(int(toxic))
            size += len(line)
        self.vocabulary = list(ids)
        self.words, self.first, self.last, self.owner = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (words, firsts, lasts, owners))
        self.labels = np.array(self.labels)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return sentence_sums(weights[self.words], self.first)

    def worst(self, sums: np.ndarray) -> np.ndarray:
        """The sentence with the largest sum of each document."""
        order = np.lexsort((-sums, self.owner))
        return order[np.flatnonzero(np.diff(self.owner[order], prepend=-1))]

    def surplus(self) -> np.ndarray:
        """How far each word's toxic documents exceed what its documents would have by chance."""
        pairs = np.unique(np.repeat(self.owner, self.last - self.first) * len(self.vocabulary) + self.words[self.first[0] :])
        word, toxic = pairs % len(self.vocabulary), self.labels[pairs // len(self.vocabulary)]
        expected = np.bincount(word, minlength=len(self.vocabulary)) * self.labels.mean()
        return (np.bincount(word, toxic, len(self.vocabulary)) - expected) / np.sqrt(expected + 1)

    def features(self, chosen: np.ndarray) -> np.ndarray:
        """Subsequence values of the chosen sentences, summed over their words."""
        return self.word_features([np.unique(self.words[self.first[c] : self.last[c]]) for c in chosen])

    def word_features(self, chosen: list[np.ndarray]) -> np.ndarray:
        words = [[w for k in ids if len(w := self.vocabulary[k]) > 1] for ids in chosen]
        owner = np.repeat(np.arange(len(chosen)), [len(x) for x in words])
        if not len(owner):
            return np.zeros((len(chosen), FEATURES), np.float32)
        row, feature, value = subsequences([w for x in words for w in x])
        return np.bincount(owner[row] * FEATURES + feature, value, len(chosen) * FEATURES).astype(np.float32).reshape(-1, FEATURES)


def _support_vectors(z: np.ndarray, y: np.ndarray, cost: float = 0.5, rounds: int = 15) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last weight is the bias.

    Both classes count the same in sum.
    """
    z = np.hstack([z, np.ones((len(z), 1))])
    balance = cost * len(y) / 2 / np.where(y > 0, (y > 0).sum(), (y < 0).sum())
    w = np.zeros(z.shape[1])
    ridge = np.eye(z.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        inside = y * (z @ w) < 1
        held, c = z[inside], balance[inside]
        new = np.linalg.solve(ridge + (held * c[:, None]).T @ held, (held * c[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_toxicity(docs: list[tuple[str | None, int]]) -> ToxicityModel | None:
    """Train on texts with labels 0 and 1; None unless there are words under both."""
    found = _LabelledSentences(docs)
    if not 0 < found.labels.sum() < len(found.labels):
        return None
    # The first choice goes by words that are more frequent in toxic documents.
    surplus = found.surplus()
    margins = found.sums(surplus)
    # Sentences of one word are landmarks too: those that differ most between the labels.
    telling = found.word_features(list(np.argsort(-np.abs(surplus), kind="stable")[: LANDMARKS // 2, None]))
    negative = np.empty(0, np.int64)
    for _ in range(ROUNDS):
        worst = found.worst(margins)
        toxic = found.labels[found.owner[worst]] == 1
        # Clean sentences beyond the machine's margin can't change it.
        positive, negative = worst[toxic], np.union1d(negative, worst[~toxic & (margins[worst] > -1)])
        spread = [x[np.linspace(0, len(x) - 1, min(len(x), LANDMARKS // 4)).astype(int)] for x in (positive, negative)]
        landmarks = np.concatenate([found.features(np.concatenate(spread)), telling])
        size, axes = np.linalg.eigh(landmarks @ landmarks.T + 1e-2 * np.eye(len(landmarks)))
        root = axes / np.sqrt(np.maximum(size, 1e-6))
        chosen = np.concatenate([positive, negative])
        kernel = np.concatenate([found.features(chosen[k : k + 256]) @ landmarks.T for k in range(0, len(chosen), 256)])
        w = _support_vectors(kernel @ root, np.repeat([1.0, -1.0], [len(positive), len(negative)]))
        model = ToxicityModel(((root @ w[:-1]) @ landmarks).astype(np.float32), float(w[-1]), np.zeros(3))
        margins = found.sums(model.word_weights(found.vocabulary)) + model.bias
    tops = two_largest(margins, found.owner, len(found.labels), model.bias)
    model.document = _logistic(tops, found.labels.astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (y - p) - 0.05 * w)
        w = w + step
        if abs(step).max() < 1e-6:
            break
    return w


class WordWeights:
    """A model's weights of words. Up to ``room`` are remembered, and frequent ones stay."""

    def __init__(self, model: ToxicityModel, room: int = 100_000):
        self.model, self.room = model, room
        self.known, self.older = {END: np.nan}, {}

    def of(self, words: list[str]) -> np.ndarray:
        """The weight of each word; END has none (NaN)."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.room:
            # Frequent words are asked for again and come back from the older ones.
            self.older, self.known = self.known, {END: np.nan}
            new = set(words) - {END}
        known, older = self.known, self.older
        known.update((w, older[w]) for w in new if w in older)
        # Very long words, such as embedded files, are weighed alone and not remembered.
        alone = [w for w in new if len(w) > _STRETCH]
        known.update((w, self.model.long_word_weight(w)) for w in alone)
        new = [w for w in new if w not in known]
        known.update(zip(new, self.model.word_weights(new).tolist(), strict=True))
        weights = np.fromiter(map(known.__getitem__, words), float, len(words))
        for w in alone:
            del known[w]
        return weights


def text_scores(weights: WordWeights, texts: list[str | None]) -> np.ndarray:
    """The toxicity of each text."""
    words, bounds = [], [0]
    for text in texts:
        words += sentence_words(text)
        words.append(END)
        bounds.append(len(words))
    values = weights.of(words)
    starts = sentence_starts(np.isnan(values))
    owner = np.searchsorted(bounds, starts, "right") - 1
    bias = weights.model.bias
    return weights.model.score(two_largest(sentence_sums(values, starts) + bias, owner, len(texts), bias))


def toxicity_column(model: ToxicityModel | None, text: Column) -> Column:
    """The toxicity of a text column; 0 everywhere without a model."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = WordWeights(model)
        for batch in batches:
            parts = [batch.slice(at, TEXTS).to_pylist() for at in range(0, len(batch), TEXTS)]
            yield pa.array(np.concatenate([text_scores(weights, part) for part in parts] or [np.empty(0)]))

    return scores(text.cast("string"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, the toxicity of ``text`` from 0 to 1, to every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); about SAMPLE_DOCS toxic documents and
    twice as many clean ones are sent to the driver to train on. They are chosen before
    any text is read, so only their ids are sent to the texts. A column named ``score``
    is replaced. Null and empty texts score like a sentence without words; without
    words in both toxic and clean examples, every score is 0.
    Repeated rows get equal scores.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL")
    toxic = sample_by_label(labels.where("toxic = 1"), "toxic", SAMPLE_DOCS)
    clean = sample_by_label(labels.where("toxic = 0"), "toxic", 2 * SAMPLE_DOCS)
    chosen = F.broadcast(toxic.unionByName(clean).distinct())
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    rows = texts.select("text", "toxic").orderBy("toxic", "text").collect()
    model = fit_toxicity([tuple(x) for x in rows])
    return docs.withColumn("score", toxicity_column(model, F.col("text")))
