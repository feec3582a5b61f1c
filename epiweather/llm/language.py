"""Tell a text's language with a string kernel.

The kernel of two texts is the share of character runs of one, two and three
letters (a blended spectrum) that both contain, however often. Texts are compared
with a few hundred landmark texts; Nystrom features of these values train one
kernel ridge regression per language against the rest. A batch of texts is scored
by two matrix products: with the landmarks, then with the languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.llm.samples import sample_by_label

FEATURES = 1 << 13
LANDMARKS = 256
SAMPLE_DOCS = 500
_TABLE = 1 << 16
_BATCH = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of each character below 65,536; 0 for others."""
    out = np.zeros(_TABLE, np.uint32)
    for code in range(_TABLE):
        char = chr(code)
        if char.isalpha():
            out[code] = ord(char.lower()[0])
    return out


def spectrum(text: str | None) -> np.ndarray | None:
    """Which hashed runs of letters a whole text contains; None without a letter.

    A run may start or end at a word's border, which counts as a letter.
    """
    if not text:
        return None
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = _letters()
    if codes.max() < _TABLE:
        codes = table[codes]
    else:
        rare = np.array([ord(c.lower()[0]) if (c := chr(x)).isalpha() else 0 for x in codes[codes >= _TABLE]], np.uint32)
        low = table[np.minimum(codes, _TABLE - 1)]
        low[codes >= _TABLE] = rare
        codes = low
    if not codes.any():
        return None
    codes = np.concatenate([[np.uint32(0)], codes, [np.uint32(0)]])
    found = np.zeros(FEATURES, bool)
    run = codes * np.uint32(0x9E3779B1)
    found[(run[codes != 0] >> np.uint32(7)) % FEATURES] = True
    for k in (1, 2):
        # Runs of borders alone say nothing.
        run = (run[:-1] ^ (run[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[k:]
        found[(run[codes[k - 1 : len(codes) - 1] != 0] * np.uint32(0xC2B2AE3D) >> np.uint32(9)) % FEATURES] = True
    return found


@dataclass
class LanguageModel:
    """Normed landmark spectra, and each language's weights on them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, spectra: np.ndarray) -> np.ndarray:
        return (_normed(spectra) @ self.landmarks.T) @ self.weights


def _normed(spectra: np.ndarray) -> np.ndarray:
    return spectra / np.sqrt(np.maximum(1, spectra.sum(axis=1, keepdims=True, dtype=np.float32)))


def fit_language(spectra: np.ndarray, languages: list[str], ridge: float = 1e-2) -> LanguageModel:
    """Fit on text spectra and their languages, given in any fixed order."""
    names = sorted(set(languages))
    x, y = _normed(spectra), np.array([[lang == name for name in names] for lang in languages], float)
    # Landmarks take turns through the languages.
    turn: Counter = Counter()
    order = []
    for lang in languages:
        order.append(turn[lang])
        turn[lang] += 1
    landmarks = x[np.argsort(order, kind="stable")[:LANDMARKS]]
    size, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(float) + 1e-4 * np.eye(len(landmarks)))
    root = axes / np.sqrt(np.maximum(size, 1e-6))
    z = (x @ landmarks.T).astype(float) @ root
    balance = 1 / np.array([turn[lang] for lang in languages])[:, None]
    w = np.linalg.solve((z * balance).T @ z + ridge * np.eye(z.shape[1]), (z * balance).T @ y)
    return LanguageModel(names, landmarks, (root @ w).astype(np.float32))


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [spectrum(text) for text in batch.column(1).to_pylist()]
        packed = [None if x is None else np.packbits(x).tobytes() for x in found]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["lang", "spectrum"])


def _predictions(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                found = [spectrum(text) for text in batch.column(1).to_pylist()]
                names: list[str] = ["und"] * len(found)
                best = np.zeros(len(found))
                rows = [k for k, x in enumerate(found) if x is not None]
                if rows:
                    values = model.scores(np.stack([found[k] for k in rows]))
                    best[rows] = np.clip(values.max(axis=1), 0, 1)
                    for k, lang in zip(rows, values.argmax(axis=1).tolist(), strict=True):
                        names[k] = model.languages[lang]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"]
                )

    return run


def predict_language(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Predict the language of every text in ``docs`` (``doc_id``, ``text``).

    ``known`` has ``doc_id``, ``text`` and ``lang``; about SAMPLE_DOCS documents of
    each language are learned from, as spectra of 1 KB. Returns ``doc_id``,
    ``lang_pred`` (a learned language, or ``und`` for null texts, texts without a
    letter and if nothing is known) and ``score`` (0 to 1; 0 for ``und``). Repeated
    rows get equal results; other columns are ignored.
    """
    rows = (
        sample_by_label(known.select("doc_id", "text", "lang"), "lang", SAMPLE_DOCS)
        .select("lang", F.col("text").cast("string"))
        .mapInArrow(_spectra, "lang string, spectrum binary")
        .where("spectrum IS NOT NULL")
        .orderBy("lang", "spectrum")
        .collect()
    )
    texts = docs.select("doc_id", F.col("text").cast("string"))
    if not rows:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    spectra = np.stack([np.unpackbits(np.frombuffer(x.spectrum, np.uint8)).astype(bool) for x in rows])
    model = fit_language(spectra, [x.lang for x in rows])
    return texts.mapInArrow(_predictions(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
