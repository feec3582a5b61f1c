"""The corpus pipeline as a whole, and the filters of repeated lines.

All texts, labels and insults here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from epiweather.llm import repeated_lines, toxicity

OWN = {"size": 777, "copy": 5, "copies": 6, "target": 888, "source_size": 9, "score": 3, "n_lines": 4, "n_dropped": 2}


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """180 documents, a third of them toxic, with a shared line, a near copy and columns of common names."""
    rng = random.Random(3)
    shared = "All rights of this invented newsletter reserved"
    rows = []
    for k in range(180):
        text = _text(rng, 40) + (" grumbok flizzer" if k % 3 == 0 else "")
        rows.append((k, f"{text}\n{shared}", "en", "ab"[k % 2], len(text) + len(shared) + 1))
    rows.append((500, rows[1][1] + " x", "en", "a", 1))
    rows += [(600, None, None, None, None), (601, "", "en", "a", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(*r, *OWN.values()) for r in rows], ", ".join([columns, *[f"{c} int" for c in OWN]]))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 3 == 0)) for k in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_lines_match_a_plain_count(spark):
    rng = random.Random(8)
    pool = [_text(rng, 4) for _ in range(60)] + ["short", "", "  "]
    texts = {k: "\n".join(rng.choices(pool, k=rng.randint(1, 4)) + [_text(rng, 5)] * rng.randint(0, 2)) for k in range(120)}
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip()].add(k)
    gone = {line: max(ids) for line, ids in holders.items() if len(line) >= 20 and len(ids) >= 3}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for parts in (1, 7):
        got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs.repartition(parts)).collect()}
        assert got == {
            k: "\n".join(x for x in text.split("\n") if gone.get(x.strip(), k) == k) for k, text in texts.items()
        }


def test_few_single_lines_are_suspected_and_no_repeat_is_missed(spark):
    draw = np.random.default_rng(1)
    keys = draw.integers(-(2**63), 2**63 - 1, (20_000, 2))
    rows = [(k, int(a), int(b)) for k, (a, b) in enumerate(keys)] + [(90_000 + k, *map(int, keys[k])) for k in range(500)]
    lines = spark.createDataFrame(rows, "doc_id long, high long, low long").repartition(6)
    found = {r.doc_id for r in repeated_lines._suspects(lines).collect()}
    assert found >= {*range(500), *range(90_000, 90_500)}
    assert len(found) < 1_000 + 0.05 * len(keys)


def test_filters_grow_with_the_lines_up_to_their_bound():
    words = [repeated_lines.segment_words(n) for n in (0, 10**6, 10**12)]
    assert words[0] == 1 and words[1] * 64 * repeated_lines.SEGMENTS >= 16 * 10**6
    assert words[2] * 8 * repeated_lines.SEGMENTS == repeated_lines.FILTER_BYTES


def test_words_of_any_length_are_scored_in_stretches(spark):
    rng = random.Random(2)
    docs = [(_text(rng, 30) + (" grumbok" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(300)]
    model = toxicity.fit_toxicity(docs)
    word = "".join(rng.choices("abcdefghij", k=2 * toxicity._STRETCH + 77))
    assert model.long_word_weight(word) == pytest.approx(model.word_weights([word])[0], abs=1e-4)
    texts = spark.createDataFrame([(1, "q" * 10_000_000), (2, "q" * 10_000_000 + " grumbok")], "doc_id long, text string")
    scores = texts.select("doc_id", toxicity.toxicity_column(model, texts["text"]).alias("score")).collect()
    assert [r.score >= 0.7 for r in sorted(scores)] == [False, True]
