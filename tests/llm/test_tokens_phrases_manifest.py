"""Token coding, phrases and manifests against plain versions on small, made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from epiweather.llm import jobs, phrases
from epiweather.llm.byte_pairs import decode_ids, encode_texts
from epiweather.llm.manifest import merkle_manifest
from epiweather.llm.memory import Remembered
from epiweather.llm.phrases import FrequentParts, PhraseTrie, collocations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _odd_documents() -> list[tuple]:
    """Made-up rows: nulls, repeats, empty and long texts, many scripts, a hot source."""
    rng = random.Random(5)
    alphabets = ["etaoin shrdlu", "aaab  \n\t", "éñß€—'s've ", "012 345,.", "中文ก а\U0001f600\U00010940", "=-_*#/<|>"]
    rows = [(k, "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60))), "en", "big", k) for k in range(300)]
    rows += [(1000 + k, f"Text {k} <|endoftext|> Ends", None, f"s{k % 20:02}", None) for k in range(40)]
    rows += [(None, None, None, None, None), (2000, None, "de", None, 0), (2001, "", "de", "alone", 0), (2001, "", "de", "alone", 0)]
    return [*rows, (2002, "Abc " * 40_000 + "x" * 50_000, "fr", "é", 1), (2003, " " * 70_000, "fr", "z", 1)]


def test_tokens_are_those_of_the_library_and_decode_to_the_text(spark, tmp_path, byte_vocabulary):
    rows = _odd_documents()
    spark.createDataFrame(rows, DOCS).withColumnRenamed("n_chars", "ids").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(byte_vocabulary)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False))))
    got = jobs.token_round_trip(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_decoding_keeps_columns_and_leaves_out_unknown_ids(spark, byte_vocabulary):
    half_a_letter = Tokenizer.from_file(byte_vocabulary).token_to_id("Ã")
    rows = [(1, [15496, -1, None, 999999, 995], "a"), (2, None, "b"), (3, [], None), (4, [half_a_letter], "c")]
    got = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>, `a note` string"), byte_vocabulary)
    assert sorted(map(tuple, got.collect())) == [(1, "a", "Hello world"), (2, "b", ""), (3, None, ""), (4, "c", "\ufffd")]
    empty = encode_texts(spark.createDataFrame([], DOCS), byte_vocabulary)
    assert empty.dtypes == [("doc_id", "bigint"), ("ids", "array<int>")] and empty.count() == 0


def test_frequent_results_are_remembered():
    asked = []
    known = Remembered(lambda key: asked.append(key) or -key, room=10)
    for k in range(1, 1000):
        assert known[k] == -k and known[1] == -1
    assert asked.count(1) == 1 and len(known) + len(known.older) <= 20


def _plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, low = lang or "und", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for cut in ".,;:!?\n\v\f\r":
            low = low.replace(cut, "\0")
        for piece in low.split("\0"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            inside = any(len(q) > len(phrase) and b >= a and any(q[i : i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items())
            cuts = [(found[phrase[:k]], found[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for x, y, k in cuts)
            if not inside:
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(2)
    vocabulary = ["a", "B", "c", "Ä", "x y", "the", "of", *(f"w{k}" for k in range(30))]
    rows = []
    for k in range(300):
        words = [rng.choice(vocabulary[: rng.choice([3, 8, 37])]) + rng.choice(["", "", "", ".", ",", "\n", "\r\n", "\t "]) for _ in range(60)]
        rows.append((" ".join(words) + (" new York city hall" if k % 3 else ""), rng.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", None), ("...", "de"), rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "2 AS phrase").repartition(6)
    want = _plain_collocations(rows, 20, 40)
    assert len(want) > 60
    assert sorted(map(tuple, collocations(docs, least=20, top=40).collect())) == sorted(want)
    assert collocations(docs.limit(0)).count() == 0


def test_no_frequent_pair_is_missed_and_rare_ones_are_not_spelled_out(spark):
    # Made-up texts: one first word with many successors, frequent and rare ones.
    rows = [("the w%d the x%d. the" % (k % 7, k), lang) for k in range(140) for lang in ("en", "de")]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    words = phrases.phrase_counts(texts, (1,)).where("n >= 20")
    pairs = phrases.frequent_pairs(texts, FrequentParts.of(words), 20)
    # "the w0" to "the w6" and "w0 the" to "w6 the", in two languages.
    assert pairs.distinct().count() == pairs.count() == 28
    parts = FrequentParts.of(words, pairs)
    found = {(r.lang, r.phrase): r.n for r in phrases.phrase_counts(texts, (2,), parts).collect()}
    assert found == {(lang, p): 20 for lang in ("en", "de") for k in range(7) for p in (f"the w{k}", f"w{k} the")}
    assert phrases.frequent_pairs(texts.limit(0), FrequentParts.of(words), 20).count() == 0


def test_the_trie_bursts_and_gives_up_whole_subtrees(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 5)
    rng, trie, want = random.Random(4), PhraseTrie(), Counter()
    for _ in range(50):
        some = Counter(bytes(b for w in rng.choices(range(4), k=rng.randint(1, 5)) for b in (0, 0, 0, w)) for _ in range(40))
        trie.add(some)
        want += some
    assert trie.burst and trie.size == len(want)
    taken = list(trie.take(len(want) // 2))
    assert trie.size <= len(want) // 2
    left = list(trie.take(0))
    assert not {p[:4] for p, _ in taken if len(p) > 4} & {p[:4] for p, _ in left if len(p) > 4}
    assert dict(taken + left) == want and len(taken) + len(left) == len(want) and trie.size == 0


def _plain_manifest(rows):
    def digest(row):
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def climb(nodes):
        """The last digest, and per node the siblings of each level and how to fold them."""
        paths, owner = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
            for leaf, at in enumerate(owner):
                run = runs[at // 16]
                paths[leaf].append((run[: at % 16], run[at % 16 + 1 :]))
                owner[leaf] = at // 16
            nodes = [_sha("".join(run)) for run in runs]
        return nodes[0], paths

    def order(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, digest(row))

    rows = sorted(rows, key=order)
    groups = [[*some] for _, some in groupby(rows, key=lambda r: r[1])]
    trees = [climb([digest(r) for r in some]) for some in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    out = []
    for some, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(some, paths, strict=True):
            path = path + top
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            text = row[4].translate({c: c + 32 for c in range(65, 91)}) if tampered else row[4]
            folded = digest((*row[:4], text))
            for before, after in path:
                folded = _sha("".join([*before, folded, *after]))
            proof = _sha("".join(x for before, after in path for x in before + after))
            out.append((row[0], digest(row), subroot, root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("take", [slice(None), slice(0, 1), slice(0, 17), slice(298, 360)])
def test_manifest_matches_a_plain_tree(spark, tmp_path, take):
    rows = [(d, s, lang, n, t) for d, t, lang, s, n in _odd_documents()[take]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.selectExpr("*", "1 AS at", "2 AS tree", "'x' AS received").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert Counter(map(tuple, got.collect())) == Counter(_plain_manifest(rows))


def test_an_empty_table_has_an_empty_manifest(spark):
    assert merkle_manifest(spark.createDataFrame([], DOCS)).count() == 0
