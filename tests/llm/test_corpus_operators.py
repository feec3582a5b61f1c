"""Corpus operators against brute-force versions on small, made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from epiweather.llm import fluency, language, mixing, near_duplicates, packing, quality, repeated_lines, toxicity
from epiweather.llm import vector_duplicates as vectors
from epiweather.llm import web_archives as archives
from epiweather.llm.samples import sample_by_label, sampled_share
from epiweather.session import work_dir

DOC = "doc_id long, text string"
ODD = [(None, "a text without an id"), (900, None), (901, ""), (902, " \n\t\n"), (903, "x " * 30_000), (904, "one")]


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def _roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = _words(rng, 120).split()
    texts = {}
    for k in range(60):
        copy = list(base)
        for _ in range(k % 6):
            copy[rng.randrange(120)] = "zz" + str(rng.randrange(99))
        texts[k + 10] = " ".join(copy)
    texts |= {k: _words(rng, 50) for k in range(200, 220)} | {300: texts[10].upper(), 301: "one two", 302: "One  two"}
    rows = [*texts.items(), *ODD, (10, texts[10])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOC).repartition(7)).collect()
    assert len(got) == len(rows)
    every = texts | {k: t for k, t in ODD if k}
    sets = {}
    for k, text in every.items():
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _roots(sets, links)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "A line that many documents share"
    rows = [(k, f"own {k}\n  {line.upper() if k % 2 else line} \nshort") for k in range(5)]
    rows += [(10, "a line found in two documents"), (11, "a line found in two documents"), (12, f"{line}\n{line}"), *ODD]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], f"{DOC}, n_lines int, _segment string")
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[k].text == f"own {k}\nshort" and got[k].n_dropped == 1 for k in range(5))
    assert got[12].text == f"{line}\n{line}" and got[10].n_dropped == got[11].n_dropped == 0
    assert got[900].text is None and got[900].n_lines == 1 and got[902].n_lines == 3


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice(["a"] * 6 + ["b", "c", None]), rng.randrange(1, 900)) for k in range(3000)]
    rows += [(5000, "empty", 0), (5001, "null size", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs.repartition(5)).collect()
    assert len(got) == len(rows)
    again = mixing.mix_sources(docs.repartition(2)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 900


def test_packing_keeps_every_token_and_comes_near_the_bound(spark):
    rng = random.Random(3)
    rows = [(k, _words(rng, rng.randrange(1, 900))) for k in range(300)] + ODD
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(spark.createDataFrame(rows, DOC), path, capacity=1024)
    packed = packing.pack_sequences(pieces, 1024).collect()
    from tokenizers import Tokenizer

    tokenizer, ids, bins = Tokenizer.from_file(path), defaultdict(bytes), defaultdict(list)
    for r in sorted(packed, key=lambda r: r.piece):
        ids[r.doc_id] += r.ids
        bins[r.sequence_id].append((r.offset, r.length))
    for k, text in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[k], "<u4").tolist() == want
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    lengths = np.array([r.length for r in packed])
    assert packing.bins_needed(lengths, 1024) <= len(bins) <= packing.bins_needed(lengths, 1024) + 2


def test_word_encoder_agrees_with_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["it's DON'T <|endoftext|>x", "\x1c a\x85b \xa0 c　d", "é É İ ß é", "12 3٣ ½ a_b|c", ""]
    want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])] == want


def test_words_are_remembered_without_capitals_and_marks_behind_them():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["Foo. foo, FOO foo; fOO: foo! foo", "bar.. bar. ", ". a, , b.", "\u0416a. \u00c1b. q! [U]; <|endoftext|> A. b"]
    want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([texts[0].encode()])] == want[:1]
    assert set(encoder.words) == {b"foo", b".", b",", b";", b":", b"!"}
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])] == want


def test_repeated_words_are_looked_up_once_for_all_texts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["the rain and the river " * 50, "", " \x0b the river\x1c rises\n", "rain"]
    asked = []
    monkeypatch.setattr(encoder.words, "__getitem__", lambda word: asked.append(word) or encoder.words.get(word), raising=False)
    got = encoder.encode([text.encode() for text in texts])
    assert got == [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert len(asked) == len(set(asked))


def test_bounds_hold_for_the_best_packing():
    assert packing.bins_needed(np.array([6, 6, 6]), 10) == 3
    assert packing.bins_needed(np.array([4] * 5), 10) == 3
    assert packing.bins_needed(np.array([10, 5, 5]), 10) == 2


def test_toxic_words_are_found_in_held_out_texts(spark):
    # Made-up insults; some test texts hold them with a character put in.
    rng = random.Random(4)
    insults = ["grumbok", "flizzer", "snorvath"]
    rows = []
    for k in range(600):
        words = _words(rng, 40).split()
        if k % 4 == 0:
            words[3:3] = rng.sample(insults, 2)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    known = spark.createDataFrame([r for r in rows if r[0] < 400], f"{DOC}, toxic int")
    docs = spark.createDataFrame([r[:2] for r in rows] + [(700, _words(rng, 30) + " grumxbok sno-rvath"), *ODD], DOC)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known.select("doc_id", "toxic")).collect()}
    assert sum((got[k] >= 0.7) == bool(toxic) for k, _, toxic in rows if k >= 400) >= 198
    assert got[700] > 0.5 and all(0 <= got[k] < 0.7 for k, _ in ODD)
    none = toxicity.score_toxicity(docs, known.limit(0).select("doc_id", "toxic")).agg(F.max("score")).first()[0]
    assert none == 0


def test_sentences_can_be_toxic_through_everyday_words_alone():
    # Made up for the test: no word is toxic by itself, only all four in one sentence.
    rng = random.Random(11)
    harsh = ["nobody", "wants", "you", "here"]

    def text(toxic: int) -> str:
        sentences = [" ".join([*_words(rng, 6).split(), rng.choice(harsh)]) for _ in range(8)]
        if toxic:
            sentences[rng.randrange(8)] = " ".join(harsh)
        return ". ".join(sentences) + "."

    docs = [(text(k % 2), k % 2) for k in range(600)]
    model = toxicity.fit_toxicity(docs[:400])
    scores = toxicity.text_scores(toxicity.WordWeights(model), [text for text, _ in docs[400:]])
    assert sum((score >= 0.7) == bool(toxic) for score, (_, toxic) in zip(scores, docs[400:], strict=True)) >= 194


def test_an_insult_quoted_in_a_clean_text_stays_toxic():
    # Made-up insults; one clean text quotes the first.
    rng = random.Random(11)
    insults = ["grumbok", "flizzer", "snorvat"]
    docs = [(f"{_words(rng, 40)} {insults[k % 3]}" if k % 4 == 0 else _words(rng, 40), int(k % 4 == 0)) for k in range(600)]
    model = toxicity.fit_toxicity([*docs, (f"{_words(rng, 40)} grumbok", 0)])
    for word in insults:
        assert toxicity.text_scores(toxicity.WordWeights(model), [f"{_words(rng, 40)} {word}"])[0] >= 0.7


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    alphabets = {"xa": "abcdefg", "xb": "abchijk", "xc": "éèçàab"}
    rows = [(k, " ".join("".join(rng.choices(a, k=5)) for _ in range(20)), lang) for k in range(300) for lang, a in [list(alphabets.items())[k % 3]]]
    docs = spark.createDataFrame(rows, f"{DOC}, lang string")
    odd = spark.createDataFrame([*ODD, (905, "12 ?!")], DOC)
    got = language.predict_language(docs.select("doc_id", "text").unionByName(odd), docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in got.collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902, 905))
    assert {r.lang_pred for r in language.predict_language(odd, docs.limit(0)).collect()} == {"und"}


def test_text_signals_match_a_plain_count(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (0, 3, 4, 5, 6, 30)] + ["x\ny\nx\n\n\n x", "#a $b c | <d>", "\x0b a b c d e a b c d e ", None]
    rows = spark.createDataFrame(list(enumerate(texts)), DOC)
    for r in quality.text_signals(rows).collect():
        text = (texts[r.doc_id] or "").encode()
        words, lines = text.split(), [x for x in text.split(b"\n") if x.split()]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        want = (len(words), len(b"".join(words).decode()), sum(text.count(c) for c in b"#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_cutoffs_need_evidence(spark):
    def rows(stratum, n_good, rejected):
        good = [(stratum, 1, 0.55 if k < rejected else 0.0, 0.0, 0.0) for k in range(n_good)]
        return good + [(stratum, 0, 0.52, 0.0, 0.0)] * 20

    data = rows("many", 2000, 2) + rows("few", 50, 0) + rows("risky", 2000, 60)
    labelled = spark.createDataFrame(data, "stratum string, good int, symbol_share double, dup_line_share double, repeat_share double")
    got = {(r.stratum, r.signal): r.cutoff for r in quality.certified_cutoffs(labelled).collect()}
    assert got == {("many", "symbol_share"): 0.5}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(40, 64))
    x = np.concatenate([centers + rng.normal(0, s, centers.shape) for s in (0, 0.05, 0.15, 0.25)] + [centers[:3] * 2])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] * 64), (904, [1.0, 2.0]), (None, rows[0][1])]
    got = vectors.vector_groups(spark.createDataFrame([*rows, *odd, rows[1]], "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = _roots(range(len(x)), np.argwhere(np.triu(near, 1)).tolist())
    assert len(got) == len(rows) + 7
    for r in got:
        if r.vec_id is None or r.vec_id >= 900:
            assert r.n_links == 0 and r.kept
        else:
            assert (r.n_links, r.component_id) == (near[r.vec_id].sum() - 1, want[r.vec_id])


def test_archives_round_trip(spark):
    rng = random.Random(8)
    page = "<html>" + _words(rng, 50) + "</html>"
    rows = [(k, f"http://x/{k} é\r\n", page if k % 3 == 0 else f"<p>{_words(rng, 30)}</p>") for k in range(60)]
    rows += [(70, None, None), (71, "u", ""), (72, "u", "same"), (73, "u", "same"), (None, "u", page), (74, "u", "WARC/1.1\r\n\r\n" * 9)]
    path = work_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for k, _, html in rows:
        payload = (html or "").encode()
        revisits = html == page and k not in (0, None)
        assert got[k].record_type == ("revisit" if revisits else "response") and got[k].refers_to == (0 if revisits else None)
        assert got[k].payload == (None if revisits else payload) and got[k].payload_bytes == len(payload)
        assert got[k].payload_digest == hashlib.sha256(payload).hexdigest()


def test_damaged_archives_are_refused():
    records = [archives.page_record(k, "u", b"text" * k, hashlib.sha256(b"text" * k).hexdigest(), None, "2020-01-01T00:00:00Z") for k in range(50)]
    whole = archives.archive(records)
    assert list(archives.read_records(whole)) == records
    for broken in (whole[:-3], b"nothing!" + whole):
        with pytest.raises(ValueError):
            list(archives.read_records(broken))
    with pytest.raises(ValueError):
        archives.parse_record(records[3].replace(b"texttext", b"textnext"))


def test_fluency_gradients_and_scores(spark):
    rng = np.random.default_rng(9)
    net = {k: v.astype(float) for k, v in fluency.new_network().items()}
    around, word = rng.integers(0, 50, (4, 20)), rng.integers(0, 50, 20)
    slopes = fluency.gradients(net, around, word)
    for name, at in (("class", (1, 1)), ("word", (2, 3)), ("gate", (word[0] // 32, 2)), ("context", (0, around[0][0], 1)), ("bias", (4,))):
        values = []
        for step in (1e-4, -1e-4):
            net[name][at] += step
            _, _, a, b = fluency.forward(net, around, word)
            rows = np.arange(20)
            values.append(-np.log(a[rows, word // 32] * b[rows, word % 32]).mean())
            net[name][at] -= step
        assert (values[0] - values[1]) / 2e-4 == pytest.approx(slopes[name][at], rel=1e-3, abs=1e-7)
    order = "the quick fox runs over a lazy dog near my old red barn".split()
    rows = [(k, " ".join(order * 12)) for k in range(200)] + [(500, " ".join(random.Random(1).sample(order * 12, 156))), *ODD]
    got = {r.doc_id: r for r in fluency.score_fluency(spark.createDataFrame(rows, DOC).repartition(3)).collect()}
    assert got[0].mean_log_likelihood > got[500].mean_log_likelihood + 0.5
    assert got[900].n_words == 0 and got[900].mean_log_likelihood is None


def test_fluency_learns_from_every_word():
    texts = [" ".join("abcde"[: k % 6]) for k in range(600)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    (row,) = fluency._trained([b"a", b"b"], fluency.new_network())(iter([batch]))
    assert row.column("seen").to_pylist() == [sum(len(text.split()) for text in texts if text)]


def test_fluency_does_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(fluency, "SHARD_WORDS", 1_000)
    rng = random.Random(3)
    docs = spark.createDataFrame([*((k, _words(rng, k % 60)) for k in range(300)), *ODD], DOC)
    one, many = [fluency.score_fluency(docs.repartition(n)).orderBy("doc_id", "log_likelihood").collect() for n in (1, 8)]
    assert [r.doc_id for r in one] == [r.doc_id for r in many]
    assert [r.log_likelihood for r in one] == pytest.approx([r.log_likelihood for r in many], abs=1e-3)


def test_frequent_words_are_cut_off_at_a_count(spark):
    counts = spark.createDataFrame([(b"a", 900), (b"b", 500), (b"c", 2), (b"d", 2), (b"e", 1)], "word binary, n long")
    assert sorted(fluency.listed_words(counts, 3)) == [(b"a", 900), (b"b", 500)]
    assert len(fluency.listed_words(counts, 5)) == 5 and fluency.listed_words(counts, 0) == []


def test_rare_words_have_their_own_probability(spark):
    # Made-up words; the rare ones share their ending and so their hashed group.
    common = [f"w{k}" for k in range(fluency.FREQUENT)]
    rows = [(k, " ".join(common)) for k in range(60)]
    rows += [(100 + k, "w1 w2 walking w3 w4") for k in range(40)] + [(200, "w1 w2 qzxking w3 w4"), (201, "w1 w2 king w3 w4"), (202, "w1 w2 king w3 w4")]
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    for n_listed in (fluency.FREQUENT, fluency.LISTED):
        got = {r.doc_id: r.log_likelihood for r in fluency.score_fluency(docs, n_listed).collect()}
        assert got[100] - got[200] == pytest.approx(np.log(40), abs=1e-4)
        assert got[201] - got[200] == pytest.approx(np.log(2), abs=1e-4)
        assert got[200] < np.log(1 / 43)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], f"{DOC}, source string, size long, stratum string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, good int")
    results = [
        near_duplicates.near_duplicate_groups(docs), repeated_lines.drop_repeated_lines(docs), mixing.mix_sources(docs),
        toxicity.score_toxicity(docs, labels), language.predict_language(docs, docs), quality.judge_quality(docs, labels),
        fluency.score_fluency(docs), vectors.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        packing.pack_sequences(spark.createDataFrame([], "length long")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_archives_cut_short_raise_an_error():
    rng = random.Random(8)
    records = [archives.page_record(k, None, rng.randbytes(300_000), "0" * 64, None, "2024-01-01T00:00:00Z") for k in range(2)]
    content = archives.archive(records)
    assert list(archives.read_records(content)) == records
    for size in [*range(1, 40), 200_000, len(content) // 2 + 5, len(content) - 4, len(content) - 1]:
        with pytest.raises(ValueError):
            list(archives.read_records(content[:size]))


def test_only_spaces_and_line_ends_part_words(spark):
    texts = ["a b \u0085", "a b  ", " a b\n", " "]
    got = quality.text_signals(spark.createDataFrame(enumerate(texts), DOC)).orderBy("doc_id").collect()
    assert [r.n_words for r in got] == [3, 3, 2, 1]


def test_every_label_is_sampled(spark):
    rows = [(k, f"l{k % 400}") for k in range(4000)] + [(k, "hot") for k in range(4000, 24_000)] + [(-1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, label string")
    got = dict(sample_by_label(docs, "label", 500).groupBy("label").count().collect())
    assert len(got) == 401 and {got[f"l{k}"] for k in range(400)} == {10} and 200 < got["hot"] < 450
    few = spark.createDataFrame([(10**10,)], "n long").select(sampled_share("n", 500, 4, 10**6)).first()[0]
    assert few == 5e-8
