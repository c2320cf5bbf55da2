"""Repeated passages, spelling variants and aligned tokens against brute force; many matches, bare pages, mixed labels.

All texts here are made up for these tests.
"""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxsweep.llm import components, languages, main_text, near_duplicates, personal_data, repeated_passages, secrets, spelling_variants, token_alignment

DOCS = "doc_id long, text string, kept string, row long"  # with names that the operators use themselves


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("window", [3, 20])
def test_repeated_passages_equal_brute_force(spark, window):
    rng = random.Random(window)
    words = [f"w{k}" for k in range(400)] + ["é,", "Ab"]
    passage = [rng.choice(words) for _ in range(60)]
    texts = [None, "", " \t\n", "one", " ".join(passage * 3), "x" * 50_000]
    for k in range(120):
        start = rng.randrange(40)
        texts.append(" ".join([rng.choice(words) for _ in range(rng.randrange(30))] + passage[start : start + rng.randrange(60)]
                              + [rng.choice(words) for _ in range(rng.randrange(30))]))
    texts += texts[50:60]
    seen, want = set(), {}
    for k, text in enumerate(texts):
        own, gone = (text or "").split(), set()
        for at in range(len(own) - window + 1):
            if tuple(own[at : at + window]) in seen:
                gone.update(range(at, at + window))
            seen.add(tuple(own[at : at + window]))
        want[k] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    got = repeated_passages.without_repeats(_docs(spark, texts).repartition(5), window)
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == want


def test_windows_of_equal_hash_are_compared_as_strings(monkeypatch):
    monkeypatch.setattr(repeated_passages, "runs", lambda words, size: np.zeros(max(0, len(words) - size + 1), np.uint64))
    text = b"a b a b c b"
    at, words = repeated_passages.word_hashes(text)
    places = np.arange(5)
    assert repeated_passages.repeats(text, words, at, places, np.zeros(5, int), places, 2).tolist() == [False, False, True, False, False]


def test_passages_of_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "b c"), (1, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages.without_repeats(rows, 2).collect())) == [(1, 2, 0, "a b"), (2, 2, 2, "")]
    assert repeated_passages.without_repeats(rows.where("false")).collect() == []


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "MANY", 20)  # keys are split again and again
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "x" * 3000}
    counts = {w: rng.choice([3, 5, 6, 30, 40, 200, 1001]) for w in words}
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def edits(w):
        for at, letter in product(range(len(w) + 1), ["", *"abéx"]):
            yield w[:at] + letter + w[at + 1 :]
            yield w[:at] + letter + w[at:]

    near = {w: {e for e in edits(w) if e != w and e in known} if len(w) < 99 else set() for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        form[w] = best if best and known[best] >= 5 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == {
        w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def test_words_are_counted_in_odd_texts(spark):
    got = spelling_variants.word_counts(_docs(spark, [None, "", "12 !", "Éa éA,don't", "éa" * 2, "éa"]))
    assert dict(map(tuple, got.collect())) == {"Éa": 1, "éa": 2, "don": 1, "t": 1, "éaéa": 1}
    assert spelling_variants.spelling_variants(got.where("false")).collect() == []


def test_alignment_of_ends():
    rng = random.Random(2)
    for _ in range(500):
        a, b = (sorted({*rng.sample(range(1, 60), rng.randrange(40)), 60}) for _ in range(2))
        groups, i, j = [], 0, 0
        for to_i, to_j, single in token_alignment.align(a, b):
            groups += [(i + k + 1, j + k + 1) for k in range(to_i - i)] if single else [(to_i, to_j)]
            i, j = to_i, to_j
        assert groups == [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]


def test_aligned_tokens_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 30)  # most pairs are joined
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    both = token_alignment.TwoTokenizers(*paths)
    texts = [None, "", " ", "a▁b", "The tide, the quay", "the  quay\n漢字 <s> <|endoftext|>", "the quay", "the quay", "unbelievably" * 300]
    aligned = token_alignment.stored(token_alignment.align_texts(_docs(spark, texts), *paths), "aligned")
    got = {r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in token_alignment.weigh_links(aligned, len(both.b_bytes)).collect()}
    links, sizes = {}, {}
    for k, text in enumerate(texts):
        a, b = both.encode(text or "")
        over_a = [n for n, t in enumerate(a) for _ in both.a_bytes[t]]
        over_b = [n for n, t in enumerate(b) for _ in both.b_bytes[t]]
        pairs = set(zip(over_a, over_b, strict=True))
        links[k] = [(a[x], b[y]) for x, y in pairs]
        sizes[k] = (len(a), len(b), len(a) + len(b) - len(pairs))
    counts = Counter(p for own in links.values() for p in own)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    assert got == {k: (*sizes[k], len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own)) for k, own in links.items()}
    assert sizes[3] == (0, 0, 0) and sizes[5][0] > 0


def test_labels_of_words_are_the_best(spark):
    rng = np.random.default_rng(4)
    for _ in range(300):
        scores, penalty = -rng.integers(0, 30, (5, 3)).astype(float), 20.0

        def total(path):
            return sum(scores[k, x] for k, x in enumerate(path)) - penalty * sum(x != y for x, y in zip(path, path[1:]))

        assert total(languages.best_labels(scores, penalty)) == max(map(total, product(range(3), repeat=5)))


def test_main_text_without_a_named_container():
    model = main_text.Model(main_text.labelled_pages())
    prose = "The ferry left late and the crew mended an old engine with borrowed tools and much patience that night. " * 3
    text = "<h1>Ferry</h1>" + f"<p>{prose}</p>" * 4
    side = '<nav><a href="/">Home</a></nav>', "<footer><p>All rights reserved.</p></footer>"
    for page in (text, f"<body>{text}</body>", f"<div>{text}</div>", f"<div><div>{text}</div></div>"):
        assert model.text(side[0] + page + side[1]).split("\n\n") == ["Ferry", *[prose.strip()] * 4]


def test_many_matches_in_one_text_and_no_findings(spark):
    text = " ".join(f"name{k}@mail{k}.org +49 30 {1000000 + k}" for k in range(150))
    found = personal_data.personal_data(_docs(spark, [text])).where("base").collect()
    assert len(found) == 300 and all(("@" in text[r.start : r.end]) == (r.kind == "email") for r in found)
    assert secrets.train(spark.createDataFrame([], "text string, is_secret boolean")) is None
    assert secrets.scan(_docs(spark, ["token = \"0123456789abcdef0123\""]), None).select(F.max("likely")).first()[0] == 0


@pytest.mark.parametrize("large_classes", [1, 3, 10_000])
def test_copies_of_large_and_small_classes(spark, monkeypatch, large_classes):
    monkeypatch.setattr(near_duplicates, "LARGE_CLASSES", large_classes)
    keys = "aaaaaaaabbbccd"  # the first class holds more than half of the documents
    full = spark.createDataFrame([(n, key.encode()) for n, key in enumerate(keys)], "id long, set_key binary")
    classes = full.groupBy("set_key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    assert {tuple(r) for r in near_duplicates._copies(full, classes).collect()} == {
        (n, keys.index(key)) for n, key in enumerate(keys) if n != keys.index(key)}


@pytest.mark.parametrize("large_nodes", [1, 20, 10_000])
def test_components_equal_search(spark, monkeypatch, large_nodes):
    monkeypatch.setattr(components, "LARGE_NODES", large_nodes)
    rng = random.Random(large_nodes)
    links = [(5, n) for n in range(100, 160)] + [(n, n + 1) for n in range(200, 240)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)]
    rng.shuffle(links)
    least = {n: n for link in links if None not in link for n in link}
    for _ in least:
        for a, b in links:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    got = components.components(spark.createDataFrame(links, "a long, b long").repartition(6))
    assert sorted(tuple(r) for r in got.collect()) == sorted((n, c) for n, c in least.items() if n != c)
