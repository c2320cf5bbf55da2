"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, people, numbers and secrets here are made up for these tests.
"""

import gzip
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from inboxsweep.llm import byte_bpe, chat, decontamination, fingerprints, languages, main_text, near_duplicates, personal_data, secrets, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["tide", "quay", "boat", "Net,", "salt", "gull", "rope", "mist", "pier", "sand"]


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t in enumerate(texts)], DOCS)


def _prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rng = random.Random(size)
    base = _prose(rng, 120).split()
    texts = [None, "", " \n", "one", "One", "\x0bone two", base[0]]
    for k in range(150):  # one group of copies with more and more edits
        copy = base[:]
        for _ in range(k % 16):
            copy[rng.randrange(120)] = f"edit{rng.random()}"
        texts.append(" ".join(copy))
    texts += [_prose(rng, rng.randrange(1, 30)) for _ in range(60)]
    sets, parent = [_shingles(t, size) for t in texts], list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and two and 100 * len(one & two) >= 80 * len(one | two):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicates(_docs(spark, texts), size).collect()}
    assert got == {k: (len(s), root(k)) for k, s in enumerate(sets)}


def test_token_ids_equal_the_reference_encoder_and_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, rng = byte_bpe.BytePairs(ranks), random.Random(4)
    signs = "ab 'rest\n\t 12.,éд😀 aaaa''llve \x1c\x85\xa0"
    for _ in range(300):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(40)))
        kept = byte_bpe.Encoded(pairs, text)
        assert pairs.encode(text) == kept.ids == plain.encode_ordinary(text)
        assert pairs.decode(kept.ids).decode() == text
        a, b = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        kept.replace(a, b, "x 'r")
        kept.append("e!")
        assert kept.ids == plain.encode_ordinary(text[:a] + "x 'r" + text[b:] + "e!")


def test_token_ids_of_small_vocabularies():
    rng = random.Random(8)
    for _ in range(40):
        tokens = [bytes([k]) for k in range(256)]
        while len(tokens) < 290:  # each new token joins two earlier ones, so ranks follow the merges
            new = rng.choice([b"a", b"b", b"c", *tokens[256:]]) + rng.choice([b"a", b"b", b"c", *tokens[256:]])
            if new not in tokens and len(new) < 12:
                tokens.append(new)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        plain = tiktoken.Encoding("small", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        pairs = byte_bpe.BytePairs(ranks)
        for _ in range(100):
            text = "".join(rng.choice("aabc") for _ in range(rng.choice([5, 20, 60, 250])))
            assert pairs.encode(text) == plain.encode_ordinary(text)


def test_contained_items(spark):
    rng = random.Random(1)
    items = [_prose(rng, n) for n in (5, 12, 30, 57)] + ["too short", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    cut = " ".join(items[3].split()[:51])  # 47 of 53 shingles
    texts = [None, "", _prose(rng, 3000) + " " + items[1].upper() + "!! " + _prose(rng, 900), items[0], cut, " ".join(items[3].split()[:40]), items[2], items[2]]
    got = {(r.id, r.item_id) for r in decontamination.contained_items(_docs(spark, texts), table).collect()}
    assert got == {(2, 1), (3, 0), (4, 3), (6, 2), (7, 2)}
    assert {r.doc_id for r in decontamination.without_items(_docs(spark, texts), table).collect()} == {0, 1, 5}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Mist?", "salt, rope", "中国的首都是哪里", "...", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["the MIST rose", "misty salt and rope", "old salt: rope", "请问中国的首都是哪里呢", "中国的北方", None]
    got = {(r.id, r.item_id, r.containment) for r in decontamination.contained_items(_docs(spark, texts), table).collect()}
    assert got == {(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)}


def test_personal_data_equals_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, span):
        digits = re.sub("[^0-9]", "", span)
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p or 0) < 256 for p in span.split(".")) if kind == "ip" else False, "phone": 9 <= len(digits) <= 15,
                "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0}[kind]

    rng = random.Random(2)
    parts = ["a@b.c", "_", ".", "@", "1", "23", "4.5.6.7", "+", "(", "-", " ", "299", "+49 151 234567", "é", "😀", "4111 1111 1111 1111", ".com"]
    texts = [None, "", "7" * 30_000, "a" * 30_000, *("".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400))]
    got = Counter((r.id, r.kind, r.start, r.end) for r in personal_data.personal_data(_docs(spark, texts)).where("base").collect())
    assert got == Counter((k, kind, m.start(), m.end()) for k, t in enumerate(texts) for kind, p in plain.items()
                          for m in (re.finditer(p, t) if t and len(t) < 9999 else ()) if good(kind, m.group()))
    hidden = personal_data.redact(_docs(spark, ["write a@b.org, then", "clean 12", None])).orderBy("doc_id").collect()
    assert [r.text for r in hidden] == ["write [EMAIL], then", "clean 12", None]


def test_archives_round_trip_and_skip(spark, scratch):
    long = "<p>" + "é" * 200
    pages = [(4, "http://x.example/a b", long), (2, None, long), (3, "u", None), (5, "u", "x"), (6, "u", "x"), (1, "u", "y" * 5000)]
    path = os.path.join(scratch, "archives")
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {int(r.record_id[10:-1]): r for r in spark.read.format("warc").load(path).collect()}
    assert {k: bytes(r.payload) for k, r in rows.items() if k != 4} == {k: (h or "").encode() for k, _, h in pages if k != 4}
    assert (rows[4].record_type, rows[4].refers_to, rows[4].payload_bytes, rows[4].target_uri) == ("revisit", "<urn:page:2>", 403, "http://x.example/a%20b")
    only = spark.read.format("warc").option("payloads", "false").load(path).where("record_type = 'revisit'")
    assert [r.record_id for r in only.collect()] == ["<urn:page:4>"]
    assert spark.read.format("warc").load(os.path.join(scratch, "none")).count() == 0
    plain = os.path.join(scratch, "plain.gz")  # members that don't tell their length
    with open(plain, "wb") as f:
        f.write(b"".join(gzip.compress(warc._record({"record_type": t, "record_id": t, "payload": b"z" * n})) for t, n in (("response", 300_000), ("other", 5))))
    with open(plain, "rb") as f:
        found = list(warc.records(f, os.path.getsize(plain), {"record_type": {"other"}}, True))
    assert [(r["record_id"], r["payload"]) for r in found] == [("other", b"zzzzz")]


def test_languages_of_held_out_and_mixed_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    model = languages.learn(docs.where("doc_id % 3 != 0"))
    found = languages.identify(docs.where("doc_id % 3 = 0"), model).join(docs, F.col("id") == F.col("doc_id"))
    assert found.where("language = lang").count() >= 0.95 * found.count()
    by = {r.lang: r.text[:1500] for r in docs.where("length(text) > 1500").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    rows = {r.id: r for r in languages.identify(_docs(spark, [by["en"] + "\n" + by["de"], None, "12 !?", ""]), model).collect()}
    assert [s.language for s in rows[0].spans] == ["en", "de"] and abs(rows[0].spans[0].end - 1500) < 60
    assert all((rows[k].language, rows[k].score, rows[k].spans) == ("und", 0.0, []) for k in (1, 2, 3))


def test_fingerprints_estimate_likeness(spark):
    rng, texts, wanted = random.Random(3), [], []
    for _ in range(60):
        words = _prose(rng, 200).split()
        other = words[: rng.randrange(200)] + _prose(rng, 60).split()
        texts.append((" ".join(words), " ".join(other)))
        one, two = (Counter(zip(w, w[1:])) for w in ([x.lower() for x in words], [x.lower() for x in other]))
        wanted.append(sum((one & two).values()) / sum((one | two).values()))
    texts += [(None, ""), ("same", "same")]
    rows = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "id long, a string, b string")
    made = fingerprints.fingerprints(rows, {"a": "fa", "b": "fb"}).select("id", fingerprints.likeness("fa", "fb").alias("x")).orderBy("id").collect()
    errors = [r.x - w for r, w in zip(made, wanted)]
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.27
    assert [r.x for r in made[60:]] == [1.0, 1.0]


def test_fingerprints_of_long_and_repetitive_texts():
    rng, sampler = random.Random(5), fingerprints.Sampler()

    def same(one, other):
        a, b = sampler.fingerprint(" ".join(one)), sampler.fingerprint(" ".join(other))
        return sum(a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)) / fingerprints.SAMPLES

    one, other = ([f"{name}{rng.randrange(10**6)}" for _ in range(100_000)] for name in "ab")
    assert same(one, other) < 0.05
    assert abs(same(one, one[:50_000] + other[:50_000]) - 1 / 3) < 0.2
    errors = []
    for k in range(60):  # most pairs of words occur several times
        words = [f"{word}{k}" for word in WORDS[4:]]
        one = [rng.choice(words[:4]) for _ in range(200)]
        other = one[: rng.randrange(200)] + [rng.choice(words[2:]) for _ in range(60)]
        a, b = (Counter(zip(w, w[1:])) for w in (one, other))
        errors.append(same(one, other) - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.27


def test_chats_are_read_back(spark):
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", r"<\|im_end|> <\\| <|"), (1, 2, "assistant", None), (2, 0, "odd\nrole", ""), (3, 1, "assistant", "b"), (3, 0, "user", "a")]
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in made.select("conv_id", "fault", chat.turns(chat.formatted(F.col("segments"))).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == {k: [(role, text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == k] for k in (1, 2, 3)}
    assert {k: (r.fault, r.learned) for k, r in got.items()} == {1: (3, r"<\|im_end|> <\\| <|"), 2: (1, ""), 3: (None, "b")}


def test_main_text_of_unseen_pages(spark):
    page = ('<nav><a href=1>x</a></nav><div class="cookie-banner"><p>Accept</p></div><article><h1>T &amp; a</h1><p>One\n two<p><a href=2>link</a><![x[ y>'
            '<div class="comments"><p>nice</p></div><aside><p>side</p></aside><p>End<script>x()</script> of</article><section class="comments"><article class=comment><p>Hi</p></article></section><footer>f</footer>')
    rows = spark.createDataFrame([(1, page), (2, None), (3, "<p"), (4, "<nav>menu</nav>")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(rows).collect()}
    assert got == {1: "T & a\n\nOne two\n\nlink\n\nEnd of", 2: "", 3: "", 4: ""}


def test_secrets_by_a_trained_forest(spark):
    def rows(rng, n):
        for _ in range(n):
            value = "".join(rng.choice("abcdef0123456789") for _ in range(40))
            yield f'the tide token = "{value}" rose', 1
            yield f"see /{'/'.join(rng.choice(WORDS[4:]) for _ in range(6))}/page{rng.randrange(9)}.html now", 0

    rng = random.Random(6)
    model = secrets.train(spark.createDataFrame(list(rows(rng, 60)), "text string, is_secret int"), trees=10)
    held_out = list(rows(rng, 30))
    found = secrets.scan(_docs(spark, [None, "", *(t for t, _ in held_out)]), model).collect()
    assert {r.id: r.likely >= 0.5 for r in found} == {k + 2: bool(x) for k, (_, x) in enumerate(held_out)}


def test_candidate_secrets_are_the_assigned_values(spark):
    wanted = {
        "login password='S3cretPw9' then": ["S3cretPw9"],
        "DB_PASSWORD_OF_SHOP_2=k3yk3yk3yk3yk3yk3y\nPIN=4711": ["DB_PASSWORD_OF_SHOP_2", "k3yk3yk3yk3yk3yk3y", "4711"],
        "https://shop.example/in?token=ab12cd34ef56ab78cd&lang=en": ["ab12cd34ef56ab78cd"],
        '{"key": "aGVsbG8gd29ybGQgMTIzNA==", "no": "words"} S3cretPw9': ["aGVsbG8gd29ybGQgMTIzNA=="],
    }
    rows = secrets.candidates(_docs(spark, list(wanted))).orderBy("id", "start").collect()
    assert [(r.id, r.value) for r in rows] == [(k, v) for k, values in enumerate(wanted.values()) for v in values]
    assert all(list(wanted)[r.id][r.start : r.end] == r.value for r in rows)


@pytest.mark.parametrize("labelled", [False, True])
def test_texts_with_letters_stay(spark, data_root, labelled):
    folder = os.path.join(data_root, "sf0.001")
    known = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("length(text) > 1500").groupBy("lang").agg(F.min("text").alias("text")).collect()
    mixed = "\n".join(r.text[:1500] for r in known)
    docs = _docs(spark, ["שלום עולם", mixed, None, "12 !?"], None)
    if labelled:
        docs = docs.union(spark.createDataFrame([(10 + k, r.text, r.lang, "s", 0) for k, r in enumerate(known)], DOCS))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.where("doc_id < 10").collect()) == [0, 1]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_take_odd_rows(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.001")
    rng = random.Random(8)
    texts = [] if empty else [None, "", "12", _prose(rng, 80), _prose(rng, 80) + " a@b.org"]
    docs = _docs(spark, texts + texts[-1:]).withColumn("id", F.lit("clash")).withColumn("component", F.lit(None).cast("int"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == ([] if empty else [3, 4])
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == (0 if empty else 2)
