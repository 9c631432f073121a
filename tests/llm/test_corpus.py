"""The corpus operations on small tables with odd rows, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from plover.llm import credentials, decontamination, licenses, revisits, shingle_join, source_mix, text_index, token_records, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, size string"


def documents(spark, texts, source=lambda k: "a"):
    """Documents with two more columns whose names operations use themselves."""
    return spark.createDataFrame([(k, t, None, source(k), None, 7, "x") for k, t in enumerate(texts)], SCHEMA)


def sentence(rng, n=60):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def odd_texts():
    rng = random.Random(3)
    base = sentence(rng)
    near = [" ".join(w if k % 40 else w + "x" for k, w in enumerate(base.split(), start)) for start in range(5)]
    return [base, base.upper(), None, "", " \n\t", "one", "One", "a b c", base + " end", *near, sentence(rng, 30_000), *(sentence(rng) for _ in range(5))]


def test_similar_texts_equal_brute_force(spark, scratch):
    texts = odd_texts()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = shingle_join.similar_texts(documents(spark, texts), f"{scratch}/join", 4, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_similar_texts_of_empty_table(spark, scratch):
    assert shingle_join.similar_texts(documents(spark, ["a"]).limit(0), f"{scratch}/join").count() == 0


def test_exact_duplicates(spark, scratch):
    texts = odd_texts() + ["É", "é"]
    normal = ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]
    got = {r.doc_id: r for r in text_index.exact_duplicates(documents(spark, texts), f"{scratch}/index").collect()}
    for k, t in enumerate(normal):
        same = [n for n, other in enumerate(normal) if other == t]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (max(same), len(same), k == max(same))
        assert got[k].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_buckets_split_and_directory_doubles():
    depth, directory = text_index.split_buckets({0: 6, 1: 6, 8: 5}, 10, bits=4)
    assert depth == 4 and directory[0] != directory[1] and len(set(directory[8:])) == 1
    assert text_index.split_buckets({}, 10) == (0, [0])


def test_mix_reaches_targets(spark, scratch):
    rng = random.Random(1)
    docs = documents(spark, [None, ""] + [sentence(rng, rng.randint(1, 80)) for _ in range(600)], lambda k: [None, "a", "b", "b", "b", "b"][k % 6])
    mixed = source_mix.mix_sources(docs, [3, 1, 2], 1.5, 2.0, f"{scratch}/mix")
    assert mixed.columns == docs.columns
    words = lambda df: {s: sum(len(r.text.split()) for r in df.collect() if r.text and r.source == s) for s in (None, "a", "b")}
    size, taken = words(docs), words(mixed)
    assert abs(taken["a"] - 2 * size["a"]) <= 80 and abs(taken[None] - 2 * size[None]) <= 80  # full
    assert abs(taken["b"] - (1.5 * sum(size.values()) - 2 * size["a"] - 2 * size[None])) <= 80
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    again = source_mix.mix_sources(docs, [3, 1, 2], 1.5, 2.0, f"{scratch}/again")
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in mixed.collect())


def test_url_rules(spark):
    cases = {"http://a.example.org/es/x": ("example.org/es/", "block"), "http://EXAMPLE.org/en/12": ("example.org/en/1", "block"),
             "https://example.org/en/2": ("org/", "allow"), "http://badexample.org/es/": ("org/", "allow"), "http://x.com/fr": (None, "allow"),
             "http://x.net/a/Login?b": (None, "block"), "http://x.net/logins": (None, "allow"), "http://x.org": (None, "allow"),
             "http://casino-win.example.com/en/1": (None, "block"), "http://casinos.example.com/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.PATTERN_RULES).collect()}
    assert got == cases
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_records_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    texts = odd_texts() + ["It's <|endoftext|> <|ENDOFTEXT|> 3.5% ... Ångström İ  x", "日本語, café."]
    file = token_records.default_tokenizer()
    index = token_records.write_records(documents(spark, texts), f"file://{scratch}/records", file)
    got = {r.doc_id: r for r in token_records.token_digest(index).collect()}
    plain, start = Tokenizer.from_file(file), 0
    for k, t in enumerate(texts):
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), t
        start += len(ids)
    assert token_records.unframed(token_records.framed(b"abc")) == b"abc"
    assert token_records.unframed(token_records.framed(b"abc")[:-1] + b"?") is None


def test_reworded_questions_are_found(spark):
    question = "On monday morning the teacher Robert bought 12 apples for 30 dollars and then Robert gave 12 apples to the other children of the class"
    texts = [None, "", question, question.replace("Robert", "Anna").replace("12", "70"), question.replace("12", "70", 1).replace("Robert", "Anna", 1), sentence(random.Random(2))]
    bench = spark.createDataFrame([(5, question), (6, None), (7, "too short")], "item_id long, text string")
    got = {r.doc_id: r.reworded for r in decontamination.find_contamination(documents(spark, texts), bench).collect()}
    assert got == {2: False, 3: True}


def test_questions_with_other_names_or_case_are_found(spark):
    item = "Tom has 12 apples in his bag. Anna gives him 5 more apples."  # the questions are made up for the test
    texts = ["Robert has 31 apples in his bag. Maria gives him 8 more apples.", item.upper(), "so: " + item.lower(), item.upper().replace("12", "40"),
             "Tom has 12 pears in his box. Anna takes all of them away.", "Tell me, what is the CAPITAL of Peru", "what is the capital"]
    bench = spark.createDataFrame([(1, item), (2, "What is the capital of Peru?"), (3, None), (4, "...")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_contamination(documents(spark, texts), bench).collect()}
    assert got == {(0, 1): True, (1, 1): False, (2, 1): False, (3, 1): True, (5, 2): False}


def test_each_occurrence_of_a_question_counts(spark):
    item = "Tom has 12 apples in his bag. Anna gives him 5 more apples. How many apples does Tom have now?"  # made up for the test
    other = lambda a, b, n: item.replace("Tom", a).replace("Anna", b).replace("12", str(n)).replace("5", str(n + 1))
    part, words = " ".join(other("Robert", "Maria", 30).split()[:12]), sentence(random.Random(6), 45).split()
    texts = [f"{part} {item}", f"{item} {part}", " ".join(other(f"{a}obert", f"{a}aria", n) for n, a in enumerate("BCDFG", 20)),
             " so and so ".join(" ".join(words[k:k + 15]) for k in (0, 15, 30))]
    bench = spark.createDataFrame([(1, item), (2, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: (r.coverage, r.consistency, r.reworded) for r in decontamination.find_contamination(documents(spark, texts), bench).collect()}
    assert got[0] == got[1] == (1, 1, False) and got[2] == (1, 1, True) and got[3][1:] == (1, False)


def test_contamination_equals_a_search_for_templates(spark):
    """Each number of a question may be exchanged, but equal ones only for equal ones."""
    rng, fill = random.Random(12), lambda text, values: re.sub("[0-9]+", lambda _: str(next(values)), text)
    items = [" ".join(w if n not in (3, 9, 14) else "#" for n, w in enumerate(sentence(rng, 18).split())) for _ in range(20)]
    items = [t.replace("#", str(10 + k), 2).replace("#", str(70 + k)) for k, t in enumerate(items)]
    texts = [" ".join([sentence(rng, rng.randint(0, 30)), fill(rng.choice(items), iter([rng.choice([5, 6]), rng.choice([5, 6]), 8])), sentence(rng, 9)]) for _ in range(150)]
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            places = re.split("[0-9]+", item)
            template = re.escape(places[0]) + "([0-9]+)" + re.escape(places[1]) + r"\1" + re.escape(places[2]) + "[0-9]+" + re.escape(places[3])
            expected |= {(d, i)} if re.search(template, text) else set()
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, texts), bench).collect()
    assert 40 < len(expected) < 120 and {(r.doc_id, r.item_id) for r in found} == expected


def test_many_occurrences_in_one_document_take_linear_time():
    def seconds(count):
        hits = [{"way": 0, "size": 10, "window": k, "at": k, "slots": ["12"], "doc_at": 40 * n + k, "doc_slots": [str(n + 20)]}
                for n in range(count) for k in range(4)]
        hits += [{**h, "at": k, "window": k, "doc_at": 40 * count + k, "doc_slots": ["12"]} for k, h in enumerate(hits[:1] * 10)]
        start = time.process_time()
        assert decontamination.judge_hits(hits, 0.5, 0.8) == (1.0, 1.0, False)
        return time.process_time() - start
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.05)


def test_secrets(spark):
    texts = [None, "", 'x PASSWORD = "abcd1234" y', "token: short", "AKIA" + "Q7" * 8 + " and " + "0f" * 16, "ſecret=abcdefgh1"]
    tagger = credentials.train_tagger(documents(spark, texts))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "model"] for r in credentials.find_secrets(documents(spark, texts), tagger).collect()}
    assert got == {0: [], 1: [], 2: [("assign", 2, 22)], 3: [], 4: [("access", 0, 20), ("hex", 25, 57)], 5: []}


def test_secrets_of_letters_only(spark):
    rng = random.Random(8)  # all credentials here are made up for the test
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6)).capitalize()
    texts = [f"{sentence(rng, 12)} {rng.choice(('password', 'secret'))}: {word()}{word()}{word()} {sentence(rng, 12)}" for _ in range(100)]
    settings = " ".join(f"{sentence(rng, 1)}{k} = {k}" for k in range(60)) + " token = a1b2c3d4e5f6"
    tagger = credentials.train_tagger(documents(spark, texts + [sentence(rng, 40) for _ in range(100)]))
    text = "for the door pwd: CorrectHorseBatteryStaple and so on"
    assert credentials.secret_spans(text, tagger) == [(18, 43, "model")]
    assert credentials.secret_spans(sentence(rng, 200), tagger) == []
    dense = credentials.train_tagger(documents(spark, [settings] * 5))
    assert np.abs(dense.weights - credentials.SecretTagger().weights).max() > 0


def test_random_field_finds_best_path():
    tagger, rng = credentials.SecretTagger(), np.random.default_rng(0)
    tagger.weights, tagger.follow = rng.normal(size=tagger.weights.shape), rng.normal(size=(3, 3))
    x = rng.normal(size=(5, credentials.N_FEATURES))
    follow, score = tagger._follow(), x @ tagger.weights
    worth = lambda tags: sum(score[k, t] for k, t in enumerate(tags)) + sum(follow[a, b] for a, b in zip(tags, tags[1:])) - 1e4 * (tags[0] == 2)
    assert tuple(tagger.best_tags(x)) == max(itertools.product(range(3), repeat=5), key=worth)


def test_toxicity_of_sentences(spark, scratch):
    rng = random.Random(4)
    texts = [sentence(rng, 12) + (". you zzfool and zzbrute. " if k % 3 == 0 else ". ") + sentence(rng, 12) for k in range(300)]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)] + [(None, 1), (250, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, f"{scratch}/model")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[k].score >= 0.5) == (k % 3 == 0) for k in range(200, 300)) and got[300].score == got[301].score == 0
    assert got[202].worst_sentence is None and "zzfool" in got[204].worst_sentence


def test_long_harmless_texts_stay_harmless(spark, scratch):
    rng = random.Random(4)
    texts = [sentence(rng, 12) + (". you zzfool and zzbrute. " if k % 3 == 0 else ". ") + sentence(rng, 12) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(spark, texts), labels, f"{scratch}/model")
    harmless = ". ".join(sentence(rng, 24) for _ in range(1_000))
    rows = documents(spark, [harmless, f"{harmless}. you zzfool and zzbrute. {harmless}"])
    got = {r.doc_id: r for r in toxicity.score_toxicity(rows, model).collect()}
    assert got[0].score < 0.5 <= got[1].score and "zzfool" in got[1].worst_sentence


def test_licenses(spark):
    texts = [None, "", "Licensed under CC-BY-NC 4.0.", "GNU General,\nPublic License; all rights reserved", "released under the MIT license", "a general license"]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got[0] == got[1] == (0, 0, None, None, "", "") and got[2] == (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0")
    assert got[3][:5] == (7, 2, 1, 4, "gpl,reserved") and got[4][5] == "mit" and got[5][5] == ""


def test_license_rules_reach_their_whole_notice():
    found = lambda text: {label for _, _, label, _ in licenses.detect(text.encode().split())}
    assert found("this program is distributed in the hope that it will be useful but without any warranty") == {"gpl"}
    assert all(found(f"{word} {act}") == {"proprietary"} for word in ("unauthorized", "unauthorised") for act in ("copying", "use", "reproduction"))


def test_many_license_notices_suppress_shorter_ones():
    kept = licenses.detect(b"licensed under the bsd 3 clause license and so on ".split() * 300)
    assert len(kept) == 300 and {label for _, _, label, _ in kept} == {"bsd-3-clause"}


def test_revisits(spark, scratch):
    from datetime import datetime, timedelta
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    rows = [(1, "http://www.A.example/x/", day(1), "response", "p1", {"etag": "1", "content-length": "9"}), (2, "https://a.example/x#y", day(2), "revisit", None, {"etag": "1", "date": "d", "content-length": "0"}),
            (3, "http://a.example/x", day(0), "revisit", None, {"etag": "1"}), (4, "http://a.example/x", day(3), "revisit", None, {"etag": "2"}),
            (5, "http://a.example/x", day(4), "revisit", None, None), (6, None, day(4), "revisit", None, {}), (7, "http://a.example/x", None, "revisit", None, {"etag": "1"})]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, kind string, payload_digest string, headers map<string,string>")
    got = {r.capture_id: r for r in revisits.resolve_revisits(captures, scratch).collect()}
    assert {k: r.status for k, r in got.items()} == {2: "resolved", 3: "missing", 4: "changed", 5: "unchecked", 6: "missing", 7: "missing"}
    assert got[2].response_id == 1 and got[2].headers == {"etag": "1", "date": "d", "content-length": "9"}
