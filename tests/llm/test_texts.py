"""Secrets, personal data, lines, pages, archives, toxicity and leaks on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumage.llm import decontamination, line_dedup, personal_data, queries, secrets, toxicity, warc


def texts_frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)


def jumbles(pieces: list[str], n: int, seed: int) -> list:
    rng = random.Random(seed)
    return [None, ""] + ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(n)]


def plain_spans(text: str, rules) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m)]


def test_secrets_equal_plain_matching(spark):
    # invented keys and passwords
    texts = jumbles(["token", "TOKEN", "api_key", "secret", "passwd", "=", ":", " ", '"', "'", "AKIA", "ABCD1234", "0a1b2c3d",
                     "deadbeef" * 4, "é", "\n", ",", "x", "K", "12"], 1500, 1)
    texts += ["a" * 5000 + " password = " + "z" * 9, "f" * 40_000]
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 8),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    order = [r[0] for r in rules]
    found = texts_frame(spark, texts).select("doc_id", secrets.find_secrets(F.col("text")).alias("s")).collect()
    assert len(found) == len(texts)
    for row in found:
        want = sorted(plain_spans(texts[row.doc_id] or "", rules), key=lambda s: (s[1], order.index(s[0])))
        assert [tuple(s) for s in row.s] == want, texts[row.doc_id]
    assert sum(len(r.s) for r in found) > 200


def test_triggers_are_found_across_parts_for_many_rules():
    # invented texts; the spaces, digits and letters leave the automaton in all kinds of states where parts meet
    rng = random.Random(3)
    rules = [r.trigger for r in secrets.RULES] + [f"key{i}" for i in range(40)]
    pieces = ["password", " " * 900, " = ", "x" * 9, "a1" * 300, "key3", "9", "AKIA", "ABCD1234WXYZ", "ghp_", "+/" * 500, "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))).encode() for _ in range(200)]
    texts += [b"token" + b" " * 20_000 + b"=" + b"y" * 8, b"", bytes(rng.choices(b"ABCDabcdXYZ0189+/", k=3_000_000))]
    want = [sum(1 << i for i, rule in enumerate(rules) if re.search(rule.encode(), text)) for text in texts]
    assert secrets.triggered(texts, secrets.compile_rules(rules)).tolist() == want


def luhn(number: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def test_personal_data_equals_plain_matching(spark):
    # invented addresses and numbers
    texts = jumbles(["a.b", "@", "x-1", ".", "com", " ", "+1", "(555)", "-", "192", "300", "10.0.0.7", "4539578763621486", "77", "_",
                     "é", "\n", "12 34"], 1500, 2)

    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15)]
    data = texts_frame(spark, texts).select("doc_id", personal_data.base_spans(F.coalesce("text", F.lit(""))).alias("s"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in data.collect()}
    assert got == {i: plain_spans(t or "", rules) for i, t in enumerate(texts)}
    assert {s[0] for spans in got.values() for s in spans} == {r[0] for r in rules}


def test_words_before_known_identifiers_reveal_others(spark):
    # invented customers
    texts = [f"note customer-contact: user{i}@mail.example and more" for i in range(30)]
    texts += ["see customer-contact: QX-99812 today", "version 2.0.17 is out", "plain words", None]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(texts_frame(spark, texts)).collect()}
    assert [(s.kind, s.value) for s in rows[30]] == [("context", "QX-99812")]
    assert texts[30][rows[30][0].start:rows[30][0].end] == "QX-99812"
    assert [s.kind for s in rows[0]] == ["email"] and rows[31] == rows[32] == rows[33] == []


def test_identifiers_at_the_end_of_a_long_chain_of_cues_are_found(spark):
    # invented addresses and numbers; each cue is confident only once the one before it is
    texts, want, before = [], set(), ["first8@mail.example", "first9@mail.example"]
    for cue in ("amber:", "birch:", "cedar:", "delta:", "ember:", "fjord:"):
        new = [f"{cue[:-1]}-771", f"{cue[:-1]}-772"]
        texts += [f"note {cue} {value} and more" for value in [f"user{i}@mail.example" for i in range(7)] + before + new]
        want.update(new)
        before = new
    rows = personal_data.find_personal_data(texts_frame(spark, texts)).collect()
    assert {s.value for r in rows for s in r.spans if s.kind == "context"} == want


def test_words_that_are_common_in_plain_texts_are_no_cues(spark):
    # invented addresses and numbers
    texts = [f"we write user{i}@mail.example" for i in range(20)] + ["we write QX-99812"] + ["they write letters"] * 20
    rows = personal_data.find_personal_data(texts_frame(spark, texts)).collect()
    assert [s.value for r in rows for s in r.spans if s.kind == "context"] == []


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    rows = [(i, f"Menu\nown text {i}\n\n Menu ", "a", 0, "x") for i in range(20)]
    rows += [(90, "Menu\nMenu", "a", 0, "x"), (91, None, "a", 0, "x"), (92, "", None, 0, "x"), (93, "Menu\nhi", "b", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint, lines string")
    kept = line_dedup.drop_boilerplate(docs)
    got = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == docs.columns and len(got) == len(rows)
    assert got[3].text == "own text 3\n" and got[3].n_chars == 11
    assert [got[i].text for i in (90, 91, 92, 93)] == ["Menu\nMenu", None, "", "Menu\nhi"]
    assert line_dedup.drop_boilerplate(docs.where("false")).collect() == []


def test_lines_on_few_of_many_pages_go_and_copied_articles_do_not_count(spark):
    texts = [f"own text {i}" + "\nFollow us" * (i % 50 == 0) for i in range(300)]
    texts += ["first part\nsecond part"] * 40 + ["first part\nmy view of it"]
    docs = texts_frame(spark, texts).withColumn("source", F.lit("a"))
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert [got[i] for i in range(341)] == [text.removesuffix("\nFollow us") for text in texts]


def test_sentences_that_a_few_pages_of_a_small_site_share_stay(spark):
    for pages in (7, 9, 50):
        texts = [f"Menu\nown text {i}" + "\nAn ordinary sentence." * (i < 3) for i in range(pages)]
        docs = texts_frame(spark, texts).withColumn("source", F.lit("a"))
        got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
        assert [got[i] for i in range(pages)] == [text.removeprefix("Menu\n") for text in texts]


def test_archives_read_back_with_revisits_in_global_order(spark, tmp_path):
    long = "é" * 600
    html = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "WARC/1.1\r\n\r\n" * 90, 7: long}
    rows = [(i, f"http://www.b{i % 3}.example/P?q={i}\n" if i != 5 else None, x, f"2026-01-0{9 - i}T00:00:00Z") for i, x in html.items()]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, captured_at string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"), 2)
    got = warc.capture_index(spark, str(tmp_path / "w")).collect()
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)
    for r in got:
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if r.page_id in (1, 2) else ("response", None))
    assert sorted(r.page_id for r in got) == sorted(html)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for k in range(9):
        runs = [sorted(((str(rng.randint(0, 9)), "t", rng.randint(0, 50)) for _ in range(rng.randint(0, 12))),
                       key=warc.entry_order) for _ in range(k)]
        assert list(warc.merged(runs)) == sorted((x for run in runs for x in run), key=warc.entry_order)


def test_runs_merge_across_arrow_batches():
    runs = [[(f"k{i % 50:02}{name}", "t", i, None, "response", None, 0, "", name, i) for i in range(n)]
            for name, n in (("a", 300), ("b", 1), ("c", 130))]
    runs = [sorted(run, key=warc.entry_order) for run in runs]
    rows = [entry for run in runs for entry in run]
    batches = [warc.entry_batch(rows[at:at + 70]) for at in range(0, len(rows), 70)]
    got = [row for batch in warc.merge_runs(iter(batches)) for row in warc.entries([batch])]
    assert got == sorted(rows, key=warc.entry_order)
    assert list(warc.merge_runs(iter([]))) == []


def test_no_pages_give_an_empty_index_and_cut_archives_an_error(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string, captured_at string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.capture_index(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(ValueError, match="within the head"):
        list(warc.records(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n")))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    plain, bad = [f"word{i}" for i in range(300)], ["grimbold", "snarkish", "vilethu", "vilethem"]  # invented insults
    rows = []
    for i in range(900):
        words, toxic = rng.choices(plain, k=rng.randint(1, 200)), int(i % 6 == 0)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words) + 1), rng.choice(bad))
        rows.append((i, " ".join(words), "en", toxic))
    data = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.train(data.where("doc_id < 600"))
    scores = data.where("doc_id >= 600").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == r.toxic for r in scores]) > 0.97
    odd = texts_frame(spark, [None, "", "grimbold", "x " * 50_000 + "snarkish grimbold"])
    low, empty, _, high = [r.s for r in odd.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]
    assert low == empty < 0.3 <= high <= 1
    assert toxicity.drop_toxic(data, model).count() < 780
    assert toxicity.train(data.where("false")).thresholds == {}


def test_toxic_words_may_stand_apart(spark, tmp_path):
    """Two words that are bad only together, with unknown ones between them, through the registered job."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(1500):
        bad = rng.random() < 0.3
        pair = ["grimbold", "snarkish"] if bad else [rng.choice(["grimbold", "snarkish"])] * 2  # invented insults
        noise = [f"noise{rng.randrange(10**9)}" for _ in range(rng.randint(2, 30))]
        rows.append((i, " ".join([*noise, pair[0], *noise[:rng.randint(0, 4)], pair[1], *noise]), "en", True))
        labels.append((i, int(bad), "x"))
    # further columns whose names are also in the other table or the result
    spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic boolean").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, lang string").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    truth = {i: bad for i, bad, _ in labels}
    assert np.mean([r.predicted == truth[r.doc_id] for r in found]) > 0.9
    assert len(found) == sum(zlib.crc32(str(i).encode()) % 4 == 2 for i in truth)


def test_leaks_are_found_if_reworded_and_only_then(spark):
    rng = random.Random(7)
    vocabulary = ["the", "of", "and"] * 60 + ["".join(rng.choices("abcdefghijk", k=7)) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(16, 55))) for _ in range(40)]
    texts, want = [], set()
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randint(0, 500))
        if i % 5 == 0:
            item = items[i // 5 % 40].split()
            item[3] = "reworded"
            at = rng.randrange(len(words) + 1)
            words[at:at] = item
            want.add((i, i // 5 % 40))
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "a b")], "item_id int, text string")
    got = decontamination.find_leaks(texts_frame(spark, texts + [None, ""]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert decontamination.drop_leaking(texts_frame(spark, texts), benchmark).count() == 240
    assert decontamination.find_leaks(texts_frame(spark, texts), benchmark.where("false")).collect() == []


def test_leaks_of_a_large_benchmark_are_found(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "and"] * 60 + ["".join(rng.choices("abcdefghijk", k=7)) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(16, 55))) for _ in range(2000)]
    texts = []
    for i, item in enumerate(items):
        words, copy = rng.choices(vocabulary, k=200), item.split()
        if i % 2:
            copy[3] = "reworded"
        at = rng.randrange(len(words) + 1)
        words[at:at] = copy
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    got = decontamination.find_leaks(texts_frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(2000)}


def test_exact_copies_are_found_for_items_and_documents_of_any_length(spark):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(20000)])

    def prose(n):  # made-up words; a few of them are very frequent
        return " ".join(words[np.minimum(rng.zipf(1.3, n) - 1, 19999)])

    items = [prose(n) for n in (5, 7, 12, 30, 120, 400, 1000) for _ in range(6)]
    texts = []
    for length in (100, 3000, 40000):
        for item in items:
            before = int(rng.integers(length))
            texts.append(f"{prose(before)} {item} {prose(length - before)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(texts_frame(spark, texts), benchmark).collect()}
    assert {(i, i % len(items)) for i in range(len(texts))} <= got
    plain = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if f" {item} " in f" {text} "}
    assert {(d, i) for d, i in got if i < 12} == {(d, i) for d, i in plain if i < 12}
