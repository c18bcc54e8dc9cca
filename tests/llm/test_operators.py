"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from paygrid.llm import (
    containment, cuckoo, mixing, near_dedup, packing, pii, quality, token_files, toxicity, url_rules)
from paygrid.llm.encoding import Encoder, encoder, vocabulary_path
from paygrid.llm.words import WordTable, shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, size long, score string, bands int"
DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choices("abcdeghilmnorstu", k=DRAW.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, short, long, repeated and slightly changed texts."""
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One", 5: "a  b", 6: "a \n b",
                                   7: "naïve 漢字 😀 x<|endoftext|>", 8: prose(9000, 1)}
    for i in range(10, 90):
        rows[i] = prose(30 + 7 * (i % 9), i // 4)
        if i % 4 == 1:
            rows[i] += " " + prose(2, i)
        if i % 4 == 2:
            rows[i] = rows[i].replace(" ", "\t", 3)
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like the operators' own results must do no harm."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", -1, "x", 0)
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer(texts):
    path = vocabulary_path()
    some = [t or "" for t in texts.values()] + ["a b ", " a", "it's  so  x", "a.\nB c", "a <|endoftext|> b c"]
    plain = Tokenizer.from_file(path).encode_batch(some, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder(path).encode(some)] == [x.ids for x in plain]


def test_a_full_word_table_keeps_the_words_that_come_again(texts):
    filled: list[str] = []
    table = WordTable(filled.extend, lambda *_: None, most=100)
    for i in range(20):
        table.lookup(["common", *[f"rare-{i}-{j}" for j in range(30)]])
    assert filled.count("common") == 1 and len(table.index) < 150
    small = Encoder(vocabulary_path(), most_words=60)
    for text in [t or "" for t in texts.values()] * 2:
        plain = small.tokenizer.encode(text, add_special_tokens=False)
        assert [ids.tolist() for ids in small.encode([text])] == [plain.ids]


def test_cuckoo_filter_inserts_deletes_and_grows():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    index = cuckoo.CuckooFilter(buckets=2)
    for key in keys:
        assert index.find(key) == -1
        index.insert(key)
    assert all(index.delete(key) for key in keys[::2])
    assert not index.delete(keys[0])
    assert [index.find(key) >= 0 for key in keys] == [i % 2 == 1 for i in range(3000)]


def test_exact_groups(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids)) for ids in groups.values() for i in ids}
    got = cuckoo.exact_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == expected
    kept = cuckoo.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert cuckoo.exact_groups(empty).count() == 0


def test_a_row_delivered_twice_stays_once(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (3, "b", "x"), (3, "a", "x"), (4, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert sorted(map(tuple, cuckoo.drop_exact_copies(docs).collect())) == [
        (1, "a", "x"), (3, "b", "x"), (4, "c", "x")]


def test_index_takes_additions_and_removals(spark):
    def rows(*pairs):
        return cuckoo.text_digests(spark.createDataFrame(pairs, "doc_id long, text string"))

    first = cuckoo.update_index(rows((1, "a"), (2, "b"), (3, "a")))
    second = cuckoo.update_index(rows((5, "c"), (6, "b")), first, removed=rows((2, "b"), (3, "a"), (9, "z")))
    assert sorted((r["keep_id"], r["copies"]) for r in second.collect()) == [(1, 1), (5, 1), (6, 1)]


def test_superminhash_estimates_similarity():
    draw = np.random.default_rng(5)
    for shared in (0, 40, 400):
        values = draw.integers(1, 2**63, 1000 - shared, dtype=np.uint64)
        a, b = values[:500], values[500 - shared:1000 - shared]
        rows = near_dedup.superminhash([a, b, a[:3], a[:0]], 192)
        assert abs((rows[0] == rows[1]).mean() - shared / (1000 - shared)) < 0.12
        assert rows[2].max() < 192 << 32
        assert (rows[3] == np.iinfo(np.int64).max).all()


@pytest.mark.parametrize("width", [2, 5])
def test_near_groups_equal_brute_force(docs, texts, width):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or (
            {tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, own in sets.items():
            for b, other in sets.items():
                if own and 100 * len(own & other) >= 80 * len(own | other):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r for r in near_dedup.near_groups(docs, width).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_near_groups_of_nothing(empty):
    assert near_dedup.near_groups(empty).count() == 0


def test_packing_keeps_every_token(docs, texts, empty):
    pieces = packing.pack(packing.token_pieces(docs, vocabulary_path())).toPandas()
    ids = dict(zip(texts, encoder(vocabulary_path()).encode([t or "" for t in texts.values()])))
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(rows["ids"]) == np.append(ids[doc_id], 1).astype("<u4").tobytes()
    assert set(pieces["doc_id"]) == set(texts)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= packing.SEQUENCE_TOKENS
    assert packing.pack(packing.token_pieces(empty, vocabulary_path())).count() == 0


def test_token_files_round_trip(docs, texts, empty):
    files = token_files.write_token_files(docs, vocabulary_path(), file_tokens=3000)
    assert files.count() > 3
    ids = dict(zip(texts, encoder(vocabulary_path()).encode([t or "" for t in texts.values()])))
    start = 0
    for row in token_files.read_token_files(files).orderBy("doc_id").collect():
        own = np.append(ids[row["doc_id"]], 0).astype("<u4")
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(own), own.tobytes())
        start += len(own)
    assert token_files.write_token_files(empty, vocabulary_path()).count() == 0


def test_any_token_is_read_alone():
    ids = np.random.default_rng(2).choice([3, 255, 256, 70000, 1 << 31], 5000).astype(np.uint32)
    file = token_files.TokenFile(token_files.to_bytes(np.array([7]), [5000], ids))
    assert [file.token(i) for i in range(5000)] == ids.tolist()
    for start, end in ((0, 5000), (63, 64), (513, 4097), (100, 100)):
        assert file.tokens(start, end).tolist() == ids[start:end].tolist()


def test_mix_meets_targets(spark, empty):
    sizes = [1 + (i * 37) % 90 for i in range(900)]
    rows = [(i, " ".join(["w"] * n), None, None if i % 9 == 0 else "abc"[i % 3 % (1 + i % 4)])
            for i, n in enumerate(sizes)] + [(900, None, None, "a"), (901, " ", None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string, source string")
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(plan) == len(rows) and plan["copies"].max() <= 3
    taken = (plan["copies"] * plan["size"]).groupby(plan["source"].fillna("~")).sum()
    target = plan.groupby(plan["source"].fillna("~"))["target"].first()
    assert np.allclose(target.sum(), sum(sizes))
    assert (abs(taken - target) <= 45).all()
    assert mixing.mix(docs).count() == plan["copies"].sum()
    assert mixing.plan_mix(empty).count() == 0


def test_mix_goes_on_after_a_document_that_does_not_fit(spark):
    rows = [(i, " ".join(["w"] * (4000 if i % 40 == 0 else 20)), "ab"[i % 2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        plan = mixing.plan_mix(docs, seed=seed).join(docs.select("doc_id", "source"), "doc_id").toPandas()
        taken = (plan["copies"] * plan["size"]).groupby(plan["source"]).sum()
        assert (abs(taken - plan.groupby("source")["target"].first()) <= 20).all()


def test_toxicity_on_texts_not_learnt_from(spark, empty):
    insults = ["grubnik", "zlompish", "vrotter"]
    rows = []
    for i in range(400):
        words = prose(60, 1000 + i).split()
        if i % 4 == 0:
            words[5::20] = random.Random(i).choices(insults, k=len(words[5::20]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(400, None, None), (401, "", 0), (402, "grubnik", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.filter("doc_id % 3 = 0"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[:400] if i % 3]
    assert np.mean(right) > 0.97 and len(scores) == len(rows)
    assert scores[400] == scores[401] < 0.7
    assert toxicity.fit(docs, docs.filter("toxic = 0")) is None and toxicity.score(docs, None).count() == len(rows)
    more = docs.withColumn("score", lit("own column"))
    kept = toxicity.drop_toxic(more, model)
    assert kept.schema == more.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, score in scores.items() if score < 0.7}


def test_toxicity_counts_every_labelled_text(spark):
    """The curve needs few texts, but an insult known from a single text is learnt all the same."""
    insults, unknown = (["".join(random.Random(i).choices("kqvwxyz", k=9)) for i in range(a, a + 60)]
                        for a in (0, 60))
    rows = [(i, f"{prose(40, 3000 + i)} {insults[i // 2]} {insults[i // 2]}" if i % 2 else prose(42, 3000 + i),
             i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs, most=15)
    words = spark.createDataFrame([(toxicity.ALL, w) for w in insults + unknown], "part int, word string")
    ratios = {r["word"]: r["ratio"] for r in toxicity.word_ratios(words, model.ratios).collect()}
    assert min(ratios[w] for w in insults) > max(ratios[w] for w in unknown)


def test_words_of_texts_are_passed_on_before_they_pile_up(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 50)
    # Texts made up for the test.
    rows = [(" ".join(f"W{i * k % 61}" for k in range(20)), i % 2, i % 3 % 2) for i in range(2000)]
    docs = spark.createDataFrame(rows, "text string, half int, toxic int").coalesce(1)
    want = Counter((word, half, toxic) for text, half, toxic in rows for word in text.lower().split())
    pieces = toxicity._words_of(docs, ("half", "toxic"), Counter)
    assert pieces.count() > len(want)
    got = {(r["word"], half, toxic): r[f"{name}{half}"] for r in toxicity.count_words(docs).collect()
           for half in toxicity.HALVES for toxic, name in enumerate(toxicity.CLASSES)}
    assert {key: n for key, n in got.items() if n} == want
    assert sorted(map(tuple, toxicity.distinct_words(docs, "half").collect())) == sorted({key[:2] for key in want})


def test_toxic_words_may_reach_the_texts_in_several_passes(spark, monkeypatch):
    """A large vocabulary is sent in parts; scores and kept rows are those of a single pass."""
    insults = ["".join(random.Random(i).choices("kqvwxyz", k=9)) for i in range(30)]
    rows = [(i, f"{prose(50, 5000 + i)} {insults[i % 30]} {insults[i % 7]}" if i % 2 else prose(52, 5000 + i), i % 2)
            for i in range(120)] + [(120, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs)
    once = sorted(toxicity.score(docs, model).collect())
    kept = sorted(r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect())
    monkeypatch.setattr(toxicity, "WORDS_SENT", 20)
    assert sorted(toxicity.score(docs, model).collect()) == once and len(once) == len(rows)
    again = toxicity.drop_toxic(docs, model)
    assert again.schema == docs.schema and sorted(r["doc_id"] for r in again.collect()) == kept


def test_quality_leans_on_the_site_where_the_text_is_silent(spark):
    rows = [(i, prose(50, i) if i % 2 else "## " * 40, f"host{i % 2}", "p", i % 2) for i in range(200)]
    rows += [(200, None, None, None, None), (201, "## " * 40, "host1", "p", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int")
    found = {r["doc_id"]: r for r in quality.score(docs, quality.fit(docs, docs), "host", "path").collect()}
    assert all((found[i]["score"] >= 0.5) == bool(i % 2) for i in range(200)) and len(found) == len(rows)
    assert found[201]["site_score"] > 0.9 > 0.1 > found[0]["site_score"]


def test_personal_data(docs, texts):
    text = ("Write to ann.lee@mail.example.com, 10.1.2.3 or 999.1.1.1; call +1 (555) 555-0100. "
            "Card 4111 1111 1111 1111, not 4111 1111 1111 1112.")
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.base_spans(text)]
    assert found == [("email", "ann.lee@mail.example.com"), ("ip", "10.1.2.3"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    samples = []
    for i in range(240):
        number = f"({200 + i}) 555-{1000 + i}"
        samples.append(f"{prose(25, i)} +1 {number} {prose(20, i + 1)} a{i}@b{i}.example.com {prose(9, i)}")
    tagger = pii.Tagger.fit(*pii.training_windows([(t, pii.base_spans(t)) for t in samples[:200]]),
                            kinds=5, rounds=200)
    hits = 0
    for text, spans in zip(samples[200:], pii.tagged_spans(samples[200:], tagger)):
        hits += all(any(s[0] == k and s[1] < b and a < s[2] for s in spans) for k, a, b in pii.base_spans(text))
    assert hits >= 36
    assert {r["doc_id"] for r in pii.find(docs, tagger).collect()} == set(texts)


def test_personal_data_equals_plain_patterns():
    """Random texts of the characters that matter, against the four patterns as they stand."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    draw, seen = random.Random(4), set()
    for alphabet in ("ab.@_-%", "019.", "0123456789 -", "+12 ().-", "a1@.+ 2-_é\n"):
        for _ in range(1500):
            text = "".join(draw.choices(alphabet, k=draw.randint(0, 60)))
            expected = [(k, *m.span()) for k, kind in enumerate(pii.KINDS) for m in re.finditer(plain[kind], text)
                        if holds(kind, m[0])]
            assert pii.base_spans(text) == expected, text
            seen |= {k for k, *_ in expected}
    assert seen == {0, 1, 2, 3}


def test_personal_data_in_endless_runs():
    began = time.monotonic()
    for text in ("1" * 5000 + ".1.1.1", "0" * 5000 + "1.1.1.1", "7" * 1_000_000, "a@" + "b" * 1_000_000,
                 "a" * 1_000_000 + " c@d.ef", "@" * 1_000_000, "+1" + "(" * 1_000_000, "1." * 500_000):
        spans = pii.base_spans(text)
        assert all(kind < 2 for kind, *_ in spans)
    assert pii.base_spans("0" * 5000 + "1.1.1.1") == [(1, 0, 5007)]
    assert time.monotonic() - began < 30
    assert pii.apart([(0, 1, 3), (0, 5, 9), (0, 9, 10)], [(1, 3, 5), (2, 8, 9), (2, 4, 6)], 10) == [(0, 1, 3), (0, 9, 10)]


def test_urls_that_share_a_long_path(spark):
    """Forty parts that always occur together have a trillion combinations and say one thing."""
    path = "/".join(f"{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(40))
    urls = [f"http://h{i}.net/ads/{path}" for i in range(300)] + [f"http://h{i}.com/" for i in range(300)]
    urls += [f"http://z.org/ads/{path}", "http://z.org/ads", "http://z.org/other/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge(pages, [("allow", "com", "/"), ("block", "net", "/ads/")]).orderBy("page_id").collect()
    assert [r["verdict"] for r in got[-3:]] == ["block", "block", "allow"]


def test_url_verdicts(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("block", "net", "/ads/")]
    urls = [None, "no scheme", "HTTP://WWW.Example.COM/en/1?q=a#b", "http://a.com", "http://a.com/x",
            "http://notexample.com/en/", "http://x.net/ads/1", "http://x.org?y=/ads/"]
    urls += [f"http://h{i}.net/ads/{i}?track=1" for i in range(40)] + [f"http://h{i}.com/{i}" for i in range(40)]
    urls += ["http://z.org/ads/7?track=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_rules.judge(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [got[i]["host"] for i in range(4)] == ["", "", "www.example.com", "a.com"]
    assert [got[i]["path"] for i in (1, 2, 3, 4)] == ["", "/en/1", "", "/x"]
    assert [got[i]["rule"] for i in range(8)] == [None, None, "example.com/en/", None, "com/", "com/",
                                                  "net/ads/", None]
    assert got[len(urls) - 1]["verdict"] == "block"
    assert url_rules.judge(pages.filter("page_id < 0"), rules).count() == 0


def test_urls_are_judged_by_inner_labels_and_deep_paths(spark):
    urls = [f"http://m{i}.casino.s{i}.net/ads/" for i in range(30)]
    urls += [f"http://m{i}.net/ads/x/y/promo" for i in range(30)] + [f"http://h{i}.com/" for i in range(80)]
    urls += ["http://a.casino.b.org", "http://a.org/z/x/y/promo", "http://a.org/z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge(pages, [("allow", "com", "/"), ("block", "net", "/ads/")]).orderBy("page_id").collect()
    assert [r["verdict"] for r in got[-3:]] == ["block", "block", "allow"]


def test_fingerprints_merge_and_compare(texts):
    a, b = prose(3000, 50), prose(300, 51)
    whole, small = containment.fingerprints([a + " " + b, b])
    assert containment.contained_in(small, whole) > 0.95
    assert containment.likeness_of(whole, small) < 0.25
    merged = containment.merged(*containment.fingerprints([a, b]))
    assert containment.likeness_of(merged, whole) > 0.97
    some = [t or "" for t in texts.values()]
    assert all((len(f) > 0) == bool(t) for t, f in zip(some, containment.fingerprints(some)))
    alone = [containment.to_text(containment.fingerprints([t])[0]) for t in some]
    assert alone == [containment.to_text(f) for f in containment.fingerprints(some)]
    assert (containment.from_text(alone[-1]) == containment.fingerprints([some[-1]])[0]).all()


def test_shingles_of_odd_texts():
    sizes = [len(s) for s in shingle_sets(["", " ", "a", "a b", "a b a b", "A b a B"], 2)]
    assert sizes == [0, 0, 1, 1, 2, 2]


def test_vocabulary_comes_from_the_environment():
    assert vocabulary_path() == os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
