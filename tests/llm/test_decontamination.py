import random
import re

import numpy as np

from curbside.llm.decontamination import contaminated, find_benchmark_text
from curbside.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(texts, items, window):
    out = []
    for text in texts:
        w, hit, found = word_list(text), set(), set()
        for item, body in items:
            b = word_list(body)
            for at in range(max(len(b) - window, 0) + 1 if b else 0):
                phrase = b[at : at + window]
                for i in range(len(w) - len(phrase) + 1):
                    if w[i : i + len(phrase)] == phrase:
                        hit.update(range(i, i + len(phrase)))
                        if item is not None:
                            found.add(str(item))
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_equals_brute_force(spark):
    r = random.Random(8)
    some = lambda n: " ".join(r.choice("a B c dé É f9 x-y [z]".split()) for _ in range(n))
    items = [(i, some(r.randint(4, 12))) for i in range(12)] + [(40, "rare Words"), (41, ""), (None, "lone"), (42, None)]
    texts = ["", None, "RARE  words!", "rare", "a lone b", "a" * 5000]
    texts += [some(r.randint(0, 30)) + " " + r.choice(items)[1].__str__() + "\n" + some(5) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(texts, items, 5)
    for block in (16_000_000, 60):
        got = find_benchmark_text(docs, bench, 5, block, carry=["items"]).orderBy("doc_id").collect()
        assert [(x.n_words, x.n_hit, x["items"]) for x in got] == want
    assert all(x.carried["items"] == "k" for x in got)
    for x in got:
        cut = b" ".join((x.text or "").encode()[s.start : s.end] for s in x.hits).decode()
        assert len(word_list(cut)) == x.n_hit


def test_verdict_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "p q " + "z " * 38), (1, "p q " + "z " * 38), (2, "p q " + "z " * 39)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "P q")], "item_id long, text string")
    got = find_benchmark_text(docs, bench).select("doc_id", contaminated().alias("bad")).collect()
    assert sorted(map(tuple, got)) == [(1, True), (1, True), (2, False)]
    assert find_benchmark_text(docs.limit(0), bench).count() == 0
    assert find_benchmark_text(docs, bench.limit(0)).where("n_hit = 0").count() == 3


def test_short_document_against_a_large_vocabulary(spark):
    # Made-up words; each item has words that no other holds.
    items = [(i, " ".join(f"w{i}x{k}" for k in range(6))) for i in range(700)]
    docs = spark.createDataFrame([(1, f"so {items[345][1]} ends")], "doc_id long, text string")
    got = find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert [(x.n_words, x.n_hit, x["items"]) for x in got] == [(8, 6, ["345"])]


def test_index_locates_all_occurrences():
    r = np.random.default_rng(1)
    text = r.integers(1, 4, 400)
    phrases = r.integers(1, 4, (30, 3))
    index = FMIndex(text)
    low, high = index.search(phrases, np.full(30, 3))
    for phrase, a, b in zip(phrases, low, high):
        want = [i for i in range(398) if (text[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b))) == want
