import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from curbside.llm.spelling_variants import spelling_variants
from curbside.llm.spelling_words import continued_crc32, word_counts


def plain_counts(rows, every=31):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if mark % every == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            counts[run] += len(run) >= 7
    return {w: n for w, n in counts.items() if n >= 2}


def plain_variants(counts, times=10):
    """Near words by wildcards: two words agree once a letter is taken out of one or both."""
    holes, near = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            holes[word[:i], word[i + 1 :]].add(word)
    for (front, back), words in holes.items():
        for word in words:
            near[word] |= words - {word}
            if front + back in counts:
                near[word].add(front + back)
                near[front + back].add(word)
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_documents():
    """Syllables in random order, so that many words share their letters; a few words are very frequent."""
    r = random.Random(8)
    parts = ["an", "na", "er", "re", "E", "é", "É", "ö", "t", "×", "sch"]
    vocabulary = ["".join(r.choice(parts) for _ in range(r.randint(4, 6))) for _ in range(1500)]
    texts = [None, "", " 12 _", "z" * 4_000, "z" * 4_000, "z" * 3_999]
    texts += [" ".join(r.choice(vocabulary[: 4 ** r.randint(1, 6)]) for _ in range(400)) + "ŋ日" for _ in range(60)]
    # From form to form: each of these words is ten times as frequent as the one before.
    texts += ["chainnned " * 9 + "chainned " * (i % 3 == 0) + "chained" * (i % 30 == 0) for i in range(90)]
    return [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[8])]


def as_text(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_plain_search(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, word int")
    want = plain_variants(plain_counts(rows))
    assert sum(v[0] is not None for v in want.values()) > 20
    assert any(v[0] not in (None, v[1]) for v in want.values())
    words = word_counts(docs)
    assert as_text(spelling_variants(words).collect()) == want
    # Many small cells, shaped by few words, change nothing.
    assert as_text(spelling_variants(words, cell_words=40, sample=300).collect()) == want


def test_nothing_planted_and_empty_table(spark):
    docs = spark.createDataFrame([("a", "Planted planted"), ("b", "planteds Plänted")], "name string, body string")
    counts = word_counts(docs, every=0, least=1, doc_id="name", text="body")
    got = as_text(spelling_variants(counts, times=2).collect())
    assert got == {"planted": (None, "planted", 2, 2, None), "planteds": ("planted", "planted", 1, 1, 2),
                   "plänted": ("planted", "planted", 1, 1, 2)}
    assert spelling_variants(word_counts(docs.limit(0), doc_id="name", text="body")).count() == 0


def test_continued_checksum():
    data = np.frombuffer(b"letters of any length" * 9, np.uint8)
    starts, ends = np.array([0, 3, 5, 7]), np.array([0, 4, 20, 180])
    got = continued_crc32(data, starts, ends, np.full(4, zlib.crc32(b"12:"), np.uint32))
    assert got.tolist() == [zlib.crc32(b"12:" + data.tobytes()[a:b]) for a, b in zip(starts, ends)]
