import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from curbside.llm.token_alignment import Aligner, align_documents, link_support


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def bytes_of(token):
    """Bytes of a byte-level token, from the printable characters that GPT-style vocabularies use."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in shown}
    for b in range(256):
        names.setdefault(b, chr(256 + len(names) - len(shown)))
    back = {c: b for b, c in names.items()}
    return bytes(back[c] for c in token)


def plain_alignment(texts, files):
    """Encode whole texts, compare all byte ranges, and count the rows of each pair."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rows = []
    for text in texts:
        spans = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes_of(first.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in ((i, second.id_to_piece(i)) for i in b)]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                spans = [[(i, sum(map(len, parts[:k])), sum(map(len, parts[: k + 1]))) for k, i in enumerate(ids)]
                         for ids, parts in ((a, a_bytes), (b, b_bytes))]
        a, b = spans or ([], [])
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                  for start, end in zip([0, *ends], ends)]
        links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
        rows.append((len(a), len(b), len(groups), links.total(), ";".join(groups), links))
    counts = Counter(pair for row in rows for pair in row[5])
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(top.get(i, 0), n)
    return [(*row[:5], sum(n for p, n in row[5].items() if counts[p] == top[p[0]]),
             sum(n * counts[p] for p, n in row[5].items())) for row in rows]


def made_up_texts():
    """Random joins of words, odd white space, special tokens and characters that a tokenizer may alter."""
    r = random.Random(5)
    parts = ["the", "The", "unbelievable", "Straße", "n't", "'s", " ", " ", " ", " ", "  ", "\n", "\t", "\r", "\x00", "\x1c",
             "\x85", "\xa0", "　", "é", "é", "ﬁ", "½", "日本", "🙂", "12345", "...", "<|endoftext|>", "<s>", "<0x41>", "ab-c"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "  ", "a", " a", "a ", "x▁y", "▁", "z" * 3000, *texts, *texts[:9]]


NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


def test_equals_plain_alignment(spark, files):
    texts = made_up_texts()
    want = plain_alignment(texts, files)
    assert sum(row[0] == 0 for row in want) < 20 and any(row[2] < min(row[:2]) for row in want)
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    aligned = align_documents(docs, *files, carry=["pairs"])
    # With few frequent pairs, most are joined; the results stay the same.
    for most in (500_000, 40, 1):
        got = link_support(aligned, most_pairs=most).orderBy("doc_id").collect()
        assert [tuple(r[c] for c in NUMBERS) for r in got] == want
        assert {r.carried.pairs for r in got} == {"p"}


def test_empty_table_and_full_memory(spark, files):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string").limit(0)
    assert link_support(align_documents(docs, *files)).count() == 0
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = Aligner(a.read(), b.read(), most_bytes=200)
    aligner.learn({"one", "two"})
    aligner.learn({"three"})
    assert list(aligner.number) == ["three"]
