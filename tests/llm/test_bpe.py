import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbside.llm.bpe import Coder, chunk_ends, encode_documents


def made_up_texts():
    """Random characters with many joins, odd white space, contractions and special tokens."""
    r = random.Random(3)
    parts = ["the", "Straße", "don't", "it'S", "é", "É", "日本語", "12345", "a_b--c", "<|endoftext|>", "ΟΔΟΣ", " ", " ",
             " ", "  ", "\n", "\t", "!", "\x1c", "\x85", "🙂", "'", "ll", "ing", "́", "İ", "\x00", "I\u0307", "H\u0331", "END", "<|ENDOFTEXT|>",
             "stop. ", "A, ", "...", ".\n", "€. "]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 900))) for _ in range(80)]
    texts += ["".join(r.choice(parts).replace("<|", "") for _ in range(300)) for _ in range(60)]
    return ["", None, " ", "x" * 30_000, "no end" * 900, *texts, *texts[:5]]


def test_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = encode_documents(docs, path, carry=["ids"]).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_tokenizers_that_keep_case(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    path = tmp_path / "cased.json"
    path.write_text(json.dumps(definition | {"normalizer": None}))
    plain = Tokenizer.from_file(str(path))
    texts = ["The Tea, A cup.", "STOP. now", "a, b", "é É. x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_documents(docs, str(path)).collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)
    path.write_text(json.dumps(definition | {"decoder": {"type": "Fuse"}}))
    with pytest.raises(ValueError, match="decoder"):
        encode_documents(docs, str(path))


def test_small_chunks_and_caches_change_nothing():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder = Coder(file.read(), most_words=50, most_chunks=5)
    for text in filter(None, made_up_texts()):
        data = np.frombuffer(text.encode(), np.uint8)
        ends = [0, *chunk_ends(data, np.array([0, len(data)]), mean=7).tolist()]
        (ids,) = coder.encode([[data[a:b].tobytes() for a, b in zip(ends, ends[1:])]])
        assert np.frombuffer(ids, "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids
