import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.llm import language_model
from curbside.llm.language_model import document_likelihoods, score_texts, train_language_model
from curbside.llm.maxent import CLASSES, Tokens, Trainer, class_log_probabilities, new_weights
from curbside.session import ensure_checkpoint_dir


def token_list(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split() + [None]


def test_base_scores_equal_plain_counting(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    out = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(t for i, text in docs.items() if i not in out for t in token_list(text))
    size = sum(counts.values())
    rows = document_likelihoods(spark, root).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        tokens = token_list(docs[r.doc_id])
        want = sum(math.log10((counts[t] + 0.5) / (size + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in out, len(tokens), size)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(want, rel=1e-9)


def test_model_beats_the_base_on_held_out_texts(spark, data_dir):
    got = document_likelihoods(spark, f"{data_dir}/sf0.01").where("held_out").agg(
        F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (got[1] - got[0]) / got[2] > 0.1


def test_class_probabilities_sum_to_one():
    tokens = Tokens(pa.array(["a bc de " * 20, None, "x"]))
    trainer = Trainer(new_weights())
    for _ in range(5):
        trainer.learn(tokens)
    assert np.diff(tokens.first).tolist() == [61, 1, 2]
    total = sum(np.exp(class_log_probabilities(trainer.weights, tokens.features(), np.full(64, kind)))
                for kind in range(CLASSES))
    assert np.allclose(total, 1, atol=1e-4)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 4)
    rows = [(1, "A b"), (1, "A b"), (None, None), (2, ""), (3, "never b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(1))
    model = train_language_model(docs.where("doc_id < 3"))
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in score_texts(docs, model).collect())
    size = 7 + 0.5 * 4
    one = lambda *counts: round(sum(math.log10((c + 0.5) / size) for c in counts), 6)
    assert got == [(0, 1, 1, one(3)), (1, 3, 3, one(2, 2, 3)), (1, 3, 3, one(2, 2, 3)), (2, 1, 1, one(3)), (3, 3, 2, one(0, 2, 3))]
    assert score_texts(docs.limit(0), model).count() == 0
    untrained = train_language_model(docs.limit(0))
    assert score_texts(docs, untrained).where("n_known = 0").count() == len(rows)


def test_context_tells_words_of_one_class_apart(spark):
    # Made-up texts: all words end alike, and each is always followed by the same one.
    words = [f"{a}{b}{c}ing" for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmn"]
    texts = [" ".join(words[(i + k) % 500] for k in range(500)) for i in range(0, 500, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, " ".join(words[7:57])), (2, " ".join(words[57:7:-1]))], "doc_id long, text string")
    for frequent in (language_model.FREQUENT, 4):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(language_model, "FREQUENT", frequent)
            got = {r.doc_id: r.score / r.n_tokens for r in score_texts(asked, train_language_model(docs)).collect()}
        assert got[1] > got[2] + 0.5


@pytest.mark.parametrize("frequent", [language_model.FREQUENT, 4])
def test_scores_equal_plain_counting_of_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = ["a b a c", "b a", "c b b", "a b", ""]
    model = train_language_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    followed = Counter(pair for t in texts for pair in zip([None, *token_list(t)], token_list(t)))
    counts = Counter(t for text in texts for t in token_list(text))
    asked = ["a b c", "c never a", "", "b b"]
    got = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    for row in got:
        words = token_list(asked[row.doc_id])
        tokens = Tokens(pa.array([asked[row.doc_id]]))
        classes = np.exp(class_log_probabilities(model.weights, tokens.features(), tokens.kind))
        want = 0
        for before, word, kind, share in zip([None, *words], words, tokens.kind, classes):
            size = max(model.tokens[kind] + 0.5 * (model.words[kind] + 1), 1)
            start = share * (counts[word] + 0.5) / size
            want += math.log10((followed[before, word] + language_model.PRIOR * start) / (counts[before] + language_model.PRIOR))
        assert row.score == pytest.approx(want, rel=1e-6)


def test_scoring_stores_no_copy_of_its_tokens(spark):
    texts = [" ".join(f"w{(i * k) % 997}" for k in range(300)) for i in range(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = lambda: sum(f.stat().st_size for f in Path(ensure_checkpoint_dir(spark)).rglob("*.parquet"))
    model = train_language_model(docs)
    before = stored()
    assert score_texts(docs, model).count() == len(texts)
    assert stored() == before


@pytest.mark.parametrize("frequent", [language_model.FREQUENT, 4])
def test_marked_training_rows_count_like_texts_read_again(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = [(1, "a b a c"), (2, "b a"), (2, "b a"), (3, None), (4, "c b new"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_language_model(docs.where("doc_id < 4"))
    result = lambda **how: sorted(
        (r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 9), round(r.score, 9))
        for r in score_texts(docs, model, **how).collect())
    assert result(trained=F.col("doc_id") < 4) == result()
