import numpy as np

from curbside.llm.language_id import (
    WIDTH, ByteNetwork, document_languages, identify_languages, train_language_network,
)
from pyspark.sql import functions as F


def test_backpropagation_matches_finite_differences():
    r = np.random.default_rng(0)
    net = ByteNetwork(["a", "b", "c"], size=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    codes, labels = r.integers(0, 256, (7, 5)), r.integers(0, 3, 5)

    def loss():
        p = net.position_probabilities(codes)
        return -np.log(p[:, np.arange(5), labels]).mean()

    for name, grad in net._gradients(codes, labels).items():
        w = net.weights[name]
        for at in {tuple(x) for x in np.argwhere(np.abs(grad) > 1e-4)[::9]}:
            w[at] += 1e-3
            up = loss()
            w[at] -= 2e-3
            down = loss()
            w[at] += 1e-3
            assert abs((up - down) / 2e-3 - grad[at]) < 2e-4 + 0.02 * abs(grad[at]), name


def test_documents_pool_all_positions():
    net = ByteNetwork(["a", "b"], size=4)
    texts = [b"", b"short", b"x" * WIDTH, bytes(range(200)) * 3]
    data = np.frombuffer(b"".join(texts), np.uint8)
    got = net.document_probabilities(data, np.cumsum([0, *map(len, texts)]))
    for text, p in zip(texts, got):
        total = np.zeros(2)
        for at in range(0, len(text), WIDTH):
            part = text[at : at + WIDTH]
            codes = np.frombuffer(part.ljust(WIDTH, b"\0"), np.uint8)[:, None]
            total += net.position_probabilities(codes)[: len(part), 0].sum(0)
        assert np.allclose(p, total / max(len(text), 1), atol=1e-5)


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right, n = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_odd_rows(spark):
    rows = [(1, "le la les " * 9, "fr"), (2, "the of and " * 9, "en"), (2, "the of and " * 9, "en"), (3, None, "en"),
            (4, "", None), (5, "12 34!", "en"), (None, "the the the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = train_language_network(docs, rounds=60)
    got = identify_languages(docs, net, carry=["lang"]).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [
        (0, "en"), (1, "fr"), (2, "en"), (2, "en"), (3, "und"), (4, "und"), (5, "und")]
    assert all(0 <= r.score <= 1 for r in got)
    empty = train_language_network(docs.limit(0))
    assert identify_languages(docs.limit(0), empty).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}
