import numpy as np
from pyspark.sql import functions as F

from curbside.llm.quality import (
    document_quality, dual_coordinate_descent, present, score_quality, train_quality_model,
)


def test_dual_coordinate_descent_reaches_the_optimum():
    r = np.random.default_rng(1)
    x = r.standard_normal((40, 3))
    sign = np.where(x @ [1, -2, 0.5] + 0.3 * r.standard_normal(40) > 0, 1, -1)
    cost = np.full(40, 0.7)
    loss = lambda w: 0.5 * w @ w + (cost * np.maximum(0, 1 - sign * (x @ w))).sum()
    best = dual_coordinate_descent([(np.arange(3), row) for row in x], sign, 3, cost, epochs=500)
    for _ in range(300):
        assert loss(best) <= loss(best + 0.05 * r.standard_normal(3)) + 1e-3


def test_features_of_long_texts_equal_those_of_their_parts():
    r = np.random.default_rng(2)
    data = r.integers(0, 256, (1 << 20) + 500).astype(np.uint8)
    parts = present(data[: 1 << 19]) | present(data[(1 << 19) - 2 :])
    assert (present(data) == parts).all()
    assert present(data[:0]).sum() == 0 and present(data[:1]).sum() == 1


def test_held_out_ranking(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = got.where("held_out").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[a > b for b in bad] for a in good]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.88


def test_odd_rows(spark):
    rows = [(i, ("calm words " if i % 2 else "@@## !! ") * (1 + i % 5)) for i in range(60)] + [(90, None), (91, ""), (None, "calm"), (1, "calm words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1), (5, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    got = score_quality(docs, model, carry=["score"]).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert min(r.score for r in got if "calm" in (r.text or "")) > max(r.score for r in got if "@" in (r.text or ""))
    assert len({r.score for r in got if not r.text}) == 1
    untrained = train_quality_model(docs, labels.limit(0))
    assert score_quality(docs.limit(0), untrained).count() == 0
    assert score_quality(docs, untrained).count() == len(rows)
