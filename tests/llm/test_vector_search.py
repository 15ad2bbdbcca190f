import math
import random

import pytest
from pyspark.sql import functions as F

from curbside.llm.vector_search import top_k


def brute_force(rows, asks, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {i: v for i, v in usable if asks(i)}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 7, "pivots": 5, "queries_together": 9}, {"most_blocks": 2, "first_blocks": 1}])
def test_equals_brute_force(spark, blocks):
    r = random.Random(6)
    rows = [(i, [r.choice([-1.0, -0.5, 0.25, 0.1]) + (i % 4) for _ in range(4)]) for i in range(150)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (203, [float("inf")] * 4),
             (None, [9.0] * 4), (204, [1.0]), (7, rows[7][1]), (10, rows[10][1]), (205, []), (210, [-3.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = top_k(df, F.col("vec_id") % 10 == 0, **blocks).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_huge_components_few_rows_and_empty_table(spark):
    rows = [(0, [2.0**20, 1.0]), (1, [2.0**20, -1.0]), (2, [-(2.0**20), 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k(df, F.col("vec_id") == 0).collect())) == brute_force(rows, lambda i: i == 0, 5)
    assert top_k(df.limit(0), F.lit(True)).count() == 0
    assert top_k(df.limit(1), F.lit(True)).count() == 0
