from decimal import ROUND_DOWN, Decimal

from curbside.functions.numeric import truncated_percent, truncated_quotient


def test_ratios_of_small_and_huge_amounts_are_exact(spark):
    """Amounts on both sides of the size up to which ratios are taken between longs."""
    amounts = ["0.01", "-3.3333", "7", "9999999999.9999", "-10000000000", "123456789012345678.9012"]
    pairs = [(Decimal(a), Decimal(b)) for a in amounts for b in amounts] + [(Decimal(1), Decimal(0)), (None, Decimal(1))]
    df = spark.createDataFrame([p for p in pairs if p[0] is None or not p[1] or abs(p[0] / p[1]) < 10**13], "a decimal(22,4), b decimal(22,4)")
    got = df.select("a", "b", truncated_quotient(df.a, df.b, 2).alias("q"), truncated_percent(df.a, df.b, 4, 4).alias("p")).collect()
    cut = lambda r, places: (r.a / r.b).quantize(Decimal(1).scaleb(-places), ROUND_DOWN)
    assert len(got) > 25
    for r in got:
        assert r.q == (None if r.a is None or not r.b else cut(r, 2))
        assert r.p == (0 if r.b <= 0 else None if r.a is None else cut(r, 4) * 100)
