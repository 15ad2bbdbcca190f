from collections import Counter

from curbside.operators.anonymous_members import KNOWN, PUBLISHED, anonymous_members, release_rounds, round_report
from curbside.plans import insight_jobs


def expected(members, k):
    """Hide values step by step in plain lists."""
    held, released = [dict(m) for m in members], []
    for step in range(len(KNOWN) + 1):
        if step:
            held = [m | {KNOWN[step - 1]: "*"} for m in held]
        known = lambda m: tuple(m[c] for c in PUBLISHED)
        sizes = Counter(map(known, held))
        released += [(*known(m), m["segment"]) for m in held if sizes[known(m)] >= k]
        held = [m for m in held if sizes[known(m)] < k]
    return released, len(held)


def test_equals_plain_rounds(spark):
    # Made-up members, some without a city or country.
    members = [
        {"country_name": ["A", "B", None][n % 3 if n % 7 else 2], "city_name": [None, "x", "y", "z"][n * n % 4],
         "age_group": "old" if n % 5 else "young", "gender": "f" if n % 2 else "m", "segment": str(n % 3)}
        for n in range(70)] + [{"country_name": "C", "city_name": "q", "age_group": "old", "gender": "f", "segment": "1"}]
    frame = spark.createDataFrame(members, "country_name string, city_name string, age_group string, gender string, segment string")
    for k in (1, 4, 9, 100):
        rounds = release_rounds(frame, k)
        got = anonymous_members(frame, rounds, ["segment"])
        released, withheld = expected(members, k)
        assert got.columns == [*PUBLISHED, "segment"]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(released, key=str)
        report = {r["round"]: r.members for r in round_report(rounds).collect()}
        assert report.get(None, 0) == withheld and sum(report.values()) == len(members)
    assert release_rounds(frame.limit(0)).count() == 0


def test_nobody_stands_out(spark, small_root):
    rows = insight_jobs.publish_anonymous_members(spark, small_root, k=5)
    sizes = rows.groupBy(*PUBLISHED).count().collect()
    assert sizes and min(r["count"] for r in sizes) >= 5
