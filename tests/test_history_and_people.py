"""History, people, funnel and profile jobs against plain loops over the smallest tables."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from curbside.functions.keys import LOAD_TS
from curbside.plans import check_jobs, insight_jobs
from curbside.plans.models import Warehouse

last = lambda v: (v is None, v if v is not None else 0)


@pytest.fixture(scope="module")
def orders(spark, small_root):
    return Warehouse.from_folder(spark, small_root).current_headers.collect()


@pytest.fixture(scope="module")
def members(spark, small_root):
    return insight_jobs._members(Warehouse.from_folder(spark, small_root)).collect()


def by_load(rows, key, columns):
    """Per id, its loads in order, each with the smallest of its rows."""
    found = defaultdict(dict)
    for r in sorted(rows, key=lambda r: tuple(last(r[c]) for c in columns)):
        if r[key] is not None:
            found[r[key]].setdefault(r[LOAD_TS], r)
    return {k: sorted(v.items()) for k, v in found.items()}


def test_versions(spark, small_root):
    want = set()
    for name, key in insight_jobs.TRACKED.items():
        feed = {"menu_item": "raw_menu", "customer": "raw_customer_loyalty"}.get(name, f"raw_{name}")
        df = spark.read.parquet(f"{small_root}/{feed}.parquet")
        columns = [c for c in df.columns if c not in (key, LOAD_TS)]
        for i, loads in by_load(df.collect(), key, columns).items():
            found, before = [], None
            for at, row in loads:
                changed = [] if before is None else sorted(c for c in columns if row[c] != before[c])
                if before is None or changed:
                    found.append((at, ", ".join(changed)))
                before = row
            ends = [at for at, _ in found[1:]] + [None]
            want |= {(name, i, n + 1, at, end, end is None, changed) for n, ((at, changed), end) in enumerate(zip(found, ends))}
    got = insight_jobs.track_dimension_history(spark, small_root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(version > 1 for _, _, version, *_ in want)


def test_price_periods(spark, small_root, orders):
    time = {r.order_id: r.order_timestamp for r in orders}
    sold = defaultdict(list)
    for r in Warehouse.from_folder(spark, small_root).valid_lines.collect():
        if r.order_id in time:
            sold[r.menu_item_id].append((time[r.order_id], r.quantity))
    prices = [r for r in spark.read.parquet(f"{small_root}/menu_price_archive.parquet").collect() if r.sale_price_usd is not None]
    want = set()
    for item, loads in by_load(prices, "menu_item_id", ["sale_price_usd"]).items():
        starts = [(at, r.sale_price_usd) for n, (at, r) in enumerate(loads) if not n or loads[n - 1][1].sale_price_usd != r.sale_price_usd]
        for n, (at, price) in enumerate(starts):
            end = starts[n + 1][0] if n + 1 < len(starts) else None
            units = sum(q for t, q in sold[item] if at <= t and (end is None or t < end))
            want.add((item, at, end, price, starts[n - 1][1] if n else None, units))
    got = insight_jobs.menu_item_price_changes(spark, small_root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_funnel(spark, small_root, orders, members):
    bought = defaultdict(list)
    for r in orders:
        bought[r.customer_id].append(r.order_timestamp)
    days = defaultdict(lambda: defaultdict(list))
    for m in members:
        if m.sign_up_date and m.sign_up_date <= dt.date(2024, 7, 1):
            month = days[m.sign_up_date.replace(day=1)]
            month[0].append(0)
            later = sorted(t for t in bought[m.customer_id] if t.date() >= m.sign_up_date)
            for step, t in enumerate(later[:5]):
                month[step + 1].append((t.date() - m.sign_up_date).days)
    got = {(r.signup_month, r.step): r for r in insight_jobs.loyalty_signup_funnel(spark, small_root).collect()}
    assert set(got) == {(m, s) for m in days for s in range(6)}
    for (month, step), r in got.items():
        own, before = days[month][step], days[month][step - 1] if step else []
        assert (r.members, r.median_days) == (len(own), median(own) if own else None)
        assert r.share_of_signups == pytest.approx(len(own) / len(days[month][0]))
        assert r.step_conversion == (pytest.approx(len(own) / len(before)) if before else None)


def test_merged_people(spark, small_root, orders, members):
    person = {r.customer_id: r.identity_id for r in insight_jobs.customer_identity_resolution(spark, small_root).collect()}
    records = defaultdict(list)
    for m in sorted(members, key=lambda m: (m[LOAD_TS], -m.customer_id), reverse=True):
        records[person[m.customer_id]].append(m)
    total = Counter(person.get(r.customer_id) for r in orders)
    got = {r.identity_id: r for r in insight_jobs.merge_member_records(spark, small_root).collect()}
    assert set(got) == set(records)
    for i, r in got.items():
        for c in ("email", "phone_number", "birthday_date", "city_name", "country_name"):
            assert r[c] == next((m[c] for m in records[i] if m[c] is not None and str(m[c]).strip()), None)
        assert r.customer_name == next((m.customer_name for m in records[i] if m.has_complete_name), None)
        assert (r.member_count, r.total_orders) == (len(records[i]), total[i])


def test_profile(spark, small_root):
    got = {(r.table_name, r.column_name): r for r in check_jobs.profile_raw_feeds(spark, small_root).collect()}
    for table in ("raw_menu", "raw_truck", "raw_order_header"):
        df = spark.read.parquet(f"{small_root}/{table}.parquet")
        rows = df.collect()
        for c, kind in df.dtypes:
            r, values = got[table, c], Counter(x[c] for x in rows if x[c] is not None)
            order = (lambda v: v.encode()) if kind == "string" else (lambda v: v)
            top = min(values, key=lambda v: (-values[v], order(v)), default=None)
            show = lambda v: None if v is None else str(v)
            assert (r.row_count, r.null_count, r.distinct_count) == (len(rows), len(rows) - sum(values.values()), len(values))
            assert r.blank_count == sum(n for v, n in values.items() if kind == "string" and not v.strip(" "))
            assert (r.min_value, r.max_value) == (show(min(values, key=order, default=None)), show(max(values, key=order, default=None)))
            assert (r.most_common_value, r.most_common_count) == (show(top), values[top] if values else 0)
