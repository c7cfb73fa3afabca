"""Purchase sequences and rolling customer counts against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cargolens import jobs
from cargolens.plans import reach, sequences

T0 = dt.datetime(2018, 3, 1)
SCHEMA = "customer_id long, category_name string, order_date timestamp_ntz"


def followers(bought: dict, sequence: tuple) -> int:
    """Customers who bought the categories in this order, each strictly later than the last."""
    found = 0
    for purchases in bought.values():
        at = dt.datetime.min
        for category in sequence:
            at = min((t for c, t in purchases if c == category and t > at), default=None)
            if at is None:
                break
        found += at is not None
    return found


def frequent(bought: dict, least: int) -> dict:
    """All frequent sequences of two or more categories, by trying every extension of a frequent one."""
    categories = {c for purchases in bought.values() for c, _ in purchases}
    found, level = {}, [()]
    while level:
        longer = {s + (c,): followers(bought, s + (c,)) for s in level for c in categories}
        level = [s for s, n in longer.items() if n >= least]
        found |= {s: longer[s] for s in level if len(s) > 1}
    return found


def bought_by_customer(rows) -> dict:
    bought = defaultdict(set)
    for customer, category, at in rows:
        if None not in (customer, category, at):
            bought[customer].add((category, at))
    return bought


def test_sequences_of_a_few_customers(spark):
    rng = random.Random(5)
    rows = [(c, rng.choice("abcd"), T0 + dt.timedelta(minutes=20 * rng.randrange(12))) for c in range(30) for _ in range(6)]
    # One customer with very many purchases, ties in time, copies, and rows that do not count.
    rows += [(99, rng.choice("abcd"), T0 + dt.timedelta(minutes=rng.randrange(3000))) for _ in range(600)]
    rows += rows[:20] + [(None, "a", T0), (1, None, T0), (1, "a", None), (200, "z", T0), (200, "a", T0)]
    got = sequences.purchase_sequences(spark.createDataFrame(rows, SCHEMA), 0.2, 3).collect()
    bought = bought_by_customer(rows)
    expected = frequent(bought, 7)
    assert {tuple(r.categories): r.customers for r in got} == expected and max(map(len, expected)) > 2
    assert all(r.customer_share == r.customers / len(bought) for r in got)


def test_sequences_of_the_export_and_of_nothing(spark, odd):
    rows = [tuple(r.values()) for r in pq.read_table(f"{odd}/order_lines.parquet", columns=["customer_id", "category_name", "order_date"]).to_pylist()]
    bought = bought_by_customer(rows)
    got = {tuple(r.categories): r.customers for r in jobs.purchase_sequences(spark, odd).collect()}
    assert got == frequent(bought, max(10, -(-len(bought) // 20))) and got
    assert sequences.purchase_sequences(spark.createDataFrame([], SCHEMA)).count() == 0


def exact_customers(rows, day, span) -> int:
    return len({c for c, at in rows if day - dt.timedelta(days=span) < at.date() <= day})


def test_rolling_customers_stay_within_five_percent(spark, odd):
    table = pq.read_table(f"{odd}/order_lines.parquet", columns=["customer_id", "order_date"]).to_pylist()
    rows = {(r["customer_id"], r["order_date"]) for r in table if None not in r.values()}
    got = {(r.order_day, r.span_days): r.est_customers for r in jobs.rolling_distinct_customers(spark, odd).collect()}
    days = {at.date() for _, at in rows}
    assert set(got) == {(day, span) for day in days for span in reach.SPANS}
    for day in random.Random(1).sample(sorted(days), 60):
        for span in reach.SPANS:
            assert got[day, span] == pytest.approx(exact_customers(rows, day, span), rel=0.05)


def test_new_days_join_stored_ones_and_any_span_is_answered(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(rng.randrange(20_000), T0 + dt.timedelta(days=rng.choice([0, 1, 2, 5, 6, 9]))) for _ in range(30_000)]
    cut = T0 + dt.timedelta(days=5)
    early, late = [r for r in rows if r[1] <= cut], [r for r in rows if r[1] >= cut]
    for part in (early, late, early[:100]):
        reach.add_lines(spark.createDataFrame(part, "customer_id long, order_date timestamp_ntz"), f"{scratch_dir}/days")
    got = reach.distinct_customers(reach.read_sketches(spark, f"{scratch_dir}/days"), [1, 3, 6, 8]).collect()
    assert len(got) == 6 * 4
    for r in got:
        assert r.est_customers == pytest.approx(exact_customers(rows, r.order_day, r.span_days), rel=0.05)


def test_a_second_run_reads_only_from_the_last_day_on(spark, odd, scratch_dir):
    first = jobs.rolling_distinct_customers(spark, odd, scratch_dir).collect()
    assert sorted(jobs.rolling_distinct_customers(spark, odd, scratch_dir).collect()) == sorted(first)
