"""Reports without reference SQL, against counts made in plain Python."""

from __future__ import annotations

import statistics
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargolens import jobs
from cargolens.plans import approx, customers
from cargolens.sources.schema import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA, PERSONAL_COLUMNS

from helpers import same_rows


@pytest.fixture(scope="module")
def exported(odd) -> list[dict]:
    return pq.read_table(f"{odd}/order_lines.parquet").to_pylist()


@pytest.fixture(scope="module")
def lines(exported) -> list[dict]:
    return list({r["order_item_id"]: r for r in exported}.values())


def test_previews(spark, odd, exported):
    wide, whole = jobs.preview_columns(spark, odd), jobs.preview_rows(spark, odd)
    assert wide.count() == min(100, len(exported)) and whole.count() == min(5, len(exported))
    assert set(wide.columns) == set(whole.columns) == set(ORDER_LINE_COLUMNS)
    known = {r["order_item_id"] for r in exported}
    assert {r.order_item_id for r in wide.collect()} <= known


def test_identity_clusters(spark, odd, exported):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in exported:
        if r["customer_id"] is None:
            continue
        find(r["customer_id"])
        if r["customer_email"] is not None:
            parent[find(("mail", r["customer_email"].strip().casefold()))] = find(r["customer_id"])
        if r["customer_street"] is not None and r["customer_zipcode"] is not None:
            parent[find(("home", r["customer_street"], r["customer_zipcode"]))] = find(r["customer_id"])
    clusters = defaultdict(list)
    for node in list(parent):
        if isinstance(node, int):
            clusters[find(node)].append(node)
    expected = [(c, min(ids), len(ids)) for ids in clusters.values() for c in ids]
    assert sorted(map(tuple, jobs.customer_identity_clusters(spark, odd).collect())) == sorted(expected)


def test_emails_match_whatever_surrounds_them_and_however_they_are_spelled(spark):
    # Made-up addresses.
    mails = {5: "a@x.invalid", 4: "A@X.invalid\t", 9: "\u00a0straße@y.invalid\n", 7: "STRASSE@y.invalid", 1: "b@x.invalid", 2: " ", 3: None}
    rows = [(i, mail, None, None) for i, mail in mails.items()] + [(1, None, "Oak 1", "07"), (7, None, "Oak 1", "07"), (None, "b@x.invalid", None, None)]
    schema = "customer_id long, customer_email string, customer_street string, customer_zipcode string"
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.customer_identity_clusters(spark.createDataFrame(rows, schema)).collect()}
    assert got == {4: (4, 2), 5: (4, 2), 1: (1, 3), 7: (1, 3), 9: (1, 3), 2: (2, 1), 3: (3, 1)}


def test_text_key_variants(spark, odd, lines):
    counts = {c: Counter(r[c] for r in lines if r[c] is not None) for c in ("order_country", "category_name")}
    expected = set()
    for column, spellings in counts.items():
        groups = defaultdict(list)
        for text, n in spellings.items():
            groups[unicodedata.normalize("NFC", text).strip().casefold()].append((-n, text))
        for found in groups.values():
            if len(found) > 1:
                expected.add((column, len(found), -sum(n for n, _ in found), min(found)[1]))
    got = jobs.text_key_variants(spark, odd).collect()
    assert {(r.column_name, r.spellings, r.lines, r.most_common) for r in got} == expected


def test_quality_profile(spark, odd, exported):
    got = {r.column_name: r for r in jobs.data_quality_profile(spark, odd).collect()}
    assert set(got) == set(ORDER_LINE_COLUMNS)
    repeated = len(exported) - len({r["order_item_id"] for r in exported})
    for name, row in got.items():
        known = [r[name] for r in exported if r[name] is not None]
        assert (row.rows, row.null_count) == (len(exported), len(exported) - len(known)), name
        assert (row.distinct_count, row.repeated_rows) == (len(set(known)), repeated), name


def test_masked_copy(spark, odd):
    masked = jobs.mask_personal_columns(spark, odd)
    assert all(masked.where(F.col(c).isNotNull()).isEmpty() for c in PERSONAL_COLUMNS)
    once = spark.read.schema(ORDER_LINE_SCHEMA).parquet(f"{odd}/order_lines.parquet").distinct()
    same_rows(masked.drop(*PERSONAL_COLUMNS), once.drop(*PERSONAL_COLUMNS))


def test_approximate_customers(spark, odd, exported):
    customers, rows = defaultdict(set), Counter()
    for r in exported:
        if r["customer_id"] is not None and r["order_date"] is not None:
            key = (r["market"], f"{r['order_date']:%Y-%m}")
            customers[key].add(r["customer_id"])
            rows[key] += 1
    got = {(r.market, r.order_month): r for r in jobs.approx_monthly_distinct_customers(spark, odd).collect()}
    assert {key: r.lines for key, r in got.items()} == rows
    assert all(abs(r.est_customers - len(customers[key])) <= max(1, 0.05 * len(customers[key])) for key, r in got.items())


def test_approximate_quantiles(spark, odd, lines):
    days = defaultdict(list)
    for r in lines:
        if r["days_for_shipping_real"] is not None:
            days[r["shipping_mode"]].append(r["days_for_shipping_real"])
    got = {r.shipping_mode: r.p50_days for r in jobs.approx_delay_quantiles(spark, odd).collect()}
    assert {mode: got[mode] for mode in days} == {mode: statistics.median_low(found) for mode, found in days.items()}


def test_top_products(spark, odd, exported):
    counts = Counter(r["product_card_id"] for r in exported)
    best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:20]
    expected = [(rank, product, n) for rank, (product, n) in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.approx_top_products(spark, odd).collect())) == expected


def test_sample_takes_the_smallest_keys_of_a_dominant_region(spark):
    # Made-up lines: one region holds nearly all of them.
    rows = spark.range(30_000).select(
        F.col("id").alias("order_item_id"),
        F.when(F.col("id") % 1000 == 0, "small").otherwise("large").alias("order_region"),
        (F.col("id") % 4 == 0).cast("int").alias("late_delivery_risk"),
    )
    got = {r.order_region: r for r in approx.sampled_late_rate_by_region(rows, per_region=2000, seed=3).collect()}
    keyed = rows.where("order_region = 'large'").orderBy(F.xxhash64(F.lit(3), "order_item_id"))
    late = sum(r.late_delivery_risk for r in keyed.limit(2000).collect())
    assert (got["large"].sample_lines, got["large"].est_late_rate) == (2000, late / 2000)
    assert (got["small"].sample_lines, got["small"].est_late_rate) == (30, 1.0)
