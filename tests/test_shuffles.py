"""Large tables are shuffled once where one key serves all steps; made-up rows, joined without broadcasts."""

import datetime as dt

import pytest

from cargolens.plans import curation, sequences
from cargolens.sources.schema import LINE_CHANGE_SCHEMA, ORDER_LINE_SCHEMA
from cargolens.sources.tables import publish_by_key, store


@pytest.fixture()
def unbroadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield spark
    spark.conf.set(key, before)


def shuffles(df, capsys):
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange " in line]


def tables(spark):
    lines = store(spark.createDataFrame([], ORDER_LINE_SCHEMA), "made-up-lines")
    return lines, store(spark.createDataFrame([], LINE_CHANGE_SCHEMA), "made-up-changes")


def test_lines_as_of_shuffle_lines_once(unbroadcast, capsys):
    lines, changes = tables(unbroadcast)
    curated, _ = curation.curate_order_lines(lines)
    found = shuffles(curation.lines_as_of(curated, changes, dt.datetime(2017, 1, 1)), capsys)
    assert len(found) == 2, found  # the lines and the changes


def test_merge_does_not_shuffle_stored_lines(unbroadcast, capsys, scratch_dir):
    lines, changes = tables(unbroadcast)
    curated = publish_by_key(lines, f"{scratch_dir}/lines", "order_item_id")
    merged, unmatched = curation.merge_line_changes(curated, changes)
    found = shuffles(merged, capsys)
    assert len(found) == 1, found  # the changes
    assert unmatched.count() == 0


def test_customers_meet_only_categories_they_bought(unbroadcast, capsys, monkeypatch):
    plans = []

    def watched(df, job):
        if job == "sequence-followers":
            plans.append(shuffles(df, capsys))
        return store(df, job)

    monkeypatch.setattr(sequences, "store", watched)
    days = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    rows = [(c, category, day) for c in range(4) for category, day in zip("abc", days)]
    lines = unbroadcast.createDataFrame(rows, "customer_id long, category_name string, order_date timestamp_ntz")
    got = {tuple(r.categories): r.customers for r in sequences.purchase_sequences(lines, 0.5, 2).collect()}
    assert got == {("a", "b"): 4, ("b", "c"): 4, ("a", "c"): 4, ("a", "b", "c"): 4}
    assert plans and not any("hashpartitioning(customer_id" in line and "category" in line for plan in plans for line in plan)
