"""The sales cube against sets kept in plain Python, over made-up lines."""

import datetime as dt
import decimal
import itertools

from cargolens.plans import markets

COLUMNS = (
    "order_item_id long, market string, department_name string, order_date timestamp_ntz, order_id long, customer_id long, "
    "sales decimal(18,2), order_profit_per_order decimal(18,2), late_delivery_risk int"
)


def made_up_lines():
    """Orders and customers seen in several groups, NULL in every column but the first, and two copies of each fifth line."""
    rows = []
    for i in range(400):
        money = decimal.Decimal(i) / 4
        row = [
            i,
            (None, "Europe", "Africa")[i * i % 3],
            (None, "Toys", "Tools", "")[i // 3 % 4],
            None if i % 11 == 0 else dt.datetime(2020, 1 + i * 7 % 4, 1 + i % 28, 23),
            None if i % 13 == 0 else i // 4,
            None if i % 4 == 0 else 7 if i % 3 == 0 else i // 9,
            None if i % 5 == 0 else money,
            None if i % 7 == 0 else -money,
            (None, 0, 1)[i % 3],
        ]
        rows += [tuple(row)] * (2 if i % 5 == 0 else 1)
    return rows


def expected_cube(rows):
    groups = {}
    for _, market, department, date, *rest in set(rows):
        cell = (market, department, date and date.date().replace(day=1))
        for flags in itertools.product((0, 1), repeat=3):
            groups.setdefault((*flags, *(None if total else key for total, key in zip(flags, cell))), []).append(rest)
    found = {}
    for key, lines in groups.items():
        orders, customers, sales, profit, late = ([v for v in column if v is not None] for column in zip(*lines))
        money = [float(sum(amounts)) if amounts else None for amounts in (sales, profit)]
        found[key] = (len(lines), len(set(orders)), len(set(customers)), *money, late.count(1) / len(lines))
    return found


def test_every_level_counts_each_order_and_customer_once(spark):
    rows = made_up_lines()
    got = [tuple(r) for r in markets.sales_cube(spark.createDataFrame(rows, COLUMNS)).collect()]
    assert len(got) == len({r[:6] for r in got})
    assert {r[:6]: r[6:] for r in got} == expected_cube(rows)


def test_no_lines_give_no_groups(spark):
    assert markets.sales_cube(spark.createDataFrame([], COLUMNS)).collect() == []


def test_levels_are_formed_without_orders_and_customers(spark, capsys):
    capsys.readouterr()
    markets.sales_cube(spark.createDataFrame(made_up_lines(), COLUMNS)).explain()
    plan = capsys.readouterr().out.splitlines()
    levels = [line for line in plan if "Exchange" in line and "spark_grouping_id" in line]
    assert levels and not any("order_id" in line or "customer_id" in line for line in levels), levels
