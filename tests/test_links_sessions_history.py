"""Linked customers, sessions and transaction histories against plain loops."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pandas as pd

from paysight.operators.behaviour import customer_sessions
from paysight.operators.linked import linked_customers
from paysight.plans import behaviour, features


def groups(rows):
    """The group of each customer, by letting smaller ids spread until nothing changes."""
    members = defaultdict(set)
    for customer, *hubs in rows:
        for i, hub in enumerate(hubs):
            if customer is not None and hub is not None:
                members[i, hub].add(customer)
    group, before = {r[0]: r[0] for r in rows if r[0] is not None}, None
    while group != before:
        before = dict(group)
        for shared in members.values():
            low = min(group[c] for c in shared)
            group |= {c: low for c in shared}
    return group


def check(found, rows):
    group, accounts = groups(rows), defaultdict(set)
    for customer, account, _ in rows:
        if customer is not None and account is not None:
            accounts[group[customer]].add(account)
    sizes = pd.Series(group).value_counts()
    assert sorted(map(tuple, found.collect())) == sorted((c, g, sizes[g], len(accounts[g])) for c, g in group.items())


def test_linked_customers(spark):
    """Long chains in mixed order, a hub that very many share, rings, and ids that are null, repeated or equal across columns."""
    draw = random.Random(5)
    chain = draw.sample([f"K{i:03}" for i in range(300)], 300)
    rows = [(c, f"a{i // 2}", f"s{(i + 1) // 2}") for i, c in enumerate(chain)]
    rows += [(f"H{i}", "hub", None) for i in range(400)] + [(f"R{i}", f"r{i}", f"r{(i + 1) % 5}") for i in range(5)] + [("R3", "r4", None)]
    rows += [(None, "hub", "s0"), ("Z1", None, None), ("Z2", None, None), ("Z2", "x", "y"), ("Z3", "y", "x"), ("Z3", "y", "x")]
    rows += [(f"N{draw.randrange(200)}", f"n{draw.randrange(250)}", f"m{draw.randrange(250)}") for _ in range(250)]
    schema = "CustomerId string, AccountId string, SubscriptionId string"
    check(linked_customers(spark.createDataFrame(rows, schema)), rows)
    assert linked_customers(spark.createDataFrame([], schema)).count() == 0


def test_linked_customers_of_both_periods(spark, data_root):
    odd = os.path.join(data_root, "odd")
    both = pd.concat(pd.read_parquet(f"{odd}/{name}.parquet", columns=["CustomerId", "AccountId", "SubscriptionId"]) for name in ("payments", "payments_recent"))
    check(behaviour.linked_customers(spark, odd), list(both.astype(object).where(both.notna(), None).itertuples(index=False, name=None)))


def test_sessions(spark):
    draw = random.Random(8)
    start = dt.datetime(2019, 1, 1, 23, 0)
    minutes = {"C1": [0, 30, 60, 90, 121, 121, 151], "C2": range(0, 60 * 24 * 3, 25), "C3": [draw.randrange(20_000) for _ in range(600)]}
    rows = [(c, start + dt.timedelta(minutes=m), f"T{i % 50}") for c, ms in minutes.items() for i, m in enumerate(ms)]
    wanted = []
    for customer in minutes:
        own = sorted((t, i) for c, t, i in rows if c == customer)
        runs = [[own[0]]]
        for before, now in zip(own, own[1:]):
            if now[0] - before[0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(now)
        wanted += [(customer, r[0][0], r[-1][0], len({i for _, i in r})) for r in runs]
    table = spark.createDataFrame(rows + rows[:20] + [(None, start, "T"), ("C4", None, "T")], "CustomerId string, start_time timestamp, TransactionId string")
    assert sorted(map(tuple, customer_sessions(table).collect())) == sorted(wanted)
