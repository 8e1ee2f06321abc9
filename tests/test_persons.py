"""Accounts of one person against a plain union of linked accounts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from telmart import jobs
from telmart.operators.persons import person_accounts

SCHEMA = "customer_id long, ssn string, name string, birth_date date"


def plain(rows) -> list[tuple[int, int, int]]:
    parent, groups = {r[0]: r[0] for r in rows}, defaultdict(list)

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, ssn, name, born in rows:
        if (ssn or "").strip():
            groups[ssn.strip()].append(i)
        if (name or "").strip() and born:
            groups[name.strip().lower(), born].append(i)
    for members in groups.values():
        for m in members[1:]:
            low, high = sorted((top(members[0]), top(m)))
            parent[high] = low
    sizes = Counter(top(r[0]) for r in rows)
    return sorted((r[0], top(r[0]), sizes[top(r[0])]) for r in rows)


def test_links_of_both_kinds_and_long_chains(spark):
    # People here are made up for the test.
    draw = random.Random(2)
    rows = [(i, draw.choice([None, "", " ", f" 9-{draw.randrange(300)}", f"9-{draw.randrange(300)} "]),
             draw.choice([" ", "Ann Lee", "ann lee ", "Ánn Lee", f"N{draw.randrange(200)}"]), dt.date(1990, 1, 1 + draw.randrange(28))) for i in range(400)]
    # A chain of 200 accounts in mixed order, each sharing its ssn with one neighbour and its name with the other.
    order = draw.sample(range(1000, 1200), 200)
    rows += [(i, f"chain {k // 2}", f"Chain {(k + 1) // 2}", dt.date(1980, 5, 5)) for k, i in enumerate(order)]
    rows += [(i, "shared", f"Own {i}", dt.date(1970, 1, 1)) for i in range(2000, 2500)]
    got = person_accounts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_customers_of_a_sample(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/dim_customer.parquet").select("customer_id", "ssn", "name", "birth_date").collect()]
    assert sorted(map(tuple, jobs.person_accounts(spark, sf001).collect())) == plain(rows)
