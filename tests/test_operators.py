"""Operators checked against brute-force Python on small made-up rows."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conflux.operators.changes import current_state, decode_changes
from conflux.operators.graph import connected_components
from conflux.operators.quality import order_line_rules, split_quarantine
from conflux.operators.sessions import assign_sessions

MIN = 60_000_000


def brute_sessions(events, gap):
    out = {}
    by_user = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start, prev = None, None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault((u, t), set()).add(start)
            prev = t
    return {k: min(v) for k, v in out.items()}


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    events = []
    # A busy user with steady traffic across many day buckets, plus sparse users.
    t = 0
    for _ in range(400):
        t += rng.choice([MIN, 5 * MIN, 29 * MIN, 30 * MIN, 31 * MIN, 600 * MIN])
        events.append(("bot", t))
    for u in ["a", "b", "c"]:
        t = rng.randint(0, 10**12)
        for _ in range(20):
            t += rng.choice([0, MIN, 30 * MIN, 30 * MIN + 1, 3000 * MIN])
            events.append((u, t))
    df = spark.createDataFrame(events, "u string, t long")
    got = {(r["u"], r["t"]): r["session_start"] for r in assign_sessions(df, "u", "t", 1800, 6 * 3600).collect()}
    assert got == brute_sessions(events, 30 * MIN)


def change(op, table, key, lsn, after=None, before=None):
    keyname = "order_id" if table == "orders" else "inventory_id"
    row = lambda extra: None if extra is None else {keyname: key, **extra}
    return json.dumps({"op": op, "before": row(before), "after": row(after),
                       "source": {"db": "shop", "table": table, "lsn": lsn, "ts_ms": lsn}})


def test_cdc_ignores_order_and_repeats(spark):
    msgs = [
        change("c", "orders", 1, 10, after={"order_status": "pending", "updated_at": 1}),
        change("u", "orders", 1, 20, after={"order_status": "shipped", "updated_at": 2}),
        change("d", "orders", 2, 30, before={"order_status": "pending"}),
        change("u", "orders", 2, 25, after={"order_status": "confirmed", "updated_at": 3}),
        change("r", "inventory", 7, 5, after={"product_sku": "SKU-00001", "quantity_available": 4}),
        None,
        '{"op": "u", "after": {"order_id": 3',  # cut short on purpose
    ]
    rows = [("cdc.shop.public.x", 0, i, "{}", m) for i, m in enumerate(msgs)]
    shuffled = rows[::-1] + rows[:3]
    schema = "topic string, partition int, offset long, key string, value string"
    for data in (rows, shuffled):
        state = current_state(decode_changes(spark.createDataFrame(data, schema)))
        got = {(r["table_name"], r["key_id"]): (r["last_lsn"], r["order_status"]) for r in state.collect()}
        assert got == {("orders", 1): (20, "shipped"), ("inventory", 7): (5, None)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randint(0, 60)}", f"n{rng.randint(0, 60)}") for _ in range(70)]
    edges += [(f"n{i}", f"n{i + 1}") for i in range(100, 130)]  # a long chain needs many rounds
    seeds = {f"n{i}": i for i in range(0, 140, 3)}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    best = {}
    for n, label in seeds.items():
        if n in parent:
            r = find(n)
            best[r] = min(best.get(r, label), label)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    want = {n: best.get(find(n)) for n in nodes}
    e = spark.createDataFrame(edges, "src string, dst string")
    s = spark.createDataFrame(list(seeds.items()), "node string, label long")
    out = connected_components(e, s).collect()
    got = {r["node"]: (None if r["label"] == 9_223_372_036_854_775_807 else r["label"]) for r in out}
    assert got == want


line = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),
    st.sampled_from([None, "", "SKU-00001", " sku-00002_OLD", "UNKNOWN", "x"]),
    st.integers(-2, 1000),
    st.one_of(st.none(), st.sampled_from([-1, 0, 1, 500, 999_999_999])),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=0, max_size=30))
def test_quarantine_keeps_every_row(spark, lines):
    rows = [(i, *r) for i, r in enumerate(lines)]
    df = spark.createDataFrame(rows, "item_id long, order_id long, product_sku string, quantity int, unit_price_pence long")
    good, bad = split_quarantine(df, order_line_rules())
    g = [r["item_id"] for r in good.collect()]
    b = bad.select("item_id", F.size("reasons").alias("n")).collect()
    assert sorted(g + [r["item_id"] for r in b]) == list(range(len(rows)))
    assert all(r["n"] > 0 for r in b)


def test_asof_join_matches_brute_force(spark):
    import datetime as dt

    from conflux.operators.asof import asof_join

    rng = random.Random(11)
    base = dt.datetime(2025, 9, 1)
    lefts, rights = [], []
    for i in range(150):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        t = base + dt.timedelta(minutes=rng.choice([0, 60, 600, 1440, 2880]) * rng.randint(0, 12))
        lefts.append((i, key, t))
    for j in range(120):
        key = "hot" if j % 2 else rng.choice(["a", "b", None])
        t = base + dt.timedelta(minutes=rng.choice([0, 60, 600, 1440, 2880]) * rng.randint(0, 12))
        rights.append((1000 + j % 40, key, t))  # repeated ids and equal times on purpose
    L = spark.createDataFrame(lefts, "lid long, k string, lt timestamp")
    R = spark.createDataFrame(rights, "rid long, k string, rt timestamp")
    gap = 2 * 86400
    for inclusive in (True, False):
        got = {r["lid"]: (r["match"]["rid"] if r["match"] else None)
               for r in asof_join(L, R, ["k"], "lt", "rt", gap, inclusive, "rid").collect()}
        want = {}
        for lid, k, lt in lefts:
            cands = [(rt, rid) for rid, rk, rt in rights if k is not None and rk == k
                     and (rt <= lt if inclusive else rt < lt) and (lt - rt).total_seconds() <= gap]
            want[lid] = None
            if cands:
                latest = max(c[0] for c in cands)
                want[lid] = min(c[1] for c in cands if c[0] == latest)
        assert got == want


def test_pack_envelopes_cut_in_order(spark, sf001):
    from conflux.plans.order_events import pack_envelopes, timed_events

    small = pack_envelopes(spark, sf001, max_records=3).collect()
    by_hour = {}
    for r in small:
        by_hour.setdefault(r["hour"], []).append(r)
    for hour, envs in by_hour.items():
        envs.sort(key=lambda r: r["seq"])
        assert [e["seq"] for e in envs] == list(range(1, len(envs) + 1))
        assert all(e["count"] == 3 for e in envs[:-1]) and 1 <= envs[-1]["count"] <= 3
        flat = [(x["event_time"], x["message_id"]) for e in envs for x in e["records"]]
        assert flat == sorted(flat)
    n = timed_events(spark, sf001).select("message_id").distinct().count()
    assert sum(r["count"] for r in small) == n


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "src long, dst long")
    seeds = spark.createDataFrame([(150, 7)], "node long, label long")
    assert {tuple(r) for r in connected_components(edges, seeds).collect()} == {(i, 7) for i in range(201)}
