"""Sessions and sliding windows against brute-force Python on generated logs."""

import datetime as dt
import random
from collections import defaultdict

from courselake.operators import usage
from tests.builders import log, make_tables


def random_logs(seed=7, n=600):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1, 20, 0, 0)
    rows, t = [], {}
    for i in range(n):
        uid = rnd.choice([1, 1, 1, 2, 3, None])  # user 1 is hot; None is an anonymous row
        step = rnd.choice([5, 60, 600, 1799, 1800, 1801, 3600, 20000])
        t[uid] = t.get(uid, base + dt.timedelta(seconds=rnd.randint(0, 3000))) + dt.timedelta(
            seconds=step, microseconds=rnd.randint(0, 999999))
        rows.append(log(i, uid, t[uid].isoformat(sep=" ")))
        if rnd.random() < 0.05:
            rows.append(log(i, uid, t[uid].isoformat(sep=" ")))  # exact repeat
    return rows


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    seen, per_user = set(), defaultdict(list)
    for r in rows:
        if r["user_id"] is None or r["log_id"] in seen:
            continue
        seen.add(r["log_id"])
        per_user[r["user_id"]].append((r["created_at"], r["log_id"]))
    out = set()
    for uid, items in per_user.items():
        items.sort()
        start = prev = items[0][0]
        n = 0
        for when, _ in items:
            if when - prev > gap:
                out.add((uid, start, prev, n, int(prev.timestamp()) - int(start.timestamp())))
                start, n = when, 0
            prev, n = when, n + 1
        out.add((uid, start, prev, n, int(prev.timestamp()) - int(start.timestamp())))
    return out


def test_gap_sessions_match_brute_force_across_days(spark):
    rows = random_logs()
    t = make_tables(spark, interaction_logs=rows)
    got = {tuple(r) for r in usage.gap_sessions(t).collect()}
    assert got == brute_sessions(rows)
    # the same with hour buckets (more bucket borders to stitch)
    got_hourly = {tuple(r) for r in usage.gap_sessions(t, bucket="hour").collect()}
    assert got_hourly == got


def test_sliding_windows_match_brute_force(spark):
    rows = random_logs(seed=3, n=200)
    t = make_tables(spark, interaction_logs=rows)
    got = {(r.window_start, r.active_users, r.actions) for r in usage.sliding_active_users(t).collect()}
    uniq = {r["log_id"]: r for r in rows}.values()
    windows = defaultdict(lambda: [set(), 0])
    for r in uniq:
        hour = r["created_at"].replace(minute=0, second=0, microsecond=0)
        for k in range(24):
            w = windows[hour - dt.timedelta(hours=k)]
            w[1] += 1
            if r["user_id"] is not None:
                w[0].add(r["user_id"])
    assert got == {(ws, len(u), n) for ws, (u, n) in windows.items()}
    assert sum(x[2] for x in got) == 24 * len(uniq)
