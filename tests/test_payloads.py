"""Payload decoding, alignment and loads against a brute-force reading of the bodies with ``json``."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from tickwise.operators import ingest
from tickwise.sources.tables import read_table


def _landed_rows(spark, data_dir):
    return [r.asDict() for r in read_table(spark, data_dir, "landed_payloads").collect()]


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _problem(endpoint, payload):
    try:
        body = json.loads(payload.strip()) if payload is not None else None
    except ValueError:
        return "not_json"
    if payload is None:
        return "not_json"
    if endpoint == "ohlc":
        ok = isinstance(body, list) and all(
            isinstance(c, list) and len(c) == 5 and all(v is None or _is_number(v) for v in c) for c in body
        )
    else:
        ok = isinstance(body, dict) and all(
            k not in body
            or (
                isinstance(body[k], list)
                and all(
                    isinstance(p, list) and len(p) == 2 and _is_number(p[0]) and (p[1] is None or _is_number(p[1]))
                    for p in body[k]
                )
            )
            for k in ("prices", "market_caps", "total_volumes")
        )
    return None if ok else "bad_shape"


def _day(ms):
    return dt.date(1970, 1, 1) + dt.timedelta(days=math.floor(ms / 86_400_000))


def test_ingest_market_daily_brute_force(spark, sf001):
    rows = _landed_rows(spark, sf001)
    by_req = defaultdict(list)
    for r in rows:
        by_req[r["request_id"]].append(r)
    want = Counter()
    per_coin = defaultdict(list)
    for attempts in by_req.values():
        last = max(attempts, key=lambda r: r["attempt"])
        first = min(attempts, key=lambda r: r["attempt"])
        if first["endpoint"] != "market_chart" or first["days_requested"] == 1 or last["http_status"] != 200:
            continue
        body = json.loads(last["payload"])
        caps = defaultdict(list)
        vols = defaultdict(list)
        for ts, v in body.get("market_caps", []):
            caps[int(ts)].append(v)
        for ts, v in body.get("total_volumes", []):
            vols[int(ts)].append(v)
        for ts, p in body.get("prices", []):
            for c in caps.get(int(ts), []):
                for v in vols.get(int(ts), []):
                    per_coin[first["coin_id"]].append((int(ts), p, c, v, first["coin_id"], _day(int(ts))))
    for coin, items in per_coin.items():
        items.sort(key=lambda t: -t[0])
        for t in items[:730]:
            want[t] += 1
    result = ingest.ingest_market_daily(
        read_table(spark, sf001, "landed_payloads"), read_table(spark, sf001, "market_daily")
    )
    assert result.wrote
    got = Counter(tuple(r) for r in result.table.collect())
    assert got == want
    skipped = {r.coin_id for r in result.skipped().collect()}
    assert skipped == {
        min(a, key=lambda r: r["attempt"])["coin_id"]
        for a in by_req.values()
        if a[0]["endpoint"] == "market_chart"
        and a[0]["days_requested"] != 1
        and max(a, key=lambda r: r["attempt"])["http_status"] == 429
    }


def test_ingest_keeps_table_when_nothing_loaded(spark, sf001):
    landed = read_table(spark, sf001, "landed_payloads").where("http_status <> 200")
    current = read_table(spark, sf001, "market_daily")
    result = ingest.ingest_market_daily(landed, current)
    assert not result.wrote
    assert result.table.count() == current.count()


def test_retain_last_n_counts(spark, sf001):
    md = read_table(spark, sf001, "market_daily")
    kept = ingest.retain_last_n(md, 5)
    counts = {r.coin_id: r["count"] for r in kept.groupBy("coin_id").count().collect()}
    total = {r.coin_id: r["count"] for r in md.groupBy("coin_id").count().collect()}
    assert counts == {c: min(5, n) for c, n in total.items()}
    # The kept rows are the newest: nothing dropped is newer than the oldest kept row of its coin.
    oldest_kept = {r.coin_id: r["m"] for r in kept.groupBy("coin_id").agg({"timestamp": "min"}).withColumnRenamed("min(timestamp)", "m").collect()}
    dropped = md.exceptAll(kept).collect()
    assert all(r.timestamp <= oldest_kept[r.coin_id] for r in dropped)


def test_refresh_per_coin_keeps_other_coins(spark, sf001):
    from tickwise.operators.bars import MARKET_COLUMNS

    landed = read_table(spark, sf001, "landed_payloads")
    current = read_table(spark, sf001, "market_daily")
    new_rows, _ = ingest.market_rows(landed)
    merged = ingest.replace_loaded_coins(new_rows, current, MARKET_COLUMNS)
    new_coins = {r.coin_id for r in new_rows.select("coin_id").distinct().collect()}
    kept_current = current.where(~current.coin_id.isin(list(new_coins)))
    assert merged.count() == new_rows.count() + kept_current.count()
    assert merged.exceptAll(new_rows.unionByName(kept_current)).isEmpty()


def _final_attempts(rows):
    by_req = defaultdict(list)
    for r in rows:
        by_req[r["request_id"]].append(r)
    return [(min(a, key=lambda r: r["attempt"]), max(a, key=lambda r: r["attempt"])) for a in by_req.values()]


def test_ingest_hourly_brute_force(spark, sf001):
    rows = _landed_rows(spark, sf001)
    want = {}
    for first, last in _final_attempts(rows):
        if first["days_requested"] != 1 or last["http_status"] != 200 or _problem("market_chart", last["payload"]):
            continue
        body = json.loads(last["payload"])
        caps, vols = defaultdict(list), defaultdict(list)
        for ts, v in body.get("market_caps", []):
            caps[int(ts)].append(v)
        for ts, v in body.get("total_volumes", []):
            vols[int(ts)].append(v)
        points = [
            (int(ts), p, c, v)
            for ts, p in body.get("prices", [])
            for c in caps.get(int(ts), [])
            for v in vols.get(int(ts), [])
        ]
        hours = defaultdict(list)
        for pt in points:
            hours[pt[0] // 3_600_000].append(pt)
        for hour, pts in hours.items():
            priced = [p for p in pts if p[1] is not None]
            capped = [p for p in pts if p[2] is not None]
            hour_ts = dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)
            want[(last["request_id"], hour_ts)] = (
                max(p[0] for p in pts),
                max(priced, key=lambda p: p[0])[1] if priced else None,
                max(capped, key=lambda p: p[0])[2] if capped else None,
                sum(p[3] for p in pts if p[3] is not None),
                first["coin_id"],
                hour_ts.date(),
            )
    bars, report = ingest.hourly_runs(read_table(spark, sf001, "landed_payloads"))
    got = {(r.request_id, r.hour_ts): (r.timestamp, r.price, r.market_cap, r.volume, r.coin_id, r.date) for r in bars.collect()}
    assert bars.count() == len(got) == len(want)
    for key, (ts, price, cap, vol, coin, day) in want.items():
        g = got[key]
        assert (g[0], g[1], g[2], g[4], g[5]) == (ts, price, cap, coin, day)
        assert g[3] == pytest.approx(vol)
    failed = {r.request_id for r in report.where("run_status = 'failed'").collect()}
    assert failed == {
        first["request_id"]
        for first, last in _final_attempts(rows)
        if first["days_requested"] == 1 and (last["http_status"] != 200 or _problem("market_chart", last["payload"]))
    }


def test_ingest_ohlc_brute_force(spark, sf001):
    rows = _landed_rows(spark, sf001)
    per_coin = defaultdict(list)
    for first, last in _final_attempts(rows):
        if first["endpoint"] != "ohlc" or last["http_status"] != 200:
            continue
        for ts, o, h, lo, c in json.loads(last["payload"]):
            per_coin[first["coin_id"]].append((int(ts), o, h, lo, c, first["coin_id"], _day(int(ts))))
    want = Counter()
    for items in per_coin.values():
        items.sort(key=lambda t: -t[0])
        for t in items[:730]:
            want[t] += 1
    result = ingest.ingest_ohlc(read_table(spark, sf001, "landed_payloads"), read_table(spark, sf001, "ohlc"))
    assert Counter(tuple(r) for r in result.table.collect()) == want
