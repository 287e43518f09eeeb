"""Jobs whose rules are sequential, checked against straightforward Python
models over the collected sf0.01 tables (and the odd tables)."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

from tickyard import jobs
from tickyard.operators import quotes as qt
from tickyard.schemas import level_columns
from tickyard.tables import read_table

MS = 1_000_000
VALUES = level_columns()
NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _unique_quotes(spark, root):
    rows = {tuple(r) for r in read_table(spark, root, "quotes").collect()}
    cols = read_table(spark, root, "quotes").columns
    return [dict(zip(cols, r)) for r in rows]


def _publish_model(rows, fields, timeout=50 * MS):
    by_sym = defaultdict(list)
    for r in rows:
        by_sym[r["sym"]].append(r)
    out = set()
    for sym, rs in by_sym.items():
        rs.sort(key=lambda r: (r["fhRecvTimeUtcNs"], r["fhSeqNo"]))
        last = None
        for r in rs:
            if last is None or r["isValid"] != last["isValid"]:
                pub = True
            elif not r["isValid"]:
                pub = False
            elif any(r[f] != last[f] for f in fields):
                pub = True
            else:
                pub = r["fhRecvTimeUtcNs"] >= last["fhRecvTimeUtcNs"] + timeout
            if pub:
                last = r
                out.add((sym, r["fhRecvTimeUtcNs"], r["fhSeqNo"]))
    return out


def test_publish_changes(spark, root):
    got = {(r.sym, r.fhRecvTimeUtcNs, r.fhSeqNo) for r in jobs.publish_changes(spark, root).collect()}
    assert got == _publish_model(_unique_quotes(spark, root), VALUES)


def test_top_of_book(spark, root):
    l1 = ["bidPrice1", "bidQty1", "askPrice1", "askQty1"]
    rows = {tuple(r[c] for c in ["sym", "fhRecvTimeUtcNs", "fhSeqNo", "isValid", *l1]): None
            for r in read_table(spark, root, "quotes").collect()}
    dicts = [dict(zip(["sym", "fhRecvTimeUtcNs", "fhSeqNo", "isValid", *l1], k)) for k in rows]
    got = {(r.sym, r.fhRecvTimeUtcNs, r.fhSeqNo) for r in jobs.top_of_book(spark, root).collect()}
    assert got == _publish_model(dicts, l1)


def test_heartbeats(spark, root):
    rows = _unique_quotes(spark, root)
    clock = sorted({r["fhRecvTimeUtcNs"] for r in rows})
    latest_at = {}
    for r in rows:
        k = (r["sym"], r["fhRecvTimeUtcNs"])
        if k not in latest_at or r["fhSeqNo"] > latest_at[k]["fhSeqNo"]:
            latest_at[k] = r
    by_time = defaultdict(list)
    for (sym, t), r in latest_at.items():
        by_time[t].append(r)
    latest, last_pub, expect = {}, {}, set()
    for t in clock:
        for r in by_time[t]:
            latest[r["sym"]] = r
            last_pub[r["sym"]] = t
        for sym, r in latest.items():
            if r["isValid"] and last_pub[sym] <= t - 50 * MS:
                expect.add((sym, t))
                last_pub[sym] = t
    got = [(r.sym, r.fhRecvTimeUtcNs) for r in qt.heartbeat_quotes(read_table(spark, root, "quotes")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expect


def _slot_apply(slots, price, qty, bid):
    """Five fixed slots, empty ones (0.0, 0.0) at the end."""
    filled = [s for s in slots if s != (0.0, 0.0)]
    idx = next((i for i, s in enumerate(filled) if s[0] == price), None)
    if qty == 0:
        if idx is not None:
            filled.pop(idx)
    elif idx is not None:
        filled[idx] = (price, qty)
    else:
        pos = 0
        while pos < len(filled) and not (price > filled[pos][0] if bid else price < filled[pos][0]):
            pos += 1
        if pos < 5:
            filled.insert(pos, (price, qty))
    filled = filled[:5]
    return filled + [(0.0, 0.0)] * (5 - len(filled))


def _seed(levels):
    top = [(x.price, x.qty) for x in levels[:5]]
    return top + [(0.0, 0.0)] * (5 - len(top))


def _held(slots):
    return [p for p in slots if p != (0.0, 0.0)]


def test_apply_levels(spark, root):
    deltas = {(r.session, r.offset): r for r in read_table(spark, root, "deltas").collect()}
    snaps = [r for r in read_table(spark, root, "snapshots").collect() if r.success]
    by_book = defaultdict(list)
    for r in deltas.values():
        by_book[(r.sym, r.session)].append(("d", r.offset, r))
    for r in snaps:
        by_book[(r.sym, r.session)].append(("s", r.offset, r))
    expect = {}
    for key, items in by_book.items():
        items.sort(key=lambda x: x[1])
        bids = asks = None
        for kind, off, r in items:
            if kind == "s":
                bids, asks, seg = _seed(r.bids), _seed(r.asks), off
                continue
            if bids is None:
                continue
            for x in r.bids:
                bids = _slot_apply(bids, x.price, x.qty, True)
            for x in r.asks:
                asks = _slot_apply(asks, x.price, x.qty, False)
            expect[(r.session, off)] = (seg, _held(bids), _held(asks))
    got = {
        (r.session, r.offset): (r.snapshotOffset, [(x.price, x.qty) for x in r.bids], [(x.price, x.qty) for x in r.asks])
        for r in jobs.apply_levels(spark, root).collect()
    }
    assert got == expect


def _strict_json(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    try:
        return json.loads(text, object_pairs_hook=pairs, parse_constant=lambda c: float(c))
    except (ValueError, TypeError, RecursionError):
        return None


def _is_int(v):
    return type(v) is int and -(2**63) <= v < 2**63


def _is_num_str(v):
    return isinstance(v, str) and NUMBER.fullmatch(v) is not None


def _trade_reason(payload):
    v = _strict_json(payload)
    if not isinstance(v, dict):
        return "not_object", None
    d = v.get("data")
    if not isinstance(d, dict):
        return "no_data", None
    if not (isinstance(d.get("s"), str) and all(_is_int(d.get(k)) for k in "tET") and type(d.get("m")) is bool
            and isinstance(d.get("p"), str) and isinstance(d.get("q"), str)):
        return "missing_field", None
    if not (_is_num_str(d["p"]) and _is_num_str(d["q"])):
        return "bad_number", None
    return None, (d["s"], d["t"], float(d["p"]), float(d["q"]), d["m"], d["E"], d["T"])


def _side(value):
    out = []
    if not isinstance(value, list):
        return out, False
    for el in value:
        if not (isinstance(el, list) and len(el) >= 2):
            continue
        if not (_is_num_str(el[0]) and _is_num_str(el[1])):
            return out, True
        out.append((float(el[0]), float(el[1])))
    return out, False


def _depth_reason(payload):
    v = _strict_json(payload)
    if not isinstance(v, dict):
        return "not_object", None
    d = v.get("data")
    if not isinstance(d, dict):
        return "no_data", None
    if not (isinstance(d.get("s"), str) and _is_int(d.get("U")) and _is_int(d.get("u"))
            and ("E" not in d or _is_int(d["E"]))):
        return "missing_field", None
    bids, bad_b = _side(d.get("b"))
    asks, bad_a = _side(d.get("a"))
    if bad_b or bad_a:
        return "bad_number", None
    return None, (d["s"], d["U"], d["u"], d.get("E", 0), bids, asks)


def _frames(spark, root, kinds):
    seen = {}
    for r in read_table(spark, root, "frames").collect():
        if r.kind in kinds:
            seen[(r.session, r.offset)] = r
    return seen


def test_trade_decoding(spark, root):
    frames = _frames(spark, root, {"trade"})
    expect_rows, expect_rej = {}, {}
    for k, f in frames.items():
        reason, row = _trade_reason(f.payload)
        if reason:
            expect_rej[k] = reason
        else:
            expect_rows[k] = row
    got = {
        (r.session, r.offset): (r.sym, r.tradeId, r.price, r.qty, r.buyerIsMaker, r.exchEventTimeMs, r.exchTradeTimeMs)
        for r in jobs.ingest_trades(spark, root).collect()
    }
    assert got == expect_rows
    rej = {(r.session, r.offset): r.reason for r in jobs.frame_rejects(spark, root).collect() if r.kind == "trade"}
    assert rej == expect_rej


def test_depth_decoding(spark, root):
    frames = _frames(spark, root, {"depth"})
    expect_rows, expect_rej = {}, {}
    for k, f in frames.items():
        reason, row = _depth_reason(f.payload)
        if reason:
            expect_rej[k] = reason
        else:
            expect_rows[k] = row
    got = {
        (r.session, r.offset): (r.sym, r.firstUpdateId, r.finalUpdateId, r.eventTimeMs,
                                [(x.price, x.qty) for x in r.bids], [(x.price, x.qty) for x in r.asks])
        for r in jobs.ingest_deltas(spark, root).collect()
    }
    assert got == expect_rows
    rej = {(r.session, r.offset): r.reason for r in jobs.frame_rejects(spark, root).collect() if r.kind == "depth"}
    assert rej == expect_rej


def test_snapshot_decoding(spark, root):
    frames = _frames(spark, root, {"snapshot"})
    expect = {}
    for k, f in frames.items():
        v = _strict_json(f.payload)
        if not isinstance(v, dict):
            expect[k] = (False, "Invalid JSON response", 0, [], [])
        elif "code" in v:
            code = v["code"]
            text = json.dumps(code) if not isinstance(code, str) else code
            msg = f" - {v['msg']}" if isinstance(v.get("msg"), str) else ""
            expect[k] = (False, f"API error: {text}{msg}", 0, [], [])
        elif not _is_int(v.get("lastUpdateId")):
            expect[k] = (False, "Missing lastUpdateId", 0, [], [])
        else:
            def keep(side):
                out = []
                for el in side if isinstance(side, list) else []:
                    if isinstance(el, list) and len(el) >= 2 and _is_num_str(el[0]) and _is_num_str(el[1]):
                        out.append((float(el[0]), float(el[1])))
                return out

            expect[k] = (True, "", v["lastUpdateId"], keep(v.get("bids")), keep(v.get("asks")))
    got = {
        (r.session, r.offset): (r.success, r.error, r.lastUpdateId,
                                [(x.price, x.qty) for x in r.bids], [(x.price, x.qty) for x in r.asks])
        for r in jobs.ingest_snapshots(spark, root).collect()
    }
    assert got == expect


def test_assign_sequence(spark, root):
    accepted = sorted(
        (r.handler, r.session, r.offset) for r in jobs.ingest_trades(spark, root).collect()
    )
    starts = {(r.session, r.offset): r.startTimeUtc for r in read_table(spark, root, "frames").collect()}
    counters, expect = defaultdict(int), {}
    for h, s, o in sorted(accepted, key=lambda x: (x[0], starts[(x[1], x[2])], x[1], x[2])):
        run = (h, starts[(s, o)])
        counters[run] += 1
        expect[(s, o)] = counters[run]
    got = {(r.session, r.offset): r.fhSeqNo for r in jobs.assign_sequence(spark, root).collect()}
    assert got == expect


def test_align_snapshots(spark, root):
    deltas = {(r.session, r.offset): r for r in read_table(spark, root, "deltas").collect()}
    snaps = read_table(spark, root, "snapshots").collect()
    by_book = defaultdict(lambda: ([], []))
    for r in deltas.values():
        by_book[(r.sym, r.session)][0].append(r)
    for r in snaps:
        by_book[(r.sym, r.session)][1].append(r)
    expect = set()
    for (sym, session), (ds, ss) in by_book.items():
        ds.sort(key=lambda r: r.offset)
        ss.sort(key=lambda r: r.offset)
        for i, s in enumerate(ss):
            if not s.success:
                continue
            nxt = ss[i + 1].offset if i + 1 < len(ss) else math.inf
            cand = [d for d in ds if d.offset < s.offset][-1:]
            for d in ds:
                if s.offset < d.offset < nxt:
                    cand.append(d)
                    if not d.finalUpdateId < s.lastUpdateId + 1:
                        break
            for d in cand:
                s1 = s.lastUpdateId + 1
                label = "stale" if d.finalUpdateId < s1 else ("snapshot_too_old" if d.firstUpdateId > s1 else "bridging")
                expect.add((session, s.offset, d.offset, label))
    got = {(r.session, r.snapshotOffset, r.offset, r.label) for r in jobs.align_snapshots(spark, root).collect()}
    assert got == expect


def test_attribute_gaps(spark, root):
    trades = read_table(spark, root, "trades").collect()
    order = sorted(trades, key=lambda r: (r.fhRecvTimeUtcNs, r.fhSeqNo, r.tradeId))
    seq_rows = {}
    for r in order:
        k = (r.fhRecvTimeUtcNs, r.fhSeqNo)
        seq_rows[k] = min(seq_rows.get(k, r.tradeId), r.tradeId)
    keys = sorted(seq_rows)
    holes = []
    for prev, cur in zip(keys, keys[1:]):
        if cur[1] != 1 and cur[1] > prev[1] + 1:
            holes.append((cur[0], cur[1], seq_rows[cur]))
    by_sym = defaultdict(list)
    for r in order:
        by_sym[r.sym].append(r)
    expect = []
    for sym, rs in by_sym.items():
        for a, b in zip(rs, rs[1:]):
            if b.tradeId - a.tradeId > 1:
                ka = (a.fhRecvTimeUtcNs, a.fhSeqNo, a.tradeId)
                kb = (b.fhRecvTimeUtcNs, b.fhSeqNo, b.tradeId)
                cause = "pipeline" if any(ka < h <= kb for h in holes) else "upstream"
                expect.append((sym, b.tradeId, b.fhRecvTimeUtcNs, b.fhSeqNo, b.tradeId - a.tradeId - 1, cause))
    got = [
        (r.sym, r.tradeId, r.fhRecvTimeUtcNs, r.fhSeqNo, r.missed, r.cause)
        for r in jobs.attribute_gaps(spark, root).collect()
    ]
    assert sorted(got) == sorted(expect)


def test_wide_latency_percentiles(spark, root):
    groups = defaultdict(list)
    for r in read_table(spark, root, "trades").collect():
        if r.rdbApplyTimeUtcNs is not None:
            hour = r.time.replace(minute=0, second=0, microsecond=0)
            groups[(r.sym, hour)].append((r.rdbApplyTimeUtcNs - r.fhRecvTimeUtcNs) / 1e6)
    out = jobs.wide_latency_percentiles(spark, root).collect()
    assert len(out) == len(groups)
    for r in out:
        xs = sorted(groups[(r.sym, r.hour)])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p95 <= r.p99
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            idx = min(max(math.floor(p * (n - 1) + 0.5), 0), n - 1)
            positions = [i for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(i - idx) for i in positions) <= math.ceil(0.01 * n)
