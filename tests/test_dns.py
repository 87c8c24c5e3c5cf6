"""DNS decoding, flattening, pairing and enrichment on hand-built wire messages."""

from __future__ import annotations

import datetime as dt
import random
import struct

import pytest

from tidewater.functions.dnswire import Malformed, decode
from tidewater.operators import dns
from tidewater.schemas import DNS_CAPTURES


def name(n: str) -> bytes:
    out = b""
    for label in n.rstrip(".").split("."):
        out += bytes([len(label)]) + label.encode()
    return out + b"\x00"


def message(mid, flags, qname, qtype=1, answers=(), raw_answers=b""):
    body = struct.pack(">HHHHHH", mid, flags, 1 if qname else 0, len(answers) + (1 if raw_answers else 0), 0, 0)
    if qname:
        body += name(qname) + struct.pack(">HH", qtype, 1)
    for owner, rtype, ttl, rdata in answers:
        body += (b"\xc0\x0c" if owner is None else name(owner)) + struct.pack(">HHIH", rtype, 1, ttl, len(rdata)) + rdata
    return body + raw_answers


def tcp(m: bytes) -> bytes:
    return struct.pack(">H", len(m)) + m


def test_golden_messages():
    q = bytes.fromhex("123401000001000000000000076578616d706c6503636f6d0000010001")
    assert decode(q, "udp") == (False, 4660, 256, [("example.com.", "A", "IN")], [])
    r = bytes.fromhex(
        "123481800001000100000000076578616d706c6503636f6d0000010001c00c000100010000012c0004c0000201"
    )
    assert decode(r, "udp") == (True, 4660, 33152, [("example.com.", "A", "IN")], [("example.com.", "A", 300, "192.0.2.1")])


def test_record_formats_and_failures():
    v6 = bytes.fromhex("20010db8000000000001000000000001")
    m = message(
        7, 0x8180, "Mail.Example.org", qtype=15,
        answers=[
            (None, 28, 60, v6),
            (None, 15, 60, b"\x00\x0a" + b"\xc0\x0c"),
            (None, 16, 60, b'\x05hi "x' + b"\x02ok"),
            (None, 5, 60, name("alias.example.org")),
            (None, 65, 60, b"\x00\x01"),
        ],
    )
    r = decode(tcp(m), "tcp")
    assert r[3] == [("Mail.Example.org.", "MX", "IN")]
    assert [a[3] for a in r[4]] == [
        "2001:db8::1:0:0:1",
        "10 Mail.Example.org.",
        '"hi \\"x" "ok"',
        "alias.example.org.",
        "\\# 2 0001",
    ]
    with pytest.raises(Malformed):
        decode(tcp(m)[:-1], "tcp")  # length prefix disagrees
    with pytest.raises(Malformed):
        decode(b"\x00\x01", "udp")  # short header
    loop = struct.pack(">HHHHHH", 1, 0, 1, 0, 0, 0) + b"\xc0\x0c" + b"\x00\x01\x00\x01"
    with pytest.raises(Malformed):
        decode(loop, "udp")  # pointer to itself
    long_label = struct.pack(">HHHHHH", 1, 0, 1, 0, 0, 0) + b"\x40" + b"a" * 64 + b"\x00\x00\x01\x00\x01"
    with pytest.raises(Malformed):
        decode(long_label, "udp")
    no_question = struct.pack(">HHHHHH", 9, 0x8183, 0, 0, 0, 0)
    assert decode(no_question, "udp") == (True, 9, 0x8183, [], [])


T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def a(ip: str) -> bytes:
    return bytes(int(x) for x in ip.split("."))


@pytest.fixture(scope="module")
def captures(spark):
    rows = [
        (1, T0, "10.0.0.1", "udp", message(5, 0x0100, "WWW.Example.com")),
        (2, T0 + dt.timedelta(seconds=300), "10.0.0.1", "udp", message(5, 0x8180, "www.example.com", answers=[(None, 1, 30, a("192.0.2.9")), (None, 1, 30, a("10.1.2.3"))])),
        (3, T0 + dt.timedelta(seconds=300), "10.0.0.1", "udp", message(5, 0x8183, "www.example.com")),
        (4, T0 + dt.timedelta(seconds=1), "10.0.0.1", "udp", message(5, 0x0100, "www.example.com")),
        (5, T0, "10.0.0.2", "tcp", tcp(message(6, 0x0100, "a.test"))),
        (6, T0 + dt.timedelta(seconds=301), "10.0.0.2", "tcp", tcp(message(6, 0x8180, "a.test", answers=[(None, 1, 5, a("8.8.8.8"))]))),
        (7, T0, "10.0.0.3", "udp", b"junk"),
        (8, T0, "10.0.0.4", "udp", message(8, 0x8180, "x.sample.com", answers=[(None, 5, 5, name("y.sample.com")), ("y.sample.com", 5, 5, name("x.sample.com"))])),
    ]
    return spark.createDataFrame(rows, DNS_CAPTURES)


def test_decode_quarantine_law_and_flatten(captures):
    msgs = dns.decode_messages(captures)
    q = dns.quarantine(captures).collect()
    assert [r.capture_id for r in q] == [7]
    assert msgs.count() + len(q) == captures.count()
    flat = {r.capture_id: r for r in dns.flatten(msgs).collect()}
    assert flat[1].domain == "www.example.com" and flat[1].record_type == "A" and flat[1].response is None
    assert flat[2].response == "10.1.2.3,192.0.2.9"


def test_pairing_window_is_inclusive_and_earliest(captures):
    pairs = {r.query_capture_id: r for r in dns.pair_messages(dns.decode_messages(captures)).collect()}
    assert pairs[1].response_capture_id == 2 and pairs[1].latency_seconds == 300.0 and pairs[1].rcode == 0
    assert pairs[4].response_capture_id == 2
    assert pairs[5].response_capture_id is None and pairs[5].latency_seconds is None
    assert set(pairs) == {1, 4, 5}


def brute_pairs(rows, timeout=300):
    out = {}
    for q in rows:
        if q["resp"]:
            continue
        best = None
        for r in rows:
            if not r["resp"] or r["key"] != q["key"]:
                continue
            d = (r["t"] - q["t"]).total_seconds()
            if 0 <= d <= timeout and (best is None or (r["t"], r["id"]) < (best["t"], best["id"])):
                best = r
        out[q["id"]] = None if best is None else best["id"]
    return out


def test_pairing_matches_brute_force(spark):
    rng = random.Random(3)
    rows, data = [], []
    for i in range(400):
        resp = rng.random() < 0.5
        key = (f"10.0.0.{rng.randint(1, 3)}", rng.randint(1, 4), rng.choice(["a.test", "b.test"]))
        t = T0 + dt.timedelta(seconds=rng.choice([0, 100, 200, 300, 301, 600, 899, 900, 1200]) + rng.choice([0, 0, 0.5]))
        msg = message(key[1], 0x8180 if resp else 0x0100, key[2])
        rows.append((i, t, key[0], "udp", msg))
        data.append({"id": i, "t": t, "key": key, "resp": resp})
    caps = spark.createDataFrame(rows, DNS_CAPTURES)
    got = {r.query_capture_id: r.response_capture_id for r in dns.pair_messages(dns.decode_messages(caps)).collect()}
    assert got == brute_pairs(data)


def test_cname_chains(captures):
    ch = {r.capture_id: r for r in dns.cname_chains(dns.decode_messages(captures)).collect()}
    assert ch[2].final_name == "www.example.com" and ch[2].hops == 0 and ch[2].addresses == ["10.1.2.3", "192.0.2.9"]
    assert ch[8].final_name is None and ch[8].hops == 2 and ch[8].addresses == []


def test_reputation_suffixes_on_label_boundaries(spark, captures):
    rules = spark.createDataFrame(
        [("ample.com", "bad", -1.0), ("example.com", "corp", 0.5), ("www.example.com", "web", None), ("test", "tld", 0.1)],
        "suffix string, category string, reputation double",
    )
    rep = {r.capture_id: (r.matched_suffix, r.reputation) for r in dns.domain_reputation(dns.decode_messages(captures), rules).collect()}
    assert rep[1] == ("www.example.com", None)
    assert rep[5] == ("test", 0.1)
    assert rep[8] == (None, None)
    cats = {r.domain: (r.tld, r.depth, r.category) for r in dns.domain_categories(dns.decode_messages(captures), rules).collect()}
    assert cats["www.example.com"] == ("com", 3, "web")
    assert cats["x.sample.com"] == ("com", 3, None)


def test_geolocation_range_join(spark, captures):
    ranges = spark.createDataFrame(
        [(3221225984, 3221226239, "XA"), (167837696, 167903231, "XB")],  # 192.0.2.0/24 and 10.1.0.0/16
        "ip_start long, ip_end long, country string",
    )
    geo = {(r.capture_id, r.position): (r.ip_number, r.country) for r in dns.answer_geolocation(dns.decode_messages(captures), ranges).collect()}
    assert geo[(2, 0)] == (3221225993, "XA")
    assert geo[(2, 1)] == (167838211, "XB")
    assert geo[(6, 0)][1] is None


def test_heavy_hitters_and_anomalies_against_exact(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        d = "hot.test" if rng.random() < 0.3 else f"d{rng.randint(0, 60)}.test"
        t = T0 + dt.timedelta(hours=rng.randint(0, 48))
        rows.append((i, t, f"10.0.{rng.randint(0, 9)}.1", "udp", message(i % 65536, 0x0100, d)))
    caps = spark.createDataFrame(rows, DNS_CAPTURES).repartition(4)
    msgs = dns.decode_messages(caps)
    exact = {}
    for r in rows:
        d = decode(r[4], "udp")[3][0][0].rstrip(".")
        exact[d] = exact.get(d, 0) + 1
    n = len(rows)
    hh = dns.heavy_hitter_domains(msgs, capacity=20).collect()
    assert len(hh) == 20
    for r in hh:
        assert abs(r.est_queries - exact[r.domain]) <= n / 20
    assert hh[0].domain == "hot.test"
    # Anomalies: compare with a direct computation over the dense hour grid.
    hourly = {}
    for r in rows:
        d = decode(r[4], "udp")[3][0][0].rstrip(".")
        h = r[1].replace(minute=0, second=0, microsecond=0)
        hourly[(d, h)] = hourly.get((d, h), 0) + 1
    hours = sorted({h for _, h in hourly})
    grid = [hours[0] + dt.timedelta(hours=k) for k in range(int((hours[-1] - hours[0]).total_seconds() // 3600) + 1)]
    expected = set()
    for d in {d for d, _ in hourly}:
        for i, h in enumerate(grid):
            if i < 24 or hourly.get((d, h), 0) == 0:
                continue
            prev = [hourly.get((d, grid[j]), 0) for j in range(i - 24, i)]
            mean = sum(prev) / 24
            std = (sum((x - mean) ** 2 for x in prev) / 24) ** 0.5
            if hourly[(d, h)] > mean + 3 * std + 1e-9:
                expected.add((d, h))
    got = {(r.domain, r.hour) for r in dns.hourly_anomalies(msgs).collect()}
    assert got == expected


def test_decoder_never_fails_on_random_bytes():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=2000, deadline=None)
    @given(st.binary(max_size=200), st.sampled_from(["udp", "tcp"]))
    def check(wire, transport):
        try:
            out = decode(wire, transport)
        except Malformed:
            return
        is_response, mid, flags, qs, ans = out
        assert 0 <= mid < 65536 and 0 <= flags < 65536
        assert all(isinstance(q[0], str) and q[0].endswith(".") for q in qs)
        assert is_response or ans == []

    check()


def test_decoder_survives_mutations_of_real_messages():
    rng = random.Random(21)
    base = message(7, 0x8180, "a.example.org", answers=[(None, 1, 60, bytes([192, 0, 2, 1])), (None, 5, 60, b"\xc0\x0c")])
    for _ in range(3000):
        m = bytearray(base)
        for _ in range(rng.randint(1, 4)):
            m[rng.randrange(len(m))] = rng.randrange(256)
        m = bytes(m[: rng.randint(0, len(m))])
        try:
            decode(m, "udp")
        except Malformed:
            pass


def test_range_join_plan_has_no_nested_loop(spark, captures):
    ranges = spark.createDataFrame([(3221225984, 3221226239, "XA")], "ip_start long, ip_end long, country string")
    plan = dns.answer_geolocation(dns.decode_messages(captures), ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_nxdomain_clients(captures):
    rows = dns.nxdomain_clients(dns.decode_messages(captures)).collect()
    assert [(r.day.isoformat(), r.rank, r.client, r.nxdomain, r.domains) for r in rows] == [
        ("2024-03-10", 1, "10.0.0.1", 1, 1)
    ]
