"""Feed validation on the landed tables compared with a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from tidewater.plans import github, news

SHAPE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$")
ATOM = "{http://www.w3.org/2005/Atom}"


def strict(s):
    if not isinstance(s, str) or not SHAPE.match(s):
        return None
    d, t = s[:-1].split("T")
    try:
        return dt.datetime(*map(int, d.split("-")), *map(int, t.split(":")))
    except ValueError:
        return None


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_github_rules(spark, root):
    want_q, want = set(), []
    for p in pq.read_table(f"{root}/gh_pages.parquet").to_pylist():
        if p["http_status"] != 200:
            continue
        try:
            items = json.loads(p["body"])
        except ValueError:
            items = None
        if not isinstance(items, list):
            want_q.add((p["page_id"], None, "malformed"))
            continue
        for i, e in enumerate(items):
            if not isinstance(e, dict):
                want_q.add((p["page_id"], i, "malformed"))
            elif (
                any(k not in e for k in ("id", "type", "repo", "actor", "created_at", "payload"))
                or not isinstance(e["repo"], dict) or not isinstance(e["actor"], dict)
                or "name" not in e["repo"] or "login" not in e["actor"]
            ):
                want_q.add((p["page_id"], i, "missing_field"))
            elif strict(e["created_at"]) is None:
                want_q.add((p["page_id"], i, "bad_timestamp"))
            else:
                want.append((p["page_id"], str(e["id"]), e["type"], e["repo"]["name"], e["actor"]["login"], strict(e["created_at"]), e["payload"]))
    got_q = {(r.page_id, r.position, r.reason) for r in github.github_quarantine(spark, root).collect()}
    assert got_q == want_q
    got = [
        (r.page_id, r.event_id, r.event_type, r.repository, r.user, r.timestamp, None if r.payload is None else json.loads(r.payload))
        for r in github.normalize_github(spark, root).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_news_rules(spark, root):
    want_q, want = set(), []
    for p in pq.read_table(f"{root}/news_pages.parquet").to_pylist():
        if p["http_status"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            want_q.add((p["page_id"], None, "malformed"))
            continue
        if not isinstance(body, dict) or not isinstance(body.get("articles"), list):
            continue
        req = json.loads(p["request"])
        for i, a in enumerate(body["articles"]):
            if not isinstance(a, dict):
                want_q.add((p["page_id"], i, "malformed"))
            elif (
                any(k not in a for k in ("title", "content", "source", "author", "url", "publishedAt"))
                or not isinstance(a["source"], dict) or "name" not in a["source"]
            ):
                want_q.add((p["page_id"], i, "missing_field"))
            elif strict(a["publishedAt"]) is None:
                want_q.add((p["page_id"], i, "bad_timestamp"))
            else:
                url = a["url"]
                aid = hashlib.sha256((("None" if url is None else str(url)) + a["publishedAt"]).encode()).hexdigest()
                author = a["author"]
                if author in (None, "", []):
                    author = "Unknown"
                elif not isinstance(author, str):
                    author = json.dumps(author, separators=(",", ":"), ensure_ascii=False)
                want.append((p["page_id"], aid, a["title"], a["content"], a["source"]["name"], author, req["category"], req["language"], url, strict(a["publishedAt"])))
    got_q = {(r.page_id, r.position, r.reason) for r in news.news_quarantine(spark, root).collect()}
    assert got_q == want_q
    got = [
        (r.page_id, r.article_id, r.title, r.content, r.source, r.author, r.category, r.language, r.url, r.timestamp)
        for r in news.normalize_news(spark, root).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _decoded_captures(root):
    from tidewater.functions.dnswire import Malformed, decode

    out = {}
    for c in pq.read_table(f"{root}/dns_captures.parquet").to_pylist():
        try:
            out[c["capture_id"]] = (c, decode(c["wire"], c["transport"]))
        except Malformed:
            pass
    return out


def _bare(name):
    name = name.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return name[:-1] if name.endswith(".") else name


def test_dns_analytics(spark, root):
    from tidewater.plans import dns as jobs

    msgs = _decoded_captures(root)
    rcodes = {}
    for c, (resp, _mid, flags, qs, ans) in msgs.values():
        if resp:
            k = (c["captured_at"].date(), qs[0][1] if qs else None, flags & 15)
            rcodes.setdefault(k, [0, 0])
            rcodes[k][0] += 1
            rcodes[k][1] += 1 if ans else 0
    got = {(r.day, r.record_type, r.rcode): [r.responses, r.answered] for r in jobs.dns_rcode_summary(spark, root).collect()}
    assert got == rcodes

    rules = {r["suffix"].lower().rstrip("."): r for r in pq.read_table(f"{root}/domain_rules.parquet").to_pylist()}
    reputation = {}
    for cid, (_c, (_r, _m, _f, qs, _a)) in msgs.items():
        if qs:
            labels = _bare(qs[0][0]).split(".")
            best = next((".".join(labels[i:]) for i in range(len(labels)) if ".".join(labels[i:]) in rules), None)
            reputation[cid] = (best, rules[best]["reputation"] if best else None)
    got = {r.capture_id: (r.matched_suffix, r.reputation) for r in jobs.domain_reputation(spark, root).collect()}
    assert got == reputation

    chains = {}
    for cid, (_c, (resp, _m, _f, qs, ans)) in msgs.items():
        if not (resp and qs and ans):
            continue
        cur, seen, hops, loop = _bare(qs[0][0]), [_bare(qs[0][0])], 0, False
        while True:
            nxt = [a for a in ans if a[1] == "CNAME" and _bare(a[0]) == cur]
            if not nxt:
                break
            target, hops = _bare(nxt[0][3]), hops + 1
            if target in seen:
                loop = True
                break
            seen.append(target)
            cur = target
        addrs = [] if loop else sorted({a[3] for a in ans if a[1] in ("A", "AAAA") and _bare(a[0]) == cur})
        chains[cid] = (_bare(qs[0][0]), None if loop else cur, hops, addrs)
    got = {r.capture_id: (r.domain, r.final_name, r.hops, list(r.addresses)) for r in jobs.cname_chain_resolution(spark, root).collect()}
    assert got == chains
