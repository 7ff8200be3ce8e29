"""Decode-based reports checked against a brute-force Python version on the landed tables."""

from __future__ import annotations

import collections
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from postwire.operators.engagement import repeated_post_ids
from postwire.plans import reports
from tests import reference as R


def _collect(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


def test_decode_json_matches_rules(spark, landed):
    folder, rows, _, _ = landed
    got = reports.decode_json(spark, folder).collect()
    assert len(got) == len(rows)
    want = collections.Counter()
    for row in rows:
        rec = R.record(row["value"])
        want[(row["partition"], row["offset"], tuple(rec[f] for f in R.FIELDS))] += 1
    have = collections.Counter()
    for r in got:
        rec = r["record"]
        values = tuple(None for _ in R.FIELDS) if rec is None else tuple(rec[f] for f in R.FIELDS)
        have[(r["partition"], r["offset"], values)] += 1
    assert have == want


def test_quarantine_reasons(spark, landed):
    folder, rows, _, _ = landed
    got = collections.Counter((r["partition"], r["offset"], r["reason"])
                              for r in reports.quarantine_bad_messages(spark, folder).collect())
    want = collections.Counter()
    for row in rows:
        why = R.reason(row["value"])
        if why:
            want[(row["partition"], row["offset"], why)] += 1
    assert got == want
    assert got  # the tables carry bad messages


def test_every_row_is_quarantined_or_filterable(spark, landed):
    folder, rows, _, _ = landed
    bad = sum(1 for row in rows if R.reason(row["value"]))
    good = [R.record(row["value"]) for row in rows if not R.reason(row["value"])]
    assert all(g["created_at"] and g["likes"] is not None and g["retweets"] is not None for g in good)
    assert reports.quarantine_bad_messages(spark, folder).count() == bad


def test_filter_selectivity_report(spark, landed):
    folder, _, _, decoded = landed
    got = reports.filter_selectivity_report(spark, folder).first().asDict()
    weekday = sum(1 for r in decoded.values() if r["created_at"] and r["created_at"].isoweekday() <= 4)
    engagement = sum(1 for r in decoded.values()
                     if r["likes"] is not None and r["retweets"] is not None and r["likes"] > 10000
                     and r["retweets"] > 1000)
    both = sum(1 for r in decoded.values() if R.popular(r))
    assert got["messages"] == len(decoded)
    assert (got["weekday_pass"], got["engagement_pass"], got["both_pass"]) == (weekday, engagement, both)
    assert got["selectivity"] == pytest.approx(both / len(decoded))


def test_author_engagement_summary(spark, landed):
    folder, _, _, decoded = landed
    got = _collect(reports.author_engagement_summary(spark, folder), ["author_id"])
    want = {}
    for rec in decoded.values():
        a = rec["author_id"]
        if a is None:
            continue
        w = want.setdefault(a, {"messages": 0, "likes": [], "retweets": [], "created": [], "popular": 0})
        w["messages"] += 1
        if rec["likes"] is not None:
            w["likes"].append(rec["likes"])
        if rec["retweets"] is not None:
            w["retweets"].append(rec["retweets"])
        if rec["created_at"] is not None:
            w["created"].append(rec["created_at"])
        w["popular"] += R.popular(rec)
    assert set(got) == set(want)
    for a, w in want.items():
        g = got[a]
        assert g["messages"] == w["messages"]
        assert g["likes_sum"] == (sum(w["likes"]) if w["likes"] else None)
        assert g["retweets_sum"] == (sum(w["retweets"]) if w["retweets"] else None)
        assert g["first_created"] == (min(w["created"]) if w["created"] else None)
        assert g["last_created"] == (max(w["created"]) if w["created"] else None)
        assert g["popular"] == w["popular"]


def test_daily_popular_counts(spark, landed):
    folder, _, _, decoded = landed
    got = _collect(reports.daily_popular_counts(spark, folder), ["created_date"])
    want = collections.defaultdict(lambda: [0, 0, 0])
    for rec in decoded.values():
        if R.popular(rec):
            w = want[rec["created_at"].date()]
            w[0] += 1
            w[1] += rec["likes"]
            w[2] += rec["retweets"]
    assert {d: [g["posts"], g["likes_sum"], g["retweets_sum"]] for d, g in got.items()} == dict(want)


HASHTAG = re.compile(r"(?<![^\W_])(?<!_)#([^\W_]|_|[\u0300-\u036f])+")


def _hashtags(text):
    tags = []
    for m in re.finditer(r"#", text):
        i = m.start()
        if i > 0:
            prev = text[i - 1]
            if prev == "_" or unicodedata.category(prev)[0] == "L" or unicodedata.category(prev) == "Nd":
                continue
        j = i + 1
        while j < len(text) and (text[j] == "_" or unicodedata.category(text[j])[0] in "LM"
                                 or unicodedata.category(text[j]) == "Nd"):
            j += 1
        if j > i + 1:
            tags.append(unicodedata.normalize("NFC", text[i + 1:j].lower()))
    return tags


def test_hashtag_counts(spark, landed):
    folder, _, _, decoded = landed
    got = {r["tag"]: (r["occurrences"], r["messages"]) for r in reports.hashtag_counts(spark, folder).collect()}
    occ, msgs = collections.Counter(), collections.Counter()
    for rec in decoded.values():
        if rec["text"] is None:
            continue
        tags = _hashtags(rec["text"])
        occ.update(tags)
        msgs.update(set(tags))
    assert got == {t: (occ[t], msgs[t]) for t in occ}


def test_mention_counts(spark, landed):
    folder, _, _, decoded = landed
    got = {r["mentioned_id"]: (r["mentions"], r["messages"], r["mentioners"])
           for r in reports.mention_counts(spark, folder).collect()}
    mentions, messages, mentioners = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for rec in decoded.values():
        text = rec["text"]
        if text is None:
            continue
        found = []
        for m in re.finditer(r"@u([0-9]+)", text):
            i = m.start()
            if i > 0 and (text[i - 1] == "_" or unicodedata.category(text[i - 1])[0] == "L"
                          or unicodedata.category(text[i - 1]) == "Nd"):
                continue
            found.append(int(m.group(1)))
        mentions.update(found)
        messages.update(set(found))
        for f in set(found):
            if rec["author_id"] is not None:
                mentioners[f].add(rec["author_id"])
    assert got == {k: (mentions[k], messages[k], len(mentioners[k])) for k in mentions}


def test_likes_percentiles(spark, landed):
    folder, _, _, decoded = landed
    got = {r["metric"]: r.asDict() for r in reports.likes_percentiles(spark, folder).collect()}
    for metric in ("likes", "retweets"):
        values = [rec[metric] for rec in decoded.values() if rec[metric] is not None]
        assert got[metric]["count"] == len(values)
        for p in (50, 90, 99):
            assert got[metric][f"p{p}"] == R.nearest_rank(values, p)


def test_text_length_profile(spark, landed):
    folder, _, _, decoded = landed
    got = {r["bucket"]: (r["messages"], r["max_length"]) for r in reports.text_length_profile(spark, folder).collect()}
    want = collections.defaultdict(lambda: [0, None])
    for rec in decoded.values():
        t = rec["text"]
        if t is None:
            b, n = "null", None
        else:
            n = len(t)
            b = ("0" if n == 0 else "1-10" if n <= 10 else "11-50" if n <= 50 else "51-140" if n <= 140
                 else "141-280" if n <= 280 else "281-1000" if n <= 1000 else "1001+")
        w = want[b]
        w[0] += 1
        if n is not None:
            w[1] = n if w[1] is None else max(w[1], n)
    assert got == {b: tuple(w) for b, w in want.items()}


def test_latest_post_per_author(spark, landed):
    folder, _, _, decoded = landed
    got = {r["author_id"]: (r["partition"], r["offset"]) for r in reports.latest_post_per_author(spark, folder).collect()}
    best = {}
    for (topic, part, off), rec in decoded.items():
        if rec["author_id"] is None or rec["created_at"] is None:
            continue
        key = (rec["created_at"], -part, -off)
        if rec["author_id"] not in best or key > best[rec["author_id"]][0]:
            best[rec["author_id"]] = (key, (part, off))
    assert got == {a: v[1] for a, v in best.items()}


def test_top_authors_by_likes(spark, landed):
    folder, _, _, decoded = landed
    got = [(r["rank"], r["author_id"], r["likes_sum"], r["messages"])
           for r in reports.top_authors_by_likes(spark, folder, k=25).orderBy("rank").collect()]
    totals = collections.defaultdict(lambda: [0, 0])
    for rec in decoded.values():
        if rec["author_id"] is not None and rec["likes"] is not None:
            totals[rec["author_id"]][0] += rec["likes"]
            totals[rec["author_id"]][1] += 1
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1][0], kv[0]))[:25]
    assert got == [(i + 1, a, t[0], t[1]) for i, (a, t) in enumerate(ordered)]


def test_phrase_usage(spark, landed):
    folder, _, _, decoded = landed
    phrases = pq.read_table(f"{folder}/phrases.parquet").to_pylist()
    got = {r["phrase_id"]: (r["messages"], r["authors"]) for r in reports.phrase_usage(spark, folder).collect()}
    by_text = collections.defaultdict(list)
    for rec in decoded.values():
        if rec["text"] is not None:
            by_text[rec["text"]].append(rec["author_id"])
    want = {}
    for p in phrases:
        authors = by_text.get(p["phrase"], [])
        want[p["phrase_id"]] = (len(authors), len({a for a in authors if a is not None}))
    assert got == want


def test_repeated_post_ids(spark, landed):
    folder, _, distinct, decoded = landed
    got = {r["id"]: (r["messages"], r["authors"], r["same_payload"]) for r in reports.repeated_post_ids(spark, folder).collect()}
    groups = collections.defaultdict(list)
    for pos, rec in decoded.items():
        if rec["id"] is not None:
            groups[rec["id"]].append((rec["author_id"], bytes(distinct[pos]["value"])))
    want = {i: (len(g), len({a for a, _ in g if a is not None}), len({v for _, v in g}) == 1)
            for i, g in groups.items() if len(g) >= 2}
    assert got == want


def test_repeated_post_ids_with_and_without_authors(spark):
    """Made-up payloads, each at its own offset; every message is stored twice."""
    payloads = ['{"id": 1, "author_id": 7}'] * 2 + ['{"id": 2, "author_id": 7}', '{"id": 2, "author_id": 7, "likes": 1}']
    payloads += ['{"id": 3, "author_id": 7}', '{"id": 3, "author_id": 8}', '{"id": 3, "author_id": 8}']
    payloads += ['{"id": 4}'] * 3 + ['{"id": 5}', '{"id": 5, "author_id": 7}', '{"id": 6}', '{"id": 6, "author_id": null}']
    payloads += ['{"id": 9, "author_id": 7}', '{"author_id": 7}', '{"author_id": 7}', "", "", None, None]
    rows = [("t", 0, i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows * 2, "topic string, partition int, offset long, value binary")
    assert {tuple(r) for r in repeated_post_ids(raw).collect()} == {
        (1, 2, 1, True), (2, 2, 1, False), (3, 3, 2, False), (4, 3, 0, True), (5, 2, 1, False), (6, 2, 0, False)}


def test_monthly_active_authors(spark, landed):
    folder, _, _, decoded = landed
    got = {r["month"]: (r["messages"], r["authors"], r["hot_share"]) for r in reports.monthly_active_authors(spark, folder).collect()}
    per = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for rec in decoded.values():
        if rec["created_at"] is None:
            continue
        month = rec["created_at"].date().replace(day=1)
        totals[month] += 1
        if rec["author_id"] is not None:
            per[month][rec["author_id"]] += 1
    assert set(got) == set(totals)
    for m, n in totals.items():
        top = max(per[m].values()) if per[m] else None
        assert got[m][0] == n and got[m][1] == len(per[m])
        assert got[m][2] == (pytest.approx(top / n) if top else None)


def test_weekday_hour_heatmap_and_histogram(spark, landed):
    folder, _, _, decoded = landed
    heat = {(r["weekday"], r["hour"]): (r["messages"], r["likes_sum"]) for r in reports.weekday_hour_heatmap(spark, folder).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    hist = collections.Counter()
    for rec in decoded.values():
        if rec["created_at"] is not None:
            w = want[(rec["created_at"].isoweekday(), rec["created_at"].hour)]
            w[0] += 1
            w[1] += rec["likes"] or 0
        if rec["likes"] is not None:
            hist[-1 if rec["likes"] < 0 else len(str(rec["likes"])) - 1] += 1
    assert heat == {k: tuple(v) for k, v in want.items()}
    got_hist = {r["bucket"]: (r["lower"], r["messages"]) for r in reports.likes_histogram(spark, folder).collect()}
    assert got_hist == {b: (None if b < 0 else 0 if b == 0 else 10**b, n) for b, n in hist.items()}


def test_payload_key_inventory_and_formats(spark, landed):
    folder, _, distinct, _ = landed
    keys = collections.Counter()
    forms = collections.Counter()
    for row in distinct.values():
        obj = R.parse(row["value"])
        if obj is not None and obj is not R.NOT_OBJECT:
            keys.update(set(obj.names))
        v = None if obj is None or obj is R.NOT_OBJECT else obj.get("created_at")
        if v is None:
            form, frac = "missing", False
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            form, frac = "number", False
        elif isinstance(v, str) and R.created_at(v) is not None:
            form = "z" if v.endswith("Z") else "offset" if re.search(r"[+-]\d\d:\d\d$", v) else "zoneless"
            frac = bool(re.search(r"T\d\d:\d\d:\d\d\.", v))
        else:
            form, frac = "invalid", False
        forms[(form, frac)] += 1
    got_keys = {r["key_name"]: (r["messages"], r["in_schema"]) for r in reports.payload_key_inventory(spark, folder).collect()}
    assert got_keys == {k: (n, k in R.FIELDS) for k, n in keys.items()}
    got_forms = {(r["form"], r["fraction"]): r["messages"] for r in reports.timestamp_format_profile(spark, folder).collect()}
    assert got_forms == dict(forms)


def test_validate_raw_messages(spark, landed):
    folder, _, distinct, _ = landed
    got = {(r["partition"], r["offset"]): (r["ok"], r["reason"], None if r["extra_keys"] is None else list(r["extra_keys"]))
           for r in reports.validate_raw_messages(spark, folder).collect()}
    want = {}
    for (topic, part, off), row in distinct.items():
        obj = R.parse(row["value"])
        extra = None
        if obj is not None and obj is not R.NOT_OBJECT:
            extra = sorted({k for k in obj.names if k not in R.FIELDS})
        why = R.reason(row["value"])
        want[(part, off)] = (why is None, why, extra)
    assert got == want


def test_approximate_reports_within_bounds(spark, landed):
    folder, _, _, decoded = landed
    per_day = collections.defaultdict(set)
    counts = collections.Counter()
    for rec in decoded.values():
        if rec["author_id"] is not None and rec["created_at"] is not None:
            per_day[rec["created_at"].date()].add(rec["author_id"])
            counts[rec["created_at"].date()] += 1
    for r in reports.approx_distinct_authors_by_day(spark, folder).collect():
        exact = len(per_day[r["created_date"]])
        assert r["messages"] == counts[r["created_date"]]
        assert abs(r["authors"] - exact) <= max(1, 0.05 * exact) and r["authors"] <= r["messages"]
    texts = [rec["text"] for rec in decoded.values() if rec["text"] is not None]
    row = reports.approx_distinct_texts(spark, folder).first()
    assert row["messages"] == len(texts)
    assert abs(row["texts"] - len(set(texts))) <= 0.02 * len(set(texts))
    authors = collections.Counter(rec["author_id"] for rec in decoded.values() if rec["author_id"] is not None)
    n = sum(authors.values())
    heavy = {r["author_id"]: r["share"] for r in reports.approx_heavy_authors(spark, folder).collect()}
    for a, c in authors.items():
        if c / n >= 0.01:
            assert a in heavy
    for a, share in heavy.items():
        assert authors[a] / n >= 0.005 and abs(share - authors[a] / n) <= 0.001
