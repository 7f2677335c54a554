"""Plain-Python versions of queries, used as independent answers in tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import regex

_HAN = regex.compile(r"\p{Han}")
_ALNUM = regex.compile(r"[\p{L}\p{N}]")


def dictionary(words):
    out = set()
    for w in words:
        w = w.strip()
        if w and all(_HAN.match(c) for c in w):
            out.add(w)
    return out


def tokens(text, words):
    s = text.lower()
    longest = max((len(w) for w in words), default=0)
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if _HAN.match(c):
            take = 1
            for k in range(min(longest, len(s) - i), 1, -1):
                if s[i:i + k] in words:
                    take = k
                    break
            out.append(s[i:i + take])
            i += take
        elif _ALNUM.match(c):
            j = i
            while j < len(s) and _ALNUM.match(s[j]) and not _HAN.match(s[j]):
                j += 1
            out.append(s[i:j])
            i = j
        else:
            i += 1
    return out


def valid_day(text):
    if text is None or not regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def search(requests, index, words):
    """All search outputs for requests over sale-detail rows (dicts)."""
    by_day = defaultdict(list)
    for row in index:
        by_day[row["dt"]].append(row)
    result = {}
    for r in requests:
        day = valid_day(r["dt"])
        terms = list(dict.fromkeys(tokens(r["keyword"], words))) if r["keyword"] is not None else []
        hits = []
        if day is not None and terms:
            for row in by_day.get(day, []):
                if all(t in row["sku_tokens"] for t in terms):
                    hits.append(row)
        docs = by_day.get(day, []) if day else []
        scores = {}
        if hits:
            n_docs = len(docs)
            avgdl = sum(len(d["sku_tokens"]) for d in docs) / n_docs
            for h in hits:
                score = 0.0
                for t in terms:
                    n = sum(1 for d in docs if t in d["sku_tokens"])
                    tf = h["sku_tokens"].count(t)
                    idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
                    score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(h["sku_tokens"]) / avgdl))
                scores[h["order_detail_id"]] = score
        ids = sorted(h["order_detail_id"] for h in hits)
        page = []
        p, size = r["startpage"], r["page_size"]
        if ids and p is not None and size is not None and p >= 1 and size >= 1:
            page = ids[(p - 1) * size:p * size]
        result[r["request_id"]] = {"hits": hits, "ids": ids, "page": page, "scores": scores}
    return result


def pct(n, total):
    return math.floor(n * 1000 / total + 0.5) / 10 if total else 0.0


def components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def forecast(hourly, history_days=7):
    """hourly: {(date, hour): amount or None} -> {(forecast_date, hour): (amount, days_observed)}."""
    dates = sorted({d for d, _ in hourly})
    out = {}
    for d in dates:
        window = [d - dt.timedelta(days=k) for k in range(history_days)]
        observed = sum(1 for w in window if w in set(dates))
        for h in range(24):
            hour = f"{h:02d}"
            total = sum((hourly.get((w, hour)) or 0.0) for w in window)
            days = min(history_days, (d - dates[0]).days + 1)
            out[(d + dt.timedelta(days=1), hour)] = (total / days, observed)
    return out


def counter(rows, key):
    return Counter(key(r) for r in rows)
