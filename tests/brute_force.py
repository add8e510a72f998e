"""Plain-Python restatements of the garage and catalog rules, used as brute-force checks."""

import csv
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict

SPECIAL = {"ß": "ss", "æ": "ae", "Æ": "AE", "ø": "o", "Ø": "O"}


def fold(s):
    if s is None:
        return None
    out = []
    for ch in s:
        if ch in SPECIAL:
            out.append(SPECIAL[ch])
            continue
        d = unicodedata.normalize("NFD", ch)
        if len(d) > 1 and d[0].isascii() and d[0].isalpha() and all(unicodedata.category(x) == "Mn" for x in d[1:]):
            out.append(d[0])
        else:
            out.append(ch)
    return "".join(out)


def loads_object(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def latest_directory_entries(directory_rows):
    latest = max(directory_rows, key=lambda r: r["fetched_at"])
    doc = loads_object(latest["body"]) or {}
    entries = set()
    for v in doc.values():
        if isinstance(v, list):
            for area in v:
                for e in (area or {}).get("e") or []:
                    entries.add((e.get("a"), e.get("c"), fold(e.get("n"))))
    return entries


def distinct_responses(garage_rows):
    seen = {}
    for r in garage_rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def stopped_bus_counts(directory_rows, garage_rows):
    entries = latest_directory_entries(directory_rows)
    per_code = Counter()
    for r in distinct_responses(garage_rows):
        doc = loads_object(r["body"])
        ts = r["fetched_at"].replace(second=0, microsecond=0)
        n = 0
        if doc is not None:
            for line in doc.get("l") or []:
                n += len(line.get("vs") or [])
        per_code[(r["company_reference_code"], ts)] += n
    out = []
    for (code, ts), total in per_code.items():
        if total == 0:
            continue
        for a, c, name in entries:
            if c == code:
                out.append((a, c, name, total, ts))
    return out


def areas_collect(counts):
    groups = defaultdict(list)
    for a, c, name, total, ts in counts:
        groups[(c, name, total, ts)].append(a)
    return [(c, name, total, ts, sorted(areas)) for (c, name, total, ts), areas in groups.items()]


INPUT_TAG = re.compile(r"<input\s[^>]*>")


def input_value(html, field):
    if html is None:
        return None
    for tag in INPUT_TAG.findall(html):
        if re.search(r'\sid="' + field + '"', tag) and re.search(r'\svalue="[^"]*"', tag):
            return re.search(r'\svalue="([^"]*)"', tag).group(1)
    return None


def latest_pages(page_rows):
    best = {}
    for r in page_rows:
        k = r["line_sign"]
        if k not in best or (r["fetched_at"], r["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = r
    return {k: (input_value(r["html"], "empresa"), input_value(r["html"], "areCod")) for k, r in best.items()}


def requested_from_list(line_rows):
    out = set()
    for r in line_rows:
        fields = next(csv.reader(io.StringIO(r["line"]), skipinitialspace=True), [])
        if len(fields) < 2:
            continue
        name, num = fields[0].strip(" "), fields[1].strip(" ")
        try:
            number = int(num)
        except ValueError:
            continue
        if name:
            out.add((name, number))
    return out


def to_long(text):
    if text is None:
        return None
    try:
        return int(text.strip(" "))
    except ValueError:
        return None


def build_catalog(requested, page_rows, alias_rows):
    pages = latest_pages(page_rows)
    aliases = {r["id"]: r["fix"] for r in alias_rows}
    out = set()
    for name, number in requested:
        own = pages.get(name)
        alt = pages.get(name + "0")
        if own is not None and own[0] is not None:
            sign, (company, area) = name, own
        elif alt is not None and alt[0] is not None:
            sign, (company, area) = name + "0", alt
        else:
            continue
        short = fold(company.lower())
        out.add((sign, number, aliases.get(short, short), to_long(area)))
    return out
