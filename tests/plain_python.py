"""Straightforward row-at-a-time Python versions of the jobs, used to state expected results in tests.

They follow the written rules directly (json module, decimal arithmetic,
explicit loops in arrival order) and are only run on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = (
    "event_id", "event_type", "event_time", "user_id", "session_id", "product_id",
    "category", "quantity", "unit_price", "order_id", "shipping_status",
)
ENGAGEMENT = ("click", "add_to_cart", "purchase")
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\Z")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


class _Written(str):
    """A number token exactly as written in the line."""


def decode(line: str):
    """dict of the eleven fields as text, or None when the line is not one JSON object.

    Top-level numbers keep their token as written; nested values are compact JSON.
    """
    try:
        obj = json.loads(line, object_pairs_hook=dict, parse_constant=_reject_constant)
        raw = json.loads(line, object_pairs_hook=dict, parse_float=_Written, parse_int=_Written)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v, w = obj.get(f), raw.get(f)
        if v is None:
            out[f] = None
        elif isinstance(w, _Written):
            out[f] = str(w)
        elif isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[f] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        else:
            out[f] = str(v)
    return out


def event_ms(text):
    """Epoch milliseconds of a valid event time, else None."""
    if text is None or not TIME_RE.match(text):
        return None
    s = text.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}:\d{2})\Z", s)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    frac6 = (frac[1:] + "000000")[:6] if frac else "000000"
    try:
        t = dt.datetime.fromisoformat(f"{base}.{frac6}{zone}")
    except ValueError:
        return None
    delta = t - EPOCH
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // 1000


def number(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def daily_rows(lines_by_day):
    """{(day, product, category): [clicks, carts, purchases, units, revenue Decimal]}."""
    acc = defaultdict(lambda: [0, 0, 0, 0, Decimal(0)])
    for day, line in lines_by_day:
        ev = decode(line)
        if ev is None or ev["product_id"] is None:
            continue
        cat = ev["category"] if ev["category"] not in (None, "") else "unknown"
        row = acc[(day, ev["product_id"], cat)]
        t = ev["event_type"]
        row[0] += t == "click"
        row[1] += t == "add_to_cart"
        if t == "purchase":
            row[2] += 1
            q = number(ev["quantity"])
            units = int(q) if q is not None else 0
            p = number(ev["unit_price"])
            row[3] += units
            row[4] += units * (p if p is not None else Decimal(0))
    out = {}
    for key, (c, a, p, u, r) in acc.items():
        rev = float(r.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        conv = (
            float((Decimal(p * 100) / Decimal(c)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            if c > 0
            else 0.0
        )
        out[key] = (c, a, p, u, rev, conv)
    return out


def engagement(rows):
    """[(line_id, arrival, product, event_ms)] of engagement events from (line_id, arrival, line)."""
    out = []
    for line_id, arrival, line in rows:
        ev = decode(line)
        if ev is None:
            continue
        if None in (ev["event_id"], ev["event_type"], ev["event_time"], ev["product_id"]):
            continue
        if ev["event_type"] not in ENGAGEMENT:
            continue
        ms = event_ms(ev["event_time"])
        if ms is None:
            continue
        out.append((line_id, arrival, ev["product_id"], ms))
    return out


def windows_of(ms, size=20_000, slide=5_000):
    last = (ms // slide) * slide
    return [(s, s + size) for s in range(last - size + slide, last + 1, slide)]


def window_counts(events, size=20_000, slide=5_000):
    c = Counter()
    for _, _, product, ms in events:
        for s, e in windows_of(ms, size, slide):
            c[(product, s, e)] += 1
    return c


def late_pairs(events, delay=5_000):
    """{(line_id, window_start_ms)} late under the arrival-order watermark."""
    out = set()
    latest = None
    for line_id, _, _, ms in sorted(events, key=lambda e: (e[1], e[0])):
        if latest is not None:
            for s, e in windows_of(ms):
                if e <= latest - delay:
                    out.add((line_id, s))
        latest = ms if latest is None else max(latest, ms)
    return out
