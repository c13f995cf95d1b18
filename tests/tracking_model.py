"""A plain-Python reading of tracking envelopes, used as the expected result in tests."""

from __future__ import annotations

import json
import math

NOW_MS = 1742169600000  # 2025-03-17 00:00:00 UTC
DAY, HOUR = 86_400_000, 3_600_000
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def elements(envelopes):
    """(recv_id, idx, element) for every element of every well-formed envelope."""
    for recv_id, body in zip(envelopes.recv_id, envelopes.body):
        try:
            obj = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("sa"), str):
            continue
        try:
            arr = json.loads(obj["sa"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for idx, el in enumerate(arr):
            yield int(recv_id), idx, el


def is_event(el):
    if not isinstance(el, dict):
        return False
    t = el.get("time")
    if not isinstance(t, int) or isinstance(t, bool) or not LONG_MIN <= t <= LONG_MAX:
        return False
    return el.get("event") is not None and isinstance(el.get("properties"), dict)


def events(envelopes):
    for recv_id, idx, el in elements(envelopes):
        if is_event(el):
            props = {k: _text(v) for k, v in el["properties"].items()}
            yield recv_id, idx, el["time"], _text(el["event"]), props


def short_sku(p):
    spu = p.get("spu_id") if p.get("spu_id") is not None else p.get("spuid")
    sku = p.get("sku_id") if p.get("sku_id") is not None else p.get("skuid")
    return spu is None and sku is not None and len(sku) < 12


def resolve(p):
    sku = p.get("sku_id") if p.get("sku_id") is not None else (p.get("skuid") or "")
    if p.get("spu_id") is not None:
        spu = p["spu_id"]
    elif p.get("spuid") is not None:
        spu = p["spuid"]
    elif p.get("sku_id") is not None:
        spu = p["sku_id"][:12]
    elif p.get("skuid") is not None:
        spu = p["skuid"][:12]
    else:
        spu = ""
    return sku, spu


def kept(t, p):
    return NOW_MS - 10 * DAY <= t < NOW_MS + HOUR and not short_sku(p)


def ceil_number(v):
    try:
        x = float(v)
    except (TypeError, ValueError):
        return 0
    return 0 if math.isnan(x) or math.isinf(x) else math.ceil(x)


def flag(v):
    return 1 if v is not None and v.lower() == "true" else 0


def bd_split(p):
    bd = p.get("bd") if p.get("bd") is not None else (p.get("_bd") if p.get("_bd") is not None else "")
    parts = bd.split("-")
    while parts and parts[-1] == "":
        parts.pop()
    channel = "-".join(parts[:3]) if len(parts) in (3, 4) else ""
    activity = parts[3] if len(parts) == 4 else ""
    return bd, channel, activity
