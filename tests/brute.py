"""Plain-Python versions of jobs, written as directly as the rules read."""

from __future__ import annotations

import pandas as pd


def sessionize(events: pd.DataFrame, repeat_last: bool = True) -> list[tuple]:
    """The pencil rules applied per client in seq order, one event at a time."""
    ev = events.drop_duplicates(["client_id", "seq"]).copy()
    ev["kind"] = ev["kind"].map(lambda k: k.strip().lower() if isinstance(k, str) else None)
    ev = ev[ev["kind"].isin(["down", "move", "up"]) & ev["x"].notna() & ev["y"].notna()]
    out = []
    for client, grp in ev.sort_values(["client_id", "seq"]).groupby("client_id", sort=False):
        open_stroke = None
        for r in grp.itertuples(index=False):
            point = (int(r.ms), int(r.x), int(r.y))
            if r.kind == "down":
                open_stroke = (int(r.seq), [point])
            elif r.kind == "move":
                if open_stroke is not None:
                    open_stroke[1].append(point)
            elif open_stroke is not None:
                parts = open_stroke[1] + ([point, point] if repeat_last else [point])
                for i, (ms, x, y) in enumerate(parts):
                    out.append((int(client), open_stroke[0], i, ms, x, y))
                open_stroke = None
    return sorted(out)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def message_verdict(payload):
    """(reason, parts) for one payload by the message rules; parts in time order."""
    import json

    if payload is None:
        return "missing", None
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict) or not isinstance(obj.get("parts"), list):
        return "no_parts", None
    parts = []
    for p in obj["parts"]:
        if not isinstance(p, dict):
            return "bad_part", None
        vals = []
        for key, bits in (("ms", 64), ("x", 32), ("y", 32)):
            v = p.get(key)
            if type(v) is not int or not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
                return "bad_part", None
            vals.append(v)
        parts.append(tuple(vals))
    order = sorted(range(len(parts)), key=lambda i: (parts[i][0], i))
    return None, [parts[i] for i in order]
