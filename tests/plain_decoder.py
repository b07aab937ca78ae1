"""Brute-force feed decoder in plain Python, used to check the Spark decoder."""

from __future__ import annotations

import json
import re

WS = " \t\n\r"


def _strict_loads(s: str):
    def bad_const(name):
        raise ValueError(name)

    return json.loads(s, object_pairs_hook=lambda pairs: pairs, parse_constant=bad_const)


def _to_text(v) -> str:
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, list) and all(isinstance(p, tuple) and len(p) == 2 for p in v) and v and isinstance(v[0], tuple):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def label_class(label: str):
    t = label.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    x = float(t)
    return 1.0 if x == 4 else 0.0 if x == 0 else None


def decode_line(value: str):
    """Return (line_reason, [(rec_key, pos, label, text, reason)])."""
    v = value.strip(WS)
    try:
        parsed = _strict_loads(v)
    except ValueError:
        return "not_json", []
    if not isinstance(parsed, list) or (parsed and not isinstance(parsed[0], tuple)):
        return "not_object", []
    if parsed == [] and v.startswith("["):
        return "not_object", []
    first, last = {}, {}
    for i, (k, rec) in enumerate(parsed):
        first.setdefault(k, i)
        last[k] = rec
    out = []
    for k, rec in last.items():
        is_obj = isinstance(rec, list) and (rec == [] or isinstance(rec[0], tuple))
        if isinstance(rec, list) and rec == [] and not is_obj:
            is_obj = False
        if not is_obj:
            out.append((k, first[k], None, None, "record_not_object"))
            continue
        d = dict(rec)
        if "label" not in d:
            reason = "missing_label"
        elif "text" not in d:
            reason = "missing_text"
        elif d["label"] is None:
            reason = "null_label"
        elif d["text"] is None:
            reason = "null_text"
        else:
            reason = None
        lab = None if reason else _to_text(d["label"])
        txt = None if reason else _to_text(d["text"])
        out.append((k, first[k], lab, txt, reason))
    return None, out
