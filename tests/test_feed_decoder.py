"""The Spark feed decoder agrees with a plain-Python JSON decoder on the whole feed table."""

from __future__ import annotations

import json
import os
import random

import pyarrow.parquet as pq
import pytest

import plain_decoder as ref
from conftest import data_root
from moodflow.sources import feed as fd


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoder_matches_plain_python(spark, folder):
    path = os.path.join(data_root(), folder, "feed_lines.parquet")
    records, rejects = fd.decode(fd.read_feed(spark, path), with_position=True)
    got_acc = sorted((r.line_id, r.rec_key, r.rec_pos, r.label, r.text, r["class"]) for r in records.collect())
    got_rej = sorted((r.line_id, r.rec_key or "", r.reason) for r in rejects.collect())
    want_acc, want_rej = [], []
    for row in pq.read_table(path).to_pylist():
        line_reason, recs = ref.decode_line(row["value"])
        if line_reason:
            want_rej.append((row["line_id"], "", line_reason))
            continue
        for key, pos, label, text, reason in recs:
            if reason:
                want_rej.append((row["line_id"], key, reason))
            else:
                want_acc.append((row["line_id"], key, pos, label, text, ref.label_class(label)))
    assert got_acc == sorted(want_acc)
    assert got_rej == sorted(want_rej)


# Lines made up for the test: broken, nested and oddly spelled JSON.
LINES = {
    '{"0":{"label":4.00,"text":"a: \\"b\\": 5, c:"}}': [("0", "4.00", 'a: "b": 5, c:')],
    '{"0":{"label":1e2,"text":1.50}}': [("0", "1e2", "1.50")],
    '{"0":{"label":{"a": 4.0, "b": "x"},"text":true}}': [("0", '{"a":4.0,"b":"x"}', "true")],
    ' {"0" : {"label" : "4" , "text" : "" } }\r': [("0", "4", "")],
    '{":":{"label":4,"text":"x"}}': [(":", "4", "x")],
    '{"0":{"label":4,"text":[": ","a\\\\",":"]}}': [("0", "4", '[": ","a\\\\",":"]')],
    '{"0":{"label":0,"text":[1.50,"2",{"a":-0.10}]}}': [("0", "0", '[1.50,"2",{"a":-0.10}]')],
    '{"a\\\\":"{\\"label\\":0,\\"text\\":\\"x\\"}"}': "record_not_object",
    '{"0":{"label":01,"text":"x"}}': "not_json",
    '{"0":{1:2,"label":0,"text":"x"}}': "not_json",
    '{"0":{"label":0,"text":"x"}} trailing': "not_json",
    '{"0":{"label":0,"text":"x"}}}': "not_json",
    '{"0":{"label":0,"text":"x"}}{"1":{"label":0,"text":"y"}}': "not_json",
    '{"0":{"label":0,"text":"x"}},"1":{"label":0,"text":"y"}': "not_json",
    "12 monkeys": "not_json",
    "": "not_json",
    "12": "not_object",
    '[{"a":1,"a":2}]': "not_object",
    '"{}"': "not_object",
    "null": "not_object",
    "{}": [],
    '{"0":"{\\"label\\":0,\\"text\\":\\"x\\"}"}': "record_not_object",
    '{"0":[1]}': "record_not_object",
    '{"0":{"label":null,"text":"x"}}': "null_label",
}


def test_whole_lines_are_decoded(spark):
    rows = [(i, "relay", None, None, line) for i, line in enumerate(LINES)]
    records, rejects = fd.decode(spark.createDataFrame(rows, fd.FEED_SCHEMA))
    got = {i: [] for i in range(len(LINES))}
    for r in records.collect():
        got[r.line_id].append((r.rec_key, r.label, r.text))
    for r in rejects.collect():
        assert not got[r.line_id]
        got[r.line_id] = r.reason
    assert got == dict(enumerate(LINES.values()))


def test_records_and_rejects_come_from_one_pass(spark, capsys):
    rows = [(1, "relay", None, None, "oops"), (2, "relay", None, None, '{"0":{"label":4,"text":"x"},"1":7}')]
    found = fd.outcomes(spark.createDataFrame(rows, fd.FEED_SCHEMA))
    records, rejects = fd.parted(found)
    assert [(r.line_id, r.rec_key, r.text) for r in records.collect()] == [(2, "0", "x")]
    assert sorted((r.line_id, r.rec_key, r.reason, r.raw) for r in rejects.collect()) == [(1, None, "not_json", "oops"), (2, "1", "record_not_object", "7")]
    rejects.explain()
    assert "Union" not in capsys.readouterr().out


def _value(rng: random.Random, depth: int):
    """A made-up JSON value with colons, quotes and backslashes wherever they may stand."""
    kind = rng.randint(0, 5 if depth else 3)
    text = "".join(rng.choices([*'":,\\\\{}[]1-. ', "é", "\n"], k=rng.randint(0, 6)))
    if kind == 4:
        return [_value(rng, depth - 1) for _ in range(rng.randint(1, 3))]
    if kind == 5:
        return {_value(rng, 0) if rng.random() < 0.1 else text + str(i): _value(rng, depth - 1) for i in range(rng.randint(1, 3))}
    return [text, rng.randint(-99, 99), rng.choice([True, None]), text][kind]


def test_random_lines_match_plain_python(spark):
    rng = random.Random(6)
    lines = []
    for _ in range(600):
        records = {json.loads(json.dumps(str(_value(rng, 0)))): {"label": _value(rng, 1), "text": _value(rng, 2)} for _ in range(rng.randint(1, 3))}
        line = json.dumps(records, ensure_ascii=rng.random() < 0.5, separators=rng.choice([(",", ":"), (", ", " : ")]))
        lines.append(line if rng.random() < 0.8 else line[: rng.randint(0, len(line))])
    records, rejects = fd.decode(spark.createDataFrame([(i, "relay", None, None, x) for i, x in enumerate(lines)], fd.FEED_SCHEMA))
    got = sorted([(r.line_id, r.rec_key, r.label, r.text) for r in records.collect()] + [(r.line_id, r.rec_key or "", r.reason, "") for r in rejects.collect()])
    want = []
    for i, line in enumerate(lines):
        reason, found = ref.decode_line(line)
        want += [(i, "", reason, "")] if reason else [(i, key, why or label, text or "") for key, _, label, text, why in found]
    assert got == sorted(want)
