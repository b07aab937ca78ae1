"""Per-batch feed profiles against brute-force recomputation in plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import plain_decoder as ref
from conftest import data_root
from moodflow.plans import feed, streams


def _tokens(text: str) -> list[str]:
    if re.fullmatch(r"[ \t\n\x0b\x0c\r]+", text):
        return []
    return re.split(r"[ \t\n\x0b\x0c\r]", re.sub(r"[ \t\n\x0b\x0c\r]+$", "", text.lower()))


@pytest.fixture(scope="module")
def brute():
    path = os.path.join(data_root(), "sf0.001", "feed_lines.parquet")
    lines = pq.read_table(path).to_pylist()
    out = {"lines": lines, "records": [], "rejects": []}
    for row in lines:
        micros = int(row["received_at"].timestamp() * 1_000_000 + 0.5)
        batch = micros // 5_000_000
        reason, recs = ref.decode_line(row["value"])
        if reason:
            out["rejects"].append((batch, row["line_id"], None))
            continue
        for key, pos, label, text, r in recs:
            if r:
                out["rejects"].append((batch, row["line_id"], key))
            else:
                out["records"].append(dict(batch=batch, line_id=row["line_id"], key=key, pos=pos, label=label, text=text,
                                           cls=ref.label_class(label)))
    return out


def test_label_order(spark, brute):
    got = {(r.batch_id, r.label): (r.n, r.label_index) for r in feed.label_order_per_batch(spark, os.path.join(data_root(), "sf0.001")).collect()}
    per = defaultdict(Counter)
    for r in brute["records"]:
        per[r["batch"]][r["label"]] += 1
    want = {}
    for b, c in per.items():
        for i, (label, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))):
            want[(b, label)] = (n, float(i))
    assert got == want


def test_batch_status(spark, brute):
    got = {r.batch_id: tuple(r)[1:] for r in feed.feed_batch_status(spark, os.path.join(data_root(), "sf0.001")).collect()}
    first = {}
    for row in sorted(brute["lines"], key=lambda r: r["line_id"]):
        first.setdefault((row["sent_at"], row["value"]), row["line_id"])
    want = {}
    for row in brute["lines"]:
        b = int(row["received_at"].timestamp() * 1_000_000 + 0.5) // 5_000_000
        s = want.setdefault(b, [0, 0, 0, 0, 0, 0, 0, 0])
        s[0] += 1
        s[1] += first[(row["sent_at"], row["value"])] != row["line_id"]
    for r in brute["records"]:
        s = want[r["batch"]]
        s[2] += 1
        s[5 if r["cls"] == 0.0 else 6 if r["cls"] == 1.0 else 7] += 1
    for b, _, key in brute["rejects"]:
        want[b][3 if key is None else 4] += 1
    for b, s in want.items():
        status = "empty" if s[2] == 0 else "no_labels" if s[5] + s[6] == 0 else "one_class" if s[5] == 0 or s[6] == 0 else "ok"
        want[b] = (*s, status)
    assert got == want


def test_vocabulary_overlap(spark, brute):
    got = {r.batch_id: tuple(r)[1:] for r in feed.vocabulary_overlap_per_batch(spark, os.path.join(data_root(), "sf0.001")).collect()}
    per = defaultdict(Counter)
    for r in brute["records"]:
        per[r["batch"]].update(_tokens(r["text"]))
    vocab = {}
    for b, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:65536]
        vocab[b] = {t: i for i, (t, _) in enumerate(ranked)}
    batches = sorted({r["batch"] for r in brute["records"]})
    want, prev = {}, None
    for b in batches:
        v, p = vocab.get(b, {}), vocab.get(prev, {}) if prev is not None else {}
        want[b] = (len(v), prev, sum(t not in p for t in v), sum(t not in v for t in p), sum(p.get(t) == i for t, i in v.items()))
        prev = b
    assert got == want


def test_stream_preview(spark, brute):
    got = sorted((r.batch_id, r.rank, r.line_id, r.rec_key) for r in streams.feed_stream_preview(spark, os.path.join(data_root(), "sf0.001")).collect())
    per = defaultdict(list)
    for r in brute["records"]:
        per[r["batch"]].append((r["line_id"], r["pos"], r["key"]))
    want = []
    for b, rs in per.items():
        for i, (line, _, key) in enumerate(sorted(rs)[:10]):
            want.append((b, i + 1, line, key))
    assert got == sorted(want)


def _side(line_id: int, key: str, fraction: float = 0.8) -> str:
    import hashlib

    u = int(hashlib.md5(f"100:{line_id}:{key}".encode()).hexdigest()[:8], 16) / 2**32
    return "train" if u < fraction else "test"


def test_refit_stream_counts_and_status(spark, brute):
    got = {r.batch_id: (r.n_train, r.n_test, r.status, r.accuracy) for r in
           streams.feed_stream_logistic_hashed(spark, os.path.join(data_root(), "sf0.001")).collect()}
    want = {}
    for r in brute["records"]:
        if r["cls"] is None:
            continue
        s = want.setdefault(r["batch"], {"train": [], "test": []})
        s[_side(r["line_id"], r["key"], 0.7)].append(r["cls"])
    assert set(got) == set(want)
    for b, s in want.items():
        n_train, n_test = len(s["train"]), len(s["test"])
        status = ("no_train" if n_train == 0 else "one_class" if len(set(s["train"])) < 2
                  else "no_test" if n_test == 0 else "ok")
        assert got[b][:3] == (n_train, n_test, status)
        assert (got[b][3] is None) == (status != "ok")
        if got[b][3] is not None:
            assert 0.0 <= got[b][3] <= 1.0


def test_cluster_stream_laws(spark, brute):
    rows = streams.feed_stream_bisecting_kmeans(spark, os.path.join(data_root(), "sf0.001")).collect()
    per = Counter(r["batch"] for r in brute["records"])
    assert {r.batch_id: r.n_records for r in rows} == dict(per)
    for r in rows:
        assert r.size_a + r.size_b == r.n_records and r.size_a >= r.size_b
        assert r.silhouette is None or -1.0 <= r.silhouette <= 1.0


def test_naive_bayes_stream_exact_split_sizes(spark, brute):
    import math as m

    got = {r.batch_id: (r.n_train, r.n_test, r.naive_bayes_multinomial, r.naive_bayes_bernoulli) for r in
           streams.feed_stream_naive_bayes(spark, os.path.join(data_root(), "sf0.001")).collect()}
    per = Counter(r["batch"] for r in brute["records"] if r["cls"] is not None)
    assert set(got) == set(per)
    for b, n in per.items():
        n_test = m.ceil(0.2 * n)
        assert got[b][:2] == (n - n_test, n_test)
        for p in got[b][2:]:
            assert (p is None) == (n - n_test == 0 or n_test == 0)
            assert p is None or 0.0 <= p <= 1.0


def test_sgd_holdout_counts(spark, brute):
    got = {r.batch_id: (r.n_holdout, r.accuracy, r.auc) for r in
           streams.sgd_holdout_eval(spark, os.path.join(data_root(), "sf0.001")).collect()}
    sides = {}
    for r in brute["records"]:
        if r["cls"] is not None:
            sides.setdefault(r["batch"], []).append((_side(r["line_id"], r["key"]), r["cls"]))
    want = {b: s for b, s in sides.items() if any(side == "train" for side, _ in s)}
    assert set(got) == set(want)
    for b, s in want.items():
        test = [c for side, c in s if side == "test"]
        assert got[b][0] == len(test)
        assert (got[b][1] is None) == (len(test) == 0)
        assert (got[b][2] is None) == (len(set(test)) < 2)


def test_incremental_naive_bayes_matches_python(spark, brute):
    from test_hashing import murmur3_32

    got = {r.batch_id: (r.n_scored, r.accuracy, r.precision) for r in
           streams.feed_stream_naive_bayes_incremental(spark, os.path.join(data_root(), "sf0.001")).collect()}
    width = 1 << 16
    batches = defaultdict(list)
    for r in brute["records"]:
        if r["cls"] is not None and _side(r["line_id"], r["key"]) == "train":
            batches[r["batch"]].append((r["cls"], Counter(murmur3_32(t.encode("utf-8")) % width for t in _tokens(r["text"]))))
    sums = {0.0: Counter(), 1.0: Counter()}
    n_c = Counter()
    want = {}
    for b in sorted(batches):
        rows = batches[b]
        if n_c:
            n = sum(n_c.values())
            totals = {c: sum(sums[c].values()) for c in sums}
            ok = pp = tp = 0
            for cls, x in rows:
                s = {}
                for c in (0.0, 1.0):
                    if n_c[c]:
                        s[c] = math.log(n_c[c] / n) + sum(v * math.log((sums[c][j] + 1) / (totals[c] + width)) for j, v in x.items())
                pred = 1.0 if 1.0 in s and (0.0 not in s or s[1.0] > s[0.0]) else 0.0
                ok += pred == cls
                pp += pred == 1.0
                tp += pred == 1.0 and cls == 1.0
            want[b] = (len(rows), ok / len(rows), tp / pp if pp else 0.0)
        else:
            want[b] = (0, None, None)
        for cls, x in rows:
            sums[cls].update(x)
            n_c[cls] += 1
    assert set(got) == set(want)
    for b in want:
        g, w = got[b], want[b]
        assert g[0] == w[0]
        assert (g[1] is None) == (w[1] is None) and (g[1] is None or abs(g[1] - w[1]) < 1e-9)
        assert (g[2] is None) == (w[2] is None) and (g[2] is None or abs(g[2] - w[2]) < 1e-9)
