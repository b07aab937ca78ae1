"""Streams that are stopped and resumed give what one run over all lines gives."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

import plain_decoder as ref
from conftest import data_root
from moodflow.session import new_run_dir
from moodflow.streaming import live


class Landing:
    """A folder that files of lines arrive in."""

    def __init__(self, folder, table):
        self.folder, self.table, self.files = folder, table, 0
        folder.mkdir()

    def add(self, rows: list[int]) -> None:
        path = self.folder / f"part-{self.files}.parquet"
        pq.write_table(self.table.take(rows), path)
        self.files += 1
        os.utime(path, (1_000_000 + self.files * 100,) * 2)


def _lines(folder: str):
    return pq.read_table(os.path.join(data_root(), folder, "feed_lines.parquet"))


def _trend(lines: list[dict]) -> dict:
    """Counts by quarter hour in plain Python, each sent line once."""
    windows, seen = defaultdict(Counter), set()
    for row in lines:
        reason, records = ref.decode_line(row["value"])
        if (row["sent_at"], row["value"]) in seen or reason:
            continue
        seen.add((row["sent_at"], row["value"]))
        start = row["sent_at"].replace(minute=row["sent_at"].minute // 15 * 15, second=0, microsecond=0)
        windows[start.timestamp()].update(ref.label_class(label) for _, _, label, _, why in records if not why)
    return {w: (sum(c.values()), c[1.0], c[0.0], c[None]) for w, c in windows.items() if c}


def test_trend_in_any_order_with_a_stop(spark, tmp_path):
    table = _lines("sf0.01")
    n = table.num_rows
    landing, job_dir = Landing(tmp_path / "lines", table), new_run_dir(spark, "test_trend")
    late = list(range(1, n // 2, 3))
    landing.add(list(range(n - 1, n // 2 - 1, -1)))
    landing.add(sorted(set(range(n // 2)) - set(late)))
    live.sentiment_trend(spark, str(landing.folder), job_dir, max_files=1)
    landing.add(late)
    got = live.sentiment_trend(spark, str(landing.folder), job_dir, max_files=1).selectExpr("unix_seconds(window_start) w", "*").collect()
    assert {r.w: (r.n_records, r.n_pos, r.n_neg, r.n_unlabelled) for r in got} == _trend(table.to_pylist())
    assert all(r.positive_share == (r.n_pos / (r.n_pos + r.n_neg) if r.n_pos + r.n_neg else None) for r in got)
