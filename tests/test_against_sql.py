"""Every job with an SQL statement of its result returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from moodflow.plans import evaluation, feed, posts


def _cases():
    out = []
    for mod in (posts, evaluation, feed):
        for name in dir(mod):
            if name.endswith("_SQL") and name != "CLEAN_POSTS_SQL" and hasattr(mod, name[:-4].lower()):
                out.append((mod, name[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,job", _cases(), ids=lambda x: getattr(x, "__name__", str(x)))
def test_job_matches_sql(spark, folder, mod, job):
    data_dir = os.path.join(data_root(), folder)
    sql = getattr(mod, job.upper() + "_SQL")
    assert_same(getattr(mod, job)(spark, data_dir), duck(data_dir), sql)
