"""Finding credentials, in texts and with keys made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest

from moodflow.llm import credentials

PATTERNS = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
ENOUGH = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}


def _expected(text: str | None) -> list[tuple]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if ENOUGH[kind](m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _tuples(spans) -> list[tuple]:
    return [tuple(s) for s in spans]


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(4)
    pieces = ["token", "TOKEN", "secret", "toKen", "paſſword", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "abc", "deadbeef" * 3, "AKIA", "ABCDEFGH23456789", "x.y-z", "é", "\n", "a" * 24]
    texts = [None, "", "token = ", "secret=token:abcdefgh", "AKIAAKIA" + "B" * 12, *["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(300)]]
    schema = "doc_id long, text string, base string, spans int"
    rows = credentials.find_credentials(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "apikey:123456", "", 0)] * 2, schema).repartition(3)).collect()
    return texts, rows


def test_formats_match_the_patterns(found):
    texts, rows = found
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert _tuples(r.base) == _expected("apikey:123456" if r.doc_id is None else texts[r.doc_id])
        assert set(_tuples(r.base)) <= set(_tuples(r.spans))


def test_random_strings_are_found_and_names_are_not(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(3, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    rows, keys = [], []
    for i in range(60):
        keys.append("".join(rng.choices(string.ascii_letters + string.digits, k=24)))
        rows.append((i, f"{prose(40)} the bearer is {keys[-1]} {prose(40)}"))
        rows.append((100 + i, f"{prose(40)} the credential of {prose(1)} client_session2_storage {prose(40)}"))
        rows.append((200 + i, f"{prose(40)} {keys[-1]} {prose(40)}"))
    rows += [(300, rows[0][1])] * 50  # copies do not make a key an identifier
    got = {r.doc_id: [rows_text[s.start : s.end] for s in r.spans for rows_text in [dict(rows)[r.doc_id]]] for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] == [keys[i]] for i in range(60)) >= 58 and got[300] == [keys[0]]
    assert not any(got[i] for i in range(100, 160)) and not any(got[i] for i in range(200, 260))


def test_no_rows(spark):
    assert credentials.find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0
