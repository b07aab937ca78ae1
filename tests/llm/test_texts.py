"""Operators on texts against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from moodflow.llm import (components, decontamination, ngram_scores, packing, personal_data, quality_classifier, quality_rules,
                          simhash, substring_dedup, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, kept string, shard int"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(80)
    out = [None, "", " \t\n", "one", "two words", "a" * 1000, "ab" * 700, prose(3000), "x\n" * 300]
    out += [prose(60) for _ in range(12)]
    out += [f"{prose(20)} {shared} {prose(15)}" for _ in range(6)]
    out += [out[10]] * 3 + [out[11] + " more", "Ünïcode\x0bSEPARATED\x1cbits here"]
    out += [f"### {prose(70)} ***$$$" for _ in range(2)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and further columns named like those the operators make."""
    texts = _texts()
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", None, "x", "y", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_repeated_strings_match_brute_force(docs, empty):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if count[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want.append((doc, len(t), sum(map(bool, bytes(gone).split(b"\0"))), bytes(c for c, g in zip(t, gone) if not g)))
    got = substring_dedup.remove_repeats(docs).select("doc_id", "n_bytes", F.size("spans"), "kept").collect()
    assert sorted((a, b, c, bytes(d)) for a, b, c, d in got) == sorted(want)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    usual = substring_dedup.remove_repeats(docs).selectExpr("doc_id", "hex(kept) k").collect()
    monkeypatch.setattr(substring_dedup, "MOST_SLICES", 1)
    assert sorted(substring_dedup.remove_repeats(docs).selectExpr("doc_id", "hex(kept) k").collect()) == sorted(usual)


def test_suffix_sort_orders_long_common_prefixes():
    rng = np.random.default_rng(1)
    base = rng.integers(97, 99, 400, np.uint8)
    parts = [base.copy() for _ in range(6)]
    for i, p in enumerate(parts[1:]):
        p[150 + 40 * i] = 122
    buffer = np.concatenate(parts)
    starts = np.concatenate([np.arange(201) + 400 * i for i in range(6)])
    strings = [buffer[s : s + 200].tobytes() for s in starts]
    count = Counter(strings)
    assert substring_dedup.repeated_strings(buffer, starts, np.ones(len(starts), np.int64)).tolist() == [count[s] > 1 for s in strings]


def test_piece_counts_match_greedy_splitting(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_counts.byte_level_vocabulary(path)
    longest = max(map(len, pieces))

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(longest, 0, -1) if word[:k] in pieces) :]
            n += 1
        return n

    want = [(r.doc_id, len(w := (r.text or "").encode().split()), sum(greedy(b" " + x) for x in w)) for r in docs.collect()]
    assert _rows(token_counts.token_counts(docs, path), "doc_id", "n_words", "n_tokens") == sorted(want, key=str)
    assert token_counts.token_counts(empty, path).count() == 0


def test_packing_keeps_every_token_in_place(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, path).collect()
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    bins = defaultdict(list)
    for r in got:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 2048 * r.piece and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in got)
    assert total == sum(map(len, ids.values())) + len(ids[12]) and len(bins) <= -(-total // 2048) + 1
    assert packing.pack(empty, path).count() == 0


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_best_fit_keeps_all_capacities(by):
    lengths = np.random.default_rng(2).integers(1, 900, 3000)
    sequence, offset = packing.best_fit(lengths, 1000, documents=3, cost=850_000, by=by)
    assert np.bincount(sequence, lengths).max() <= 1000 and np.bincount(sequence).max() <= 3 and np.bincount(sequence, lengths.astype(float) ** 2).max() <= 850_000
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == len(lengths)


def test_fingerprints_and_groups_match_brute_force(docs, empty):
    def fingerprint(text: str) -> int:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (prints[d], group[d]) for d in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_points_lose_no_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 3000, np.uint64)
    near = centres[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 1500, np.uint64))
    prints = np.unique(np.concatenate((centres, near)))
    want = {(a, b) for a in range(len(prints)) for b in np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 2).tolist() if a < b}
    pairs = lambda blocks: {(min(x), max(x)) for a, b in blocks for x in zip(a.tolist(), b.tolist())}
    assert pairs(simhash.close_pairs(prints, 2)) == want
    tree = simhash.fit_tree(prints, 8, 2)
    assert tree and set().union(*(pairs(simhash.close_pairs(prints, 2, rows)) for _, rows in simhash.shards_of(tree, prints, 2))) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


@pytest.mark.parametrize("block", [1 << 20, 200])
def test_benchmark_windows_match_brute_force(spark, docs, empty, block):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(split(rows[22])[25:60])), (2, "one"), (3, "TWO, words!"), (3, None), (4, ""), (5, " ".join(split(rows[14])[3:11])), (6, "nowhere to be found"), (None, rows[16])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for doc, text in rows.items():
        w, hit, found = split(text), set(), set()
        for item, t in items:
            own = split(t)
            for i in range(max(1, len(own) - 9) if own else 0):
                window = own[i : i + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add("" if item is None else str(item))
        want[doc] = (len(w), sorted(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.hits, r.items) for r in decontamination.benchmark_overlap(docs, benchmark, block_bytes=block).collect()}
    assert got == want
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0
    assert all(not r.hits for r in decontamination.benchmark_overlap(docs, benchmark.limit(0)).collect())


def test_rows_stay_apart_whatever_the_benchmark_size(spark):
    items = [" ".join(f"{c}{i}" for i in range(12)) for c in "abcdef"]
    docs = spark.createDataFrame([(1, items[0]), (1, "x " + items[1]), (1, items[0]), (None, items[2]), (None, "none"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    got = [_rows(decontamination.benchmark_overlap(docs, benchmark, block_bytes=block), "doc_id", "n_words", "hits", "items") for block in (1 << 20, 60)]
    assert got[0] == got[1] and len(got[1]) == 6


def test_statistics_match_brute_force(docs, empty):
    want = []
    for r in docs.collect():
        t = r.text or ""
        w = SPACE.findall(t)
        grams = list(zip(w, w[1:], w[2:]))
        count = Counter(grams)
        lines = [x for x in t.split("\n") if SPACE.search(x)]
        want.append((r.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                     len({i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)})))
    got = quality_rules.quality_verdicts(docs)
    assert _rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == sorted(want, key=str)
    assert not got.where("base_failed and kept or kept is null").count() and got.count() == docs.count()
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_outliers_are_judged_by_their_peers(spark):
    rng = random.Random(1)
    prose = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + mark for _ in range(80))
    rows = [(i, prose("***" if i % 10 == 0 else ""), "en", "web") for i in range(400)] + [(1000 + i, prose("#"), "en", "chat") for i in range(300)]
    kept = {r.doc_id for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == {i for i, *_ in rows if i >= 1000 or i % 10}


def test_clean_points_are_kept_and_junk_does_not_widen_the_limits(spark):
    """Of normal points about one in 200 is rejected, also where a fifth of the group is junk."""
    rng = np.random.default_rng(3)
    mixed = np.eye(5) + 0.4 * rng.normal(size=(5, 5))
    clean, junk = rng.normal(size=(8000, 5)) @ mixed * 3, rng.normal(size=(1000, 5)) + 40
    rows = [("clean", *map(float, x)) for x in clean[:4000]] + [("mixed", *map(float, x)) for x in [*clean[4000:], *junk]]
    points = spark.createDataFrame(rows, ["peers", *quality_rules.FEATURES])
    found = quality_rules._distances(points, quality_rules.robust_estimate(points)).withColumn("junk", F.col("symbols") > 25)
    share = {(r.peers, r.junk): r.share for r in found.groupBy("peers", "junk").agg(F.avg((F.col("distance") > quality_rules.MAX_DISTANCE).cast("int")).alias("share")).collect()}
    assert share["mixed", True] == 1 and 0.001 < share["clean", False] < 0.012 and share["mixed", False] < 0.012


# The contacts, numbers and passwords below are made up for the tests.
PRIVATE = ["Write to jo.doe@mail.example.org, a@b@c.de or x@y", "at 10.0.0.255 not 10.0.0.256 nor 1.2.3", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
           "+49 (30) 901820-0, +1 2", "é ip 1.2.3.4.5.6.7.8", None, "", "@" * 500 + "a" * 5000 + "1" * 5000]


def test_base_formats():
    kinds = lambda t: [(k, t[a:b]) for k, a, b in personal_data.base_spans(t)]
    assert kinds(PRIVATE[0]) == [("email", "jo.doe@mail.example.org"), ("email", "b@c.de")]
    assert kinds(PRIVATE[1]) == [("ip", "10.0.0.255")]
    assert kinds(PRIVATE[2]) == [("card", "4111 1111 1111 1111")]
    assert kinds(PRIVATE[3]) == [("phone", "+49 (30) 901820-0")]
    assert kinds(PRIVATE[4]) == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]


def test_base_formats_match_plain_expressions():
    rng = random.Random(9)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(rng.choices("a@.1+2 -(é", k=40))
        got = personal_data.base_spans(text)
        for kind, expression in plain.items():
            fits = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")), "phone": lambda m: 8 <= len(re.findall("[0-9]", m)) <= 15}[kind]
            assert [x[1:] for x in got if x[0] == kind] == [m.span() for m in re.finditer(expression, text) if fits(m[0])], text


def test_identifiers_are_learned_from_their_cues(spark):
    texts = [f"please ring phone: +49 30 1234{i:04d} today" for i in range(6)] + [
        "please ring phone: 0301234567 today", "note: version10 is out", "he wrote 0301234567 on paper", "password=hunter2222 was leaked", "order 12345678 shipped"]
    docs = spark.createDataFrame([*enumerate([*texts, *PRIVATE]), (0, texts[0])], "doc_id long, text string")
    got = personal_data.personal_data(docs).collect()
    found = {r.doc_id: [(s.kind, (texts[r.doc_id])[s.start : s.end]) for s in r.spans] for r in got if r.doc_id < len(texts)}
    assert found[6] == [("phone", "0301234567")] and found[8] == [("phone", "0301234567")] and found[9] == [("secret", "hunter2222")]
    assert not found[7] and not found[10] and len(got) == len(texts) + len(PRIVATE) + 1
    masked = docs.join(personal_data.personal_data(docs).select("doc_id", "spans").distinct(), "doc_id").where("doc_id = 6").select(personal_data.redacted(F.col("text"), F.col("spans"))).first()[0]
    assert masked == "please ring phone: [phone] today"


def test_identifiers_are_learned_from_words_beside_them(spark):
    """No cue stands before them. All numbers, and the words between them, are made up for the test."""
    texts = [f"you can reach me at +49 30 1234{i:04d} after {i} tonight" for i in range(30)]
    texts += [f"{w} order {w} {10000000 + i} was shipped {w}" for i, w in enumerate("ab cd ef gh ij kl mn op qr st".split() * 2)]
    asked = ["you can reach me at 030-777-1234 after lunch", "the 030-777-1234 line", "order reach 20000000 was shipped", "use password=CorrectHorse or password: required"]
    docs = spark.createDataFrame([*enumerate(asked), *enumerate(texts, 100)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert found[0] == [("phone", 20, 32)] and found[1] == [("phone", 4, 16)] and not found[2] and found[3] == [("secret", 13, 25)]
    assert all(found[100 + i] == [("phone", 20, 35)] for i in range(30)) and not any(found[130 + i] for i in range(20))


def test_long_secrets_are_masked_whole(spark):
    secret = "eyJ0" + "aB3." * 116 + "xyz"  # made up for the test
    docs = spark.createDataFrame([(1, f"use token={secret} here")], "doc_id long, text string")
    found = personal_data.personal_data(docs.withColumn("id", F.col("text")), id_col="id")
    assert [tuple(s) for s in found.first().spans] == [("secret", 10, 10 + len(secret))]
    assert found.select(personal_data.redacted(F.col("doc_id"), F.col("spans"))).first()[0] == "use token=[secret] here"


def test_language_model_base_scores_match_counts(docs, empty):
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    count = Counter(w for d, t in rows if d % 3 for w in tokens(t))
    total = sum(count.values())
    got = {r.doc_id: r for r in ngram_scores.language_model_scores(docs, F.col("doc_id") % 3 != 0).collect()}
    for doc, text in rows:
        own = tokens(text)
        assert (got[doc].n_tokens, got[doc].n_known, got[doc].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert got[doc].base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
        assert got[doc].score < 0
    assert ngram_scores.language_model_scores(empty, F.lit(True)).count() == 0
    assert {r.n_known for r in ngram_scores.language_model_scores(docs, F.lit(False)).collect()} == {0}


def test_language_model_scores_match_brute_force(docs):
    """Pairs seen once count too."""
    tokens = lambda t: [b"", *(t or "").encode().lower().split(), b""]
    rows = [(r.doc_id, tokens(r.text)) for r in docs.collect()]
    words = Counter(w for d, t in rows if d % 3 for w in t[1:])
    pairs = Counter(x for d, t in rows if d % 3 for x in zip(t, t[1:]))
    size, rounded = sum(words.values()) + len(words) + 1, lambda n: 2 ** (n.bit_length() - 1) if n else 0

    def score(a, b):
        single, before = (rounded(words[b]) + 1) / size, rounded(words[a])
        share = min(1, rounded(pairs[a, b]) / max(1, 2 * before - 1))
        return np.log10(0.85 * single + 0.15 * share if before else single)

    got = {r.doc_id: r.score for r in ngram_scores.language_model_scores(docs, F.col("doc_id") % 3 != 0).collect()}
    assert got == pytest.approx({d: sum(map(score, t, t[1:])) for d, t in rows}, rel=1e-3)


@pytest.mark.parametrize("room", [0, 700, 4000])
def test_scores_do_not_depend_on_the_room_in_the_filter(docs, room):
    score = lambda **more: {r.doc_id: r.score for r in ngram_scores.language_model_scores(docs, F.col("doc_id") % 3 != 0, **more).collect()}
    assert score(filter_bytes=room) == pytest.approx(score())


def test_filter_returns_counts_by_level(spark):
    rng = np.random.default_rng(4)
    grams, n = rng.integers(-(1 << 62), 1 << 62, 20_000), rng.integers(1, 5000, 20_000)
    counts = spark.createDataFrame(list(zip(grams.tolist(), [False] * 20_000, n.tolist())), "gram long, pair boolean, n long")
    levels = ngram_scores.build_filter(counts).levels(grams.view(np.uint64))
    assert (levels >= np.floor(np.log2(n)) + 1).all() and (levels == np.floor(np.log2(n)) + 1).mean() > 0.95
    assert (ngram_scores.build_filter(counts).levels(rng.integers(1 << 62, 1 << 63, 20_000, np.uint64)) > 0).mean() < 0.05


def test_marginals_match_enumeration():
    scores, link = np.array([0.3, -1.2, 0.8, 0.1]), 0.7
    weight = {}
    for labels in np.ndindex(2, 2, 2, 2):
        weight[labels] = np.exp((scores * labels).sum() + link * sum(a == b for a, b in zip(labels, labels[1:])))
    total = sum(weight.values())
    good, agree, norm = quality_classifier.marginals([scores, scores[:1]], link)
    assert good[0] == pytest.approx([sum(w for x, w in weight.items() if x[i]) / total for i in range(4)])
    assert agree[0] == pytest.approx(sum(w * sum(a == b for a, b in zip(x, x[1:])) for x, w in weight.items()) / total)
    assert norm[0] == pytest.approx(np.log(total)) and good[1] == pytest.approx([1 / (1 + np.exp(-0.3))])


def test_each_line_has_its_own_features():
    features, sizes = quality_classifier.line_features(b"one two three\n \nBUY NOW\none two three")
    assert sizes.tolist() == [13, 7, 13] and features.shape == (3, 2 * quality_classifier.N_LINE)
    assert features[:, quality_classifier.N_LINE - 1].tolist() == [0, 0, 1]  # the last line repeats the first
    assert features[1, quality_classifier.N_LINE :] == pytest.approx((features[0] + features[2])[: quality_classifier.N_LINE] / 2)


def test_classifier_on_held_out_texts(spark, docs, empty):
    rng = random.Random(2)
    good = lambda: "\n".join(" ".join(rng.choices(["river", "stone", "walks", "green", "under", "lamp"], k=12)) + "." for _ in range(rng.randint(1, 6)))
    bad = lambda: "\n".join(" ".join(rng.choices(["BUY", "NOW!!", "$$$", "CLICK", "***"], k=9)) for _ in range(rng.randint(1, 6)))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(table, table.where("doc_id < 200")).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[200:])
    odd = quality_classifier.quality_scores(docs, table).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.quality_scores(empty, table).count() == 0
    assert {r.score for r in quality_classifier.quality_scores(docs, table.limit(0)).collect()} == {0.5}


def test_sample_takes_copies_once(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SAMPLE", 20)
    rows = [("copy", 1)] * 500 + [(f"text {i}", i % 2) for i in range(100)] + [("x\n" * 500, 0), ("y" * 30_000, 1)]
    sample = quality_classifier._sample(spark.createDataFrame(rows, "text string, label int"))
    assert [r.label for r in sample] == [0] * 10 + [1] * 10 and len({r.text for r in sample}) == 20
    assert all(len(r.text) < 20 for r in sample)
