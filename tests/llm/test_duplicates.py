"""Repeated passages, near copies and repeated lines against plain Python, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

from panel_analytics.llm import grouping, line_dedup, near_duplicates, repeated_passages
from tests.llm import plain


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    r = random.Random(1)
    shared = plain.prose(r, 70)
    texts = [f"{plain.prose(r, 30)} {shared}\n{plain.prose(r, 20)}" for _ in range(6)]
    texts += [texts[0], None, "", "one two", " ".join(["same"] * 120), " ".join(["same"] * 90), plain.prose(r, 49)]
    texts += [(None, texts[1]), (3, texts[4]), plain.prose(r, 9000) + " " + shared]
    documents = plain.table(spark, texts)
    rows = [(x.doc_id, x.text) for x in documents.collect()]
    got = [tuple(x) for x in repeated_passages.remove_repeated_passages(documents).collect()]
    assert sorted(got, key=str) == sorted(plain.removed_passages(rows, repeated_passages.WINDOW), key=str)


def test_near_duplicates(spark):
    r = random.Random(2)
    texts = []
    for size in (3, 7, 20, 60, 150, 400):
        base = plain.prose(r, size, 5000)
        texts += [base, base.upper()] + [edited for k in range(12) for edited in [plain.edited(r, base, k * size // 150 + k % 2)]]
    common = plain.prose(r, 15)
    texts += [f"{common} {plain.prose(r, 60, 5000)}" for _ in range(40)] + [None, "", " \n", "a", "a"]
    documents = plain.table(spark, texts)
    got = near_duplicates.near_duplicate_groups(documents).drop("text_key").collect()
    assert sorted(map(tuple, got)) == plain.near_copies(list(enumerate(texts)))


def test_features_are_counted_and_ordered_in_two_shuffles(spark, capsys):
    rows = [(node, 3, feature) for node, own in enumerate([(1, 2, 3), (2, 3, 4), (3, 5, 6)]) for feature in own]
    early = grouping.early_features(spark.createDataFrame(rows, "node long, size long, feature long"), F.lit(2))
    early.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert sorted(map(tuple, early.collect())) == [(2, 0, 3, 2), (2, 1, 3, 2)]


def test_one_copy_stays_without_or_with_shared_ids(spark):
    r = random.Random(12)
    a, b, c, d = (plain.prose(r, 60, 5000) for _ in range(4))
    texts = [(None, a), (None, a), (None, a + " more"), (5, b), (5, b), (5, b + " more"), (9, b), (None, b)]
    texts += [(7, c), (None, c), (None, d), (None, None), (None, None), (1, "")]
    documents = plain.table(spark, texts).withColumnsRenamed({"node": "id", "bin": "text_key"})
    kept = near_duplicates.keep_one_copy(documents)
    assert kept.columns == documents.columns
    got = sorted((x.text or "", x.doc_id or 0) for x in kept.collect())
    assert got[:3] == [("", 0), ("", 0), ("", 1)] and len(got) == 7
    assert {(text.removesuffix(" more"), i) for text, i in got[3:]} == {(a, 0), (b, 5), (c, 7), (d, 0)}


def test_repeated_lines(spark):
    r = random.Random(3)
    base = [plain.prose(r, 8) for _ in range(6)] + ["short line", "x" * 24, "x" * 26]
    texts = []
    for _ in range(25):
        lines = []
        for line in r.sample(base, 4):
            cut = r.randrange(len(line))
            lines.append(r.choice([line, line[:cut] + line[cut + r.randrange(4) :], line[:cut] + "é" + line[cut:]]))
        texts.append("\n".join([*lines, "", plain.prose(r, 9)]))
    texts += [None, "", "\n\n", texts[0]]
    got = line_dedup.remove_repeated_lines(plain.table(spark, texts)).collect()
    expected = plain.kept_lines(list(enumerate(texts)), line_dedup.EDITS, line_dedup.LEAST_BYTES)
    assert {x.doc_id: x.text for x in got} == expected


def test_edit_distance_within_the_band():
    r = random.Random(4)
    pairs = []
    for _ in range(2000):
        a = bytes(r.choice(b"ab") for _ in range(r.randrange(10)))
        b = bytearray(a)
        for _ in range(r.randrange(5)):
            at = r.randrange(len(b) + 1)
            b[at : at + r.randrange(2)] = bytes(r.choice(b"ab") for _ in range(r.randrange(2)))
        pairs.append((a, bytes(b)))
    got = line_dedup.within_edits([a for a, _ in pairs], [b for _, b in pairs])
    assert got.tolist() == [plain.edit_distance(a, b) <= line_dedup.EDITS for a, b in pairs]


@pytest.mark.parametrize(
    "operator",
    [repeated_passages.remove_repeated_passages, near_duplicates.near_duplicate_groups, line_dedup.remove_repeated_lines],
)
def test_empty_tables(spark, operator):
    assert operator(plain.table(spark, ["x"]).limit(0)).count() == 0
