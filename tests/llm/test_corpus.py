"""Shards, mixing, archives, searches and classifiers on small made-up tables."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panel_analytics.llm import decontamination, language_id, mixing, sharding, toxicity, vector_search, warc
from tests.llm import plain


def test_shards_are_even_and_keep_copies_together(spark):
    r = random.Random(5)
    texts = [plain.prose(r, 5) for _ in range(150)]
    texts += texts[:30] * 2 + [None, "", "hot"] + ["hot"] * 120
    rows = sharding.shard_documents(plain.table(spark, texts), 7).collect()
    assert len(rows) == len(texts)
    counts, slots, places = Counter(x.shard for x in rows), defaultdict(set), defaultdict(set)
    for x in rows:
        slots[x.shard].add(x.slot)
        places[texts[x.doc_id] or ""].add(x.shard)
    assert len(counts) == 7 and max(counts.values()) - min(counts.values()) <= 1
    assert all(slots[s] == set(range(counts[s])) for s in counts)
    assert sum(len(places[t]) > 1 for t in set(texts[:30])) <= 3
    assert sharding.shard_documents(plain.table(spark, ["x"]).limit(0), 7).count() == 0


def test_dealt_documents_keep_their_columns_and_lie_in_random_order(spark):
    texts = [f"text {i}" for i in range(300)] + ["copy"] * 40 + [f"pair {i // 2}" for i in range(260)] + [None]
    documents = plain.table(spark, texts).withColumn("slot", F.lit("old")).withColumn("row", F.lit(1))
    dealt = sharding.deal_documents(documents, 5)
    assert dealt.columns == [c for c in documents.columns if c != "slot"] + ["shard", "slot"]
    rows = dealt.collect()
    assert sorted((x.doc_id, x.text) for x in rows) == list(enumerate(texts))
    assert len({(x.shard, x.slot) for x in rows}) == len(rows)
    # Repeated and single texts are mixed within each shard.
    repeated = [x.slot for x in rows if x.doc_id >= 300]
    single = [x.slot for x in rows if x.doc_id < 300]
    assert abs(np.mean(repeated) - np.mean(single)) < 15
    assert sharding.deal_documents(documents.limit(0), 5).count() == 0


def test_few_labels_reject_nothing(spark):
    texts = [f"{'nasty' if i % 4 == 0 else 'kind'} words {i}" for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    documents = plain.table(spark, texts)
    model = toxicity.train(documents, labels)
    assert model is not None and toxicity.keep_clean(documents, model).count() == 60


def test_shards_join_copies_when_every_row_has_one(spark):
    texts = [f"text {i}" for i in range(700)] * 2
    rows = sharding.shard_documents(plain.table(spark, texts), 7).collect()
    counts, places = Counter(x.shard for x in rows), defaultdict(set)
    for x in rows:
        places[texts[x.doc_id]].add(x.shard)
    assert set(counts.values()) == {200}
    assert sum(len(p) > 1 for p in places.values()) <= 35


def test_mixing_reaches_target_weights(spark):
    r = random.Random(6)
    sources = ["big"] * 1500 + ["small"] * 300 + [None] * 200
    documents = plain.table(spark, [plain.prose(r, 5) for _ in sources], sources=sources)
    mixed = mixing.mix_sources(documents, {"big": 1, "small": 2, None: 1})
    assert mixed.columns == documents.columns
    size = F.sum(F.octet_length("text"))
    got = {x[0]: x[1] for x in mixed.groupBy("source").agg(size).collect()}
    total = sum(got.values())
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert abs(got[source] / total - share) < 0.05
    order = [x.doc_id for x in mixed.collect()]
    assert order == [x.doc_id for x in mixing.mix_sources(documents, {"big": 1, "small": 2, None: 1}).collect()]
    assert abs(np.corrcoef(np.arange(len(order)), order)[0, 1]) < 0.1
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é " + "x" * 200
    rows = [(5, "http://a", page), (3, "http://b\r\nX: 1", page), (9, None, page), (1, "u", "short"), (2, "u", "short")]
    rows += [(4, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 99), (None, "u", page), (3, "http://b", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.archive_pages(pages, str(tmp_path / "archive"))
    got = records.collect()
    assert len(got) == len(rows)
    for x in got:
        if x.record_type == "revisit":
            assert x.refers_to == "urn:page:3" and x.payload is None
            assert (x.payload_bytes, x.payload_digest) == (len(page.encode()), hashlib.sha256(page.encode()).hexdigest())
        else:
            assert hashlib.sha256(x.payload.encode()).hexdigest() == x.payload_digest
    kinds = Counter((x.record_id, x.record_type) for x in got)
    assert kinds["urn:page:3", "response"] == 2 and sum(x.record_type == "revisit" for x in got) == 3
    revisits = records.where("record_type = 'revisit' and record_id in ('urn:page:5', 'urn:page:1')")
    assert [x.record_id for x in revisits.collect()] == ["urn:page:5"]
    bare = spark.read.format("warc").option("payload", "false").load(str(tmp_path / "archive"))
    assert bare.where("payload is not null").count() == 0 and bare.count() == len(rows)
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("block, leaf", [(vector_search.BLOCK, vector_search.LEAF), (40, 6)])
def test_top_k_is_exact(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    r = np.random.default_rng(7)
    points = np.round(r.normal(0, 3, (12, 4))[r.integers(0, 12, 300)] * 8 + r.normal(0, 4, (300, 4)))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, []), (None, [9.0] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, 5).collect()
    expected = []
    for i in range(0, 300, 10):
        scores = points @ points[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        expected += [(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    assert vector_search.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_benchmark_passages_with_replaced_words(spark):
    r = random.Random(8)
    items = [plain.prose(r, n, 9000) for n in (40, 30, 9, 4)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    clean = [plain.prose(r, 80, 9000) for _ in range(30)]
    texts = clean + [f"{clean[0]} {items[0].upper()}, {clean[1]}", plain.edited(r, items[1], 2), items[2], items[3], None, ""]
    found = decontamination.find_benchmark_passages(plain.table(spark, texts), benchmark).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(30, 0), (31, 1), (32, 2)]
    assert {x.doc_id: x.first_word for x in found}[30] == 80


def test_languages(spark):
    r = random.Random(9)
    alphabet = {"aa": "abcdefg", "bb": "gfehijk", "cc": "лмноп"}
    langs = [r.choice(list(alphabet)) for _ in range(300)]
    texts = [" ".join("".join(r.choices(alphabet[x], k=5)) for _ in range(20)) for x in langs]
    model = language_id.train(plain.table(spark, texts[:200], langs))
    got = language_id.identify(plain.table(spark, texts[200:] + [None, "", "12 %"]), model).collect()
    assert [x.lang_pred for x in got[:100]] == langs[200:]
    assert [x.lang_pred for x in got[100:]] == ["und"] * 3
    nothing = language_id.train(plain.table(spark, ["x"]).limit(0))
    assert language_id.identify(plain.table(spark, ["x"]), nothing).first().lang_pred == "und"


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(10)
    insults = [f"insult{i}" for i in range(8)]  # made-up words that stand for insults
    marks = [int(r.random() < 0.3) for _ in range(900)]
    texts = [" ".join(r.sample([*plain.prose(r, 60).split(), *(r.choices(insults, k=5) if m else [])], 60)) for m in marks]
    documents = plain.table(spark, texts)
    labels = spark.createDataFrame(list(enumerate(marks[:600])), "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    scores = {x.doc_id: x.score for x in toxicity.score(documents, model).collect()}
    right = [(scores[i] >= toxicity.CUT) == bool(marks[i]) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.95
    assert toxicity.keep_clean(documents, model).columns == documents.columns
    odd = plain.table(spark, [None, "", "a " * 70_000 + "insult1 insult2 insult3"])
    assert all(0 <= x.score <= 1 for x in toxicity.score(odd, model).collect())
    assert toxicity.train(documents, labels.where("toxic = 0")) is None
    assert toxicity.keep_clean(documents, None).count() == 900


def test_toxicity_thresholds_keep_to_the_share_of_toxic_texts(spark):
    r = random.Random(11)
    insults = [f"insult{i}" for i in range(40)]  # made-up words that stand for insults
    marks = [int(r.random() < 0.06) for _ in range(4000)]
    texts = [" ".join([*plain.prose(r, 20).split(), *r.choices(insults, k=r.choice((2, 3, 4) if m else (0, 0, 1, 2)))]) for m in marks]
    documents = plain.table(spark, texts)
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    # The fitted sample is half toxic, unlike the table.
    model = toxicity.train(documents, labels, sample=150)
    rejected = {x.doc_id for x in toxicity.score(documents, model).where("rejected").collect()}
    clean = [i for i, m in enumerate(marks) if not m]
    assert len(rejected.intersection(clean)) < 0.04 * len(clean)
    assert len(rejected) > 0.4 * sum(marks)
