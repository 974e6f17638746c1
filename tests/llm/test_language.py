"""Collocations, language-model scores and conversation repair against plain Python, on made-up text."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panel_analytics.llm import collocations, conversation_repair
from panel_analytics.llm.words import range_hashes
from tests.llm import plain


def plain_collocations(rows, least, top):
    runs, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            runs.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    candidates = {k: n for k, n in runs.items() if n >= least and len(k[1]) > 1}
    found = {}
    for (lang, words), a in candidates.items():
        n = totals[lang]
        cuts = []
        for k in range(1, len(words)):
            left, right = runs[lang, words[:k]], runs[lang, words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        covered = any(
            other == lang and len(longer) > len(words) and b >= a
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in candidates.items()
        )
        if not covered:
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words), left, right, n))
    return sorted(
        (lang, i + 1, p, -a, left, right, n, -s)
        for lang, own in found.items()
        for i, (s, a, p, left, right, n) in enumerate(sorted(own, key=lambda x: (*x[:2], x[2].encode()))[:top])
    )


def test_collocations_equal_plain_counts(spark):
    r = random.Random(8)
    texts = []
    for _ in range(250):
        words = [r.choice(["new York", "a b c d e f", "Éa é", "x\x01 x", "the", "of", "q", f"w{r.random()}"]) for _ in range(12)]
        texts.append(r.choice([" ", "  ", "\t"]).join(words) + r.choice([". ", "\r\n", ""]) + "the end")
    texts += [None, "", " .,", "aa " * 500, "z" * 5000, texts[0], texts[0]]
    langs = [r.choice(["en", "en", "fr", None]) for _ in texts]
    documents = plain.table(spark, texts, langs=langs).repartition(3)
    for least, top in ((5, 2000), (40, 7)):
        got = sorted(tuple(x) for x in collocations.mine_collocations(documents, least, top).collect())
        assert got and got == plain_collocations(list(zip(langs, texts)), least, top)
    assert collocations.mine_collocations(documents.limit(0)).count() == 0


def test_rare_phrases_of_a_larger_corpus_do_not_fill_the_bins():
    for size in (1 << 20, 1 << 30, 6 << 30):
        # A word takes about six bytes with its space, and a bin holds runs of one and of two words.
        assert 2 * (size / 6) / collocations.bins_for(size) < collocations.LEAST / 2


def test_collocation_scores_of_huge_counts_are_exact(spark):
    a, left, right, total = 10**15 - 1, 10**15 + 7, 10**15 + 3, 10**16 - 1
    row = spark.range(1).select(collocations._score(*(F.lit(x) for x in (a, left, right, total))).alias("score")).first()
    assert row.score == 1000 * a * total // (left * right)


def plain_repair(rows):
    """The cheapest edits of one conversation's sorted (turn, role, text) rows, by trying all."""
    seen, turns, faults = set(), [], Counter()
    for _, role, text in rows:
        last = re.findall(r"[^ \t-\r]", text)[-1:]
        fault = (
            "blank" if not last else "duplicate" if (role, text) in seen
            else "truncated" if last[0] not in ".!?" else None
        )
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, state, inserts):
        """Cost, letters and lines of the rest; at most three insertions in a row can pay."""
        to = following[state]
        found = []
        if i == len(turns) and state in ("", "a"):
            found.append((0, "", ()))
        if inserts < 3:
            cost, letters, lines = best(i, to, inserts + 1)
            found.append((cost + 5, "I" + letters, (f"{names[to]}:", *lines)))
        if i < len(turns):
            role, text, fault = turns[i]
            extra = 5 if fault == "truncated" else 0
            cost, letters, lines = best(i + 1, state, 0)
            found.append((cost + 2, "D" + letters, lines))
            if fault in (None, "truncated"):
                if role[:1] == to or (role[:1] == "s" and state == ""):
                    cost, letters, lines = best(i + 1, role[:1], 0)
                    found.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = best(i + 1, to, 0)
                found.append((cost + 1 + extra, "R" + letters, (f"{names[to]}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def check_repair(spark, rows, ids=(), **options):
    schema = "node int, conv_id long, turn long, role string, text string, chunk string"
    turns = spark.createDataFrame([(0, *r, "x") for r in rows], schema).repartition(3)
    everyone = spark.createDataFrame([(i,) for i in {r[0] for r in rows} | set(ids)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, everyone, **options).collect()}
    own = {i: [] for i in everyone.toPandas()["conv_id"].astype(object).where(lambda x: x.notna(), None)}
    for conv, turn, role, text in rows:
        own[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in own.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        assert got[conv] == plain_repair(turns), conv
    assert len(got) == len(own)


def made_up_turns(r, conversations, longest):
    texts = ["Fine.", "Why?", "cut off", " ", "", None, "Next!\n", "é\x0b", "a. b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return [
        (c, r.choice([i, i, i, i // 2, None]), r.choice(roles), r.choice([r.choice(texts), f"Text {r.random()}."]))
        for c in range(conversations) for i in range(r.randint(1, longest))
    ]


def test_repairs_are_the_cheapest_edits(spark):
    rows = made_up_turns(random.Random(9), 150, 9)
    check_repair(spark, rows + rows[:5], ids=[900, 901])
    assert conversation_repair.repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ).count() == 0


def test_repairs_of_divided_conversations(spark):
    r = random.Random(10)
    rows = made_up_turns(r, 12, 60)
    # Alike all through, so that what comes after the last turn matters up to the first one.
    rows += [(100, i, "user", f"{i}.") for i in range(61)] + [(101, i, "assistant", f"{i}") for i in range(40)]
    rows += [(102, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(50)] + [(103, 1, "user", "Same.")] * 20
    check_repair(spark, rows, chunk_turns=3)


def test_repair_of_a_very_long_text(spark):
    check_repair(spark, [(1, 0, "user", "x" * 3_000_000 + "."), (1, 1, "assistant", "Ok."), (1, 2, "user", "y" * 2_000_000)])


def plain_base_scores(rows, learned):
    def tokens(text):
        return [*re.findall(rb"[^ \t-\r]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode())), b""]

    counts = Counter(t for i, text in rows if i in learned for t in tokens(text))
    total = sum(counts.values())
    out = []
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        out.append((i, len(own), sum(t in counts for t in own), total, base))
    return out


def test_hashing_a_text_holds_few_arrays_of_its_size():
    data = np.full(1 << 20, 97, np.uint8)
    ends = np.array([5, 1 << 20])
    range_hashes(data, ends - 5, ends)
    tracemalloc.start()
    first, last = range_hashes(data, ends - 5, ends)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert first == last
    assert most < 1.5 * 8 * len(data)
