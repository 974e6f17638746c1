"""Plain Python statements of what the corpus operators return, for small tables."""

import re
from collections import defaultdict

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, node int, bin string"


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def table(spark, texts, langs=None, sources=None):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [
        (i if not isinstance(t, tuple) else t[0], t if not isinstance(t, tuple) else t[1],
         langs[i] if langs else "en", sources[i] if sources else f"s{i % 2}", None, 7, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT)


class Groups:
    def __init__(self, items):
        self.up = {i: i for i in items}

    def find(self, x):
        while self.up[x] != x:
            x = self.up[x]
        return x

    def link(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self.up[b] = a


def prose(random, n, vocabulary=400):
    """Invented text of ``n`` words."""
    return " ".join(f"w{random.randrange(vocabulary)}" for _ in range(n))


def edited(random, text, changes):
    out = text.split(" ")
    for _ in range(changes):
        out[random.randrange(len(out))] = f"x{random.randrange(10**6)}"
    return " ".join(out)


def removed_passages(rows, window):
    first = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own = words(text)
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), doc_id)
    result = []
    for doc_id, text in rows:
        own = words(text)
        gone = set()
        for i in range(len(own) - window + 1):
            if doc_id is not None and first[tuple(own[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        result.append((doc_id, len(own), len(gone), kept))
    return result


def shingles(text, n=5):
    own = words((text or "").lower())
    if len(own) < n:
        return {tuple(own)} if own else set()
    return {tuple(own[i : i + n]) for i in range(len(own) - n + 1)}


def near_copies(rows):
    sets = {d: shingles(t) for d, t in rows}
    groups = Groups(sets)
    for a, one in sets.items():
        for b, two in sets.items():
            if a < b and one and 100 * len(one & two) >= 75 * len(one | two):
                groups.link(a, b)
    return sorted((d, len(s), groups.find(d)) for d, s in sets.items())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def kept_lines(rows, edits, least):
    places = [(d, i, l.encode()) for d, t in rows if t for i, l in enumerate(t.split("\n")) if l.strip()]
    lines = sorted({l for _, _, l in places})
    groups = Groups(lines)
    for a in lines:
        for b in lines:
            if a < b and min(len(a), len(b)) >= least and edit_distance(a, b) <= edits:
                groups.link(a, b)
    first = {}
    for d, i, l in sorted(places):
        first.setdefault(groups.find(l), (d, i))
    gone = defaultdict(set)
    for d, i, l in places:
        if (d, i) > first[groups.find(l)]:
            gone[d].add(i)
    return {
        d: None if t is None else "\n".join(l for i, l in enumerate(t.split("\n")) if i not in gone[d]) for d, t in rows
    }
