"""Duplicate, passage and benchmark operators against plain versions that compare everything."""

import re

import numpy as np
import pytest

from dispensary.llm import decontamination, passages, shingles

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(prose, odd_texts):
    """Families of near copies, shared passages and unrelated texts."""
    found = list(odd_texts)
    passage = prose(70)
    for n in range(60):
        found.append((n, prose(20 + n)))
    for n in range(60, 100):
        found.append((n, f"{prose(n % 7)} {passage} {prose(40)}"))
    family = prose(120).split()
    for n in range(100, 180):
        copy = list(family)
        copy[(n * 13) % 120] = f"changed{n}"
        copy[(n * 29) % 120] = f"again{n % 5}"
        found.append((n, " ".join(copy)))
    return found


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(as_docs, texts, size, percent):
    sets = {}
    for key, text in texts:
        words = BLANK.findall(lower(text))
        runs = {tuple(words[n : n + size]) for n in range(len(words) - size + 1)}
        sets[key] = runs or ({tuple(words)} if words else set())
    component = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if component[a] < component[b] and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    component[b] = component[a]
                    changed = True
    found = shingles.near_duplicates(as_docs(texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), component[k]) for k in sets}
    kept = shingles.drop_near_duplicates(as_docs(texts), size, percent)
    assert kept.columns == as_docs([]).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k in sets if component[k] == k)


def test_near_duplicates_with_the_same_rare_shingles(as_docs, monkeypatch):
    # With equal counters many triples share their first shingles; the smallest id is similar to neither of the other two.
    monkeypatch.setattr(shingles, "shingle_counts", lambda docs, size: np.zeros(shingles.COUNTERS, np.uint32))
    texts, want = [], {}
    for n in range(0, 120, 3):
        words = [f"w{n}x{k}" for k in range(23)]
        texts += [(n, " ".join([*words[:21], "other", "end"])), (n + 1, " ".join(words)), (n + 2, " ".join([*words[:22], "last"]))]
        want |= {n: n, n + 1: n + 1, n + 2: n + 1}
    assert {r.doc_id: r.component_id for r in shingles.near_duplicates(as_docs(texts), 4, 85).collect()} == want


def test_removed_passages_match_all_windows(as_docs, texts):
    first, want = {}, {}
    for key, text in sorted(texts, key=lambda t: t[0]):
        words = BLANK.findall(text or "")
        hit = [False] * len(words)
        windows = [tuple(words[n : n + 50]) for n in range(len(words) - 49)]
        for n, window in enumerate(windows):
            if first.get(window, key) < key:
                hit[n : n + 50] = [True] * 50
        for window in windows:
            first.setdefault(window, key)
        want[key] = (len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h))
    found = passages.remove_repeats(as_docs(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want
    assert sum(row[1] for row in want.values()) > 2000


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_phrases_match_all_windows(spark, as_docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(1, texts[70][1]), (2, "one Two, three"), (3, None), (4, ""), (5, texts[100][1]), (6, texts[100][1]), (None, "word")]
    docs = [*texts, (950, "so ONE two/three? one two"), (951, texts[100][1][:80])]
    phrases = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        size = min(10, len(words))
        for n in range(len(words) - size + 1 if size else 0):
            phrases.setdefault(tuple(words[n : n + size]), set()).add(item)
    want = {}
    for key, text in docs:
        words = ALPHANUMERIC.findall(lower(text))
        hit, found = [False] * len(words), set()
        for size in {len(p) for p in phrases}:
            for n in range(len(words) - size + 1):
                if (phrase := tuple(words[n : n + size])) in phrases:
                    hit[n : n + size] = [True] * size
                    found |= phrases[phrase] - {None}
        want[key] = (len(words), sum(hit), sorted(map(str, found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_phrases(as_docs(docs), benchmark).collect()
    assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in rows} == want
    clean = {r.doc_id: r.text for r in decontamination.remove_phrases(as_docs(docs), benchmark).collect()}
    assert clean[950] == "so ? one two" and clean[905] == "" and clean[901] is None and clean[0] == texts[8][1]


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_benchmark_phrases_of_rows_without_their_own_id(spark, as_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four five six")], "item_id long, text string")
    docs = as_docs([(None, "a one two three"), (None, "b c four five six"), (None, "b c four five six"), (7, "one two three d"), (7, "e f g h"), (None, None)])
    found = decontamination.find_phrases(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(s) for s in r.spans]) for r in found) == [
        (0, 0, []), (0, 4, [(1, 4)]), (0, 5, [(2, 5)]), (0, 5, [(2, 5)]), (7, 4, []), (7, 4, [(0, 3)])
    ]
    clean = [(r.doc_id or 0, r.text or "") for r in decontamination.remove_phrases(docs, benchmark).collect()]
    assert sorted(clean) == [(0, ""), (0, "a "), (0, "b c "), (0, "b c "), (7, " d"), (7, "e f g h")]


def test_empty_tables(spark, as_docs):
    none = as_docs([])
    assert shingles.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert decontamination.find_phrases(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
