"""Repeated lines on small documents, against a plain version and against SQL."""

from collections import Counter

from dispensary.llm.lines import REPEATED_LINES_SQL, drop_repeated_lines, repeated_lines
from tests.oracle import assert_same


def plain(texts, documents, characters):
    lines = {key: (text or "").split("\n") for key, text in texts}
    keyed = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    held = Counter(key for text in lines.values() for key in set(map(keyed, text)))
    gone = {key for key, n in held.items() if n >= documents and len(key) >= characters}
    return {k: (len(v), sum(keyed(x) in gone for x in v), "\n".join(x for x in v if keyed(x) not in gone)) for k, v in lines.items()}


def test_drops_lines_of_many_documents(as_docs, prose, odd_texts):
    texts = [(i, f"{prose(3)}\n  Share THIS page\t\n{prose(2)}\nshare this page") for i in range(6)]
    texts += [(10 + i, f"École\n\nécole\n{'ÉCOLE' if i % 2 else 'cole'}") for i in range(5)]
    texts += [(20, "x\n" * 3000 + "share this page"), (21, "share this page"), (22, "é" * 3), (23, " share this page")]
    texts += odd_texts
    for documents, characters in ((5, 1), (2, 1), (3, 8)):
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(as_docs(texts), documents, characters).collect()}
        assert got == plain(texts, documents, characters)


def test_repeated_and_missing_ids_are_documents_of_their_own(as_docs):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, None), (1, "d")]
    got = sorted((r.n_dropped, r.text) for r in drop_repeated_lines(as_docs(rows), 3).collect())
    assert got == [(0, ""), (0, "d"), (1, "b"), (1, "b"), (1, "c")]


def test_no_documents(as_docs):
    assert drop_repeated_lines(as_docs([])).count() == 0


def test_query_equals_sql(spark, sf, odd):
    for folder in (sf, odd):
        assert_same(repeated_lines(spark, folder), folder, REPEATED_LINES_SQL)
