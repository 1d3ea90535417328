"""Results of text jobs against plain Python versions of their exact rules. All texts and addresses are made up."""

import random
import re

from dispensary.llm.licenses import PHRASES, license_labels
from dispensary.llm.urls import judge

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda run: run[0].lower(), text or "")


def test_license_phrases_match_a_search_word_by_word(spark, as_docs, odd_texts, tmp_path):
    rng = random.Random(3)
    pieces = ["CC BY", "cc-by", "by", "cc", "General\nPublic, License", "public license", "All rights reserved.", "rights", "É1"]
    texts = odd_texts + [(n, " ".join(rng.choices(pieces, k=rng.randint(1, 12)))) for n in range(200)]
    as_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    want = {}
    for key, text in texts:
        words = WORD.findall(ascii_lower(text))
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in found]
        want[key] = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found})))
    rows = license_labels(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_address_rules_match_a_search_rule_by_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    hosts = ["example.net", "a.EXAMPLE.net", "badexample.net", "net", "example.com", "x.example.com", "fr.org", "org", "network", ""]
    tails = ["", "/", "/en/", "/en", "/en/x?q=1", "/de/a#b", "/fr/", "/FR/", "?/en/", "#/de/"]
    urls = [None, "", "example.net/en/", *(f"https://{host}{tail}" for host in hosts for tail in tails)]
    want = []
    for n, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = ascii_lower(host)
        fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        want.append((n, host, path, max(fitting, key=len, default=None)))
    pages = spark.createDataFrame([(n, url, "<p>some words</p>") for n, url in enumerate(urls)], "page_id long, url string, html string")
    rows = judge(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.host, r.path, r.rule) for r in rows] == want
    assert all(r.verdict == rules[r.rule] for r in rows if r.rule) and {r.verdict for r in rows} <= {"allow", "block"}
