"""Judging web addresses by rules, and by the words in their hosts and paths.

A host name like ``cheapmeds`` hides two words. The split with the likeliest words, by how
often each occurs in the pages, is found with Viterbi's algorithm. Addresses that a rule decides are
the examples from which naive Bayes learns which words stand in allowed and in blocked
addresses; it decides the others. Counts of words and tokens stay in Spark tables, so
rare ones count too, and only those that an address needs travel to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.llm.tables import load

#: Verdict, host and path of each rule. A rule fits its host and all hosts below it.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
LONGEST_WORD = 24
NAME = re.compile(r"[a-z]+|[^\W_]+")
LETTERS = re.compile(r"[a-z]+")
#: Rows of substrings in an Arrow batch.
BATCH_ROWS = 10_000


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """page_id, host and path. Without ``://`` or an address, both are empty."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    lower = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), lower.alias("host"), path.alias("path"))


def rule_column(rules: list[tuple[str, str, str]], part: int) -> Column:
    """The text (part 1) or verdict (part 0) of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.lit((verdict, host + path)[part])).otherwise(found)
    return found


@dataclass
class Segmenter:
    """Splits names into known words; a part that is no word costs more with each letter.

    ``n_words`` is how many words the pages hold, if ``counts`` has only some of them.
    """

    counts: dict[str, int]
    n_words: int | None = None

    def __post_init__(self) -> None:
        self.total = math.log((sum(self.counts.values()) if self.n_words is None else self.n_words) + 1)

    def cost(self, word: str) -> float:
        known = self.counts.get(word)
        return self.total - math.log(known) if known else self.total + 3.0 * len(word)

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + self.cost(name[start:end]), start) for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def word_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """word and count of all words outside of tags."""
    words = F.explode(F.split(F.lower(F.regexp_replace(html, r"<[^>]*>", " ")), r"[^a-z]+"))
    return pages.select(words.alias("word")).where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count()


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """name and ``words``, its likeliest split, for distinct names. Each name gets the counts of the words that it contains."""
    n_words = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, str]] = []
            for name in batch.column("name").to_pylist():
                for run in LETTERS.finditer(name):
                    for start in range(*run.span()):
                        rows += [(name, name[start:end]) for end in range(start + 1, min(run.end(), start + LONGEST_WORD) + 1)]
                        if len(rows) >= BATCH_ROWS:
                            yield as_batch(rows)
                            rows = []
            yield as_batch(rows)

    def as_batch(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[side] for row in rows], pa.string()) for side in (0, 1)], ["name", "word"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())
            words = [Segmenter({x["word"]: x["count"] for x in known or []}, n_words).split(name) for name, known in rows]
            yield pa.record_batch([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    held = names.mapInArrow(substrings, "name string, word string").distinct().join(counts, "word")
    known = held.groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    return names.join(known, "name", "left").select("name", "known").mapInArrow(split, "name string, words array<string>")


def address_tokens(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    """address, ruled, n, place and token: words of the host and path, marked by where they stand. Numbers in paths count as one word."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, names, tokens = [], [], [], []
            for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                hosts, paths = NAME.findall(host), NAME.findall(path.lower())
                rows += [row] * (len(hosts) + len(paths))
                places += range(len(hosts) + len(paths))
                names += [*hosts, *[None] * len(paths)]
                tokens += [*[None] * len(hosts), *(f"path:{'0' if part.isdigit() else part}" for part in paths)]
            kept = batch.select(["address", "ruled", "n"]).take(pa.array(rows, pa.int64()))
            columns = [*kept.columns, pa.array(places, pa.int64()), pa.array(names, pa.string()), pa.array(tokens, pa.string())]
            yield pa.record_batch(columns, ["address", "ruled", "n", "place", "name", "token"])

    found = stable(addresses.mapInArrow(parts, "address long, ruled string, n long, place long, name string, token string"))
    names = found.where("name is not null").select("name").distinct()
    hosts = found.where("name is not null").drop("token").join(split_names(names, counts), "name")
    hosts = hosts.select("address", "ruled", "n", "place", F.posexplode("words").alias("within", "word"))
    hosts = hosts.select("address", "ruled", "n", F.struct("place", "within").alias("place"), F.concat(F.lit("host:"), "word").alias("token"))
    paths = found.where("name is null").select("address", "ruled", "n", F.struct("place", F.lit(0).alias("within")).alias("place"), "token")
    return hosts.unionByName(paths)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and ``score`` (log odds of block; null where a rule decides).

    One row per input row. If no rule decides any address, or words weigh as much for either side, the verdict is allow.
    """
    ruled = with_parts(pages).withColumns({"rule": rule_column(rules, 1), "ruled": rule_column(rules, 0)})
    addresses = ruled.groupBy("host", "path", "ruled").agg(F.count("*").alias("n"))
    addresses = stable(addresses.withColumn("address", F.monotonically_increasing_id()))
    tokens = stable(address_tokens(addresses, stable(word_counts(pages))))

    side = lambda verdict: F.coalesce(F.sum(F.when(F.col("ruled") == verdict, F.col("n"))), F.lit(0))
    learned = stable(tokens.where("ruled is not null").groupBy("token").agg(side("block").alias("block"), side("allow").alias("allow")))
    seen = learned.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("block", "allow")), F.count("*")).first()
    block, allow = seen[0] + seen[2] + 1, seen[1] + seen[2] + 1
    n_block, n_allow = addresses.agg(side("block"), side("allow")).first()
    prior = math.log((n_block + 1) / (n_allow + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = lambda x: math.log((x["block"] + 1) / block) - math.log((x["allow"] + 1) / allow)
        for batch in batches:
            scores = [prior + sum(map(weight, found or [])) for found in batch.column("found").to_pylist()]
            yield pa.record_batch([batch.column("host"), batch.column("path"), pa.array(scores, pa.float64())], ["host", "path", "score"])

    # Weights are added in the order of the address, so that equal addresses always get equal scores.
    found = tokens.where("ruled is null").join(learned, "token").groupBy("address")
    found = found.agg(F.array_sort(F.collect_list(F.struct("place", "block", "allow"))).alias("found"))
    scores = addresses.where("ruled is null").join(found, "address", "left").select("host", "path", "found")
    scores = scores.mapInArrow(score, "host string, path string, score double")
    judged = F.coalesce("ruled", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return ruled.join(scores, ["host", "path"], "left").select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return judge(load(spark, folder, "pages"))
