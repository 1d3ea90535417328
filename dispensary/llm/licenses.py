"""License notices in documents: exact phrases and short notices with typing errors.

A notice of which up to k characters may be changed, lost or added is cut into
k + 1 pieces. However the errors fall, one piece stays whole, so the places of
the pieces are the only places to look at. There the notice is matched with the
bounded-error search of the regex library, which gives the span and its edits.
Notices often wrap inside a comment, so blanks, line ends and comment marks between
two words are read as one space and are no errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.tables import load, texts
from dispensary.llm.words import ALPHANUMERIC, BYTE_STEP, LOWER, WORD_STEP, Words, hash_spans, kept_by_process, powers, slices, text_bytes, windows

#: Phrases whose words must stand consecutively, and the label each gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of well-known license notices, lower-cased, and the label each gives.
NOTICES = {
    "licensed under the apache license, version 2.0": "apache-2.0",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 12

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: Blanks, and the marks that begin or end comments and their lines.
BETWEEN_WORDS = BLANKS.copy()
BETWEEN_WORDS[[*b"*/#;%!-+|:<>'\""]] = True


def one_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes with one space for each run of blanks and comment marks, where each byte came from, and where each text begins.

    Marks without a blank, as in ``and/or``, stay.
    """
    runs = Words(data, offsets, BETWEEN_WORDS, lower=False)
    blanks = np.concatenate([[0], np.cumsum(BLANKS[data])])
    blank = blanks[runs.ends] > blanks[runs.starts]
    starts, ends = runs.starts[blank], runs.ends[blank]
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts + 1] += 1
    steps[ends] -= 1
    lowered = LOWER[data]
    lowered[starts] = 0x20
    kept = np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8) == 0)
    return lowered[kept], kept, np.searchsorted(kept, offsets)


class Notice:
    """A notice with its allowed errors, its pieces and its pattern; works on lower-case UTF-8 with single spaces."""

    def __init__(self, text: str, label: str):
        data = np.frombuffer(text.encode(), np.uint8)
        self.text, self.label = one_space(data, np.array([0, len(data)]))[0].tobytes(), label
        self.errors = len(self.text) // CHARACTERS_PER_ERROR
        cuts = np.linspace(0, len(self.text), self.errors + 2).astype(int)
        self.pieces = [(int(a), self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?:" + regex.escape(self.text) + b"){e<=%d}" % self.errors)

    def find(self, text: bytes) -> dict[tuple[int, int], int]:
        """Spans of the notice in ``text`` and the edits of each."""
        found, looked = {}, -1
        for start in sorted({max(0, place - at) for at, piece in self.pieces for place in places(text, piece)}):
            low, high = max(0, start - self.errors), start + len(self.text) + 2 * self.errors
            if start > looked and (match := self.pattern.search(text, low, high)):
                found[match.span()] = sum(match.fuzzy_counts)
                looked = match.end() - len(self.text) // 2
        return found


def places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


class Phrases:
    """Finds runs of whole words by the hashes of their words."""

    def __init__(self, phrases: dict[str, str]):
        self.letters, self.words = powers(BYTE_STEP), powers(WORD_STEP)
        self.known = [(label, *self._hash(phrase)) for phrase, label in phrases.items()]

    def _hash(self, phrase: str) -> tuple[int, np.uint64]:
        data = np.frombuffer(phrase.encode(), np.uint8)
        hashes = Words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True).hashes(self.letters)
        return len(hashes), hash_spans(hashes, np.array([0]), np.array([len(hashes)]), self.words)[0]

    def find(self, words: Words) -> list[tuple[int, int, str]]:
        """(text, word within the text, label) of every place of a phrase."""
        hashes, found = words.hashes(self.letters), []
        for size in {n for _, n, _ in self.known}:
            starts, text = windows(words.first, size)
            runs = hash_spans(hashes, starts, starts + size, self.words)
            for label, n, wanted in self.known:
                if n == size:
                    hits = np.flatnonzero(runs == wanted)
                    found += zip(text[hits].tolist(), (starts[hits] - words.first[text[hits]]).tolist(), [label] * len(hits))
        return found


FOUND = (
    "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
    "notices array<struct<start: long, end: long, label: string, edits: int, size: int>>"
)


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Places of license phrases and notices in whole texts.

    Returns one row per input row: doc_id, n_words, ``phrases`` (start word and label
    of every exact phrase) and ``notices`` (byte span in UTF-8, label, edits and size of every
    notice found with few errors). Null and empty texts have no words and no places.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = kept_by_process(("phrases", *phrases.items()), lambda: Phrases(phrases))
        fuzzy = kept_by_process(("notices", *notices.items()), lambda: [Notice(*x) for x in notices.items()])
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = Words(data, offsets, ALPHANUMERIC, lower=True)
            by_phrase: list[list] = [[] for _ in range(batch.num_rows)]
            for text, word, label in exact.find(words):
                by_phrase[text].append({"word": word, "label": label})
            by_notice: list[list] = [[] for _ in range(batch.num_rows)]
            spaced, origin, begins = one_space(data, offsets)
            whole = spaced.tobytes()
            for notice in fuzzy:
                # Search all texts at once for the pieces, then only the texts that hold one.
                hits = [place for _, piece in notice.pieces for place in places(whole, piece)]
                for text in np.unique(np.searchsorted(begins, hits, "right") - 1).tolist():
                    for span, edits in notice.find(whole[begins[text] : begins[text + 1]]).items():
                        start, end = (int(origin[begins[text] + at] - offsets[text]) for at in (span[0], span[1] - 1))
                        by_notice[text].append({"start": start, "end": end + 1, "label": notice.label, "edits": edits, "size": len(notice.text)})
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(words.counts()), pa.array(by_phrase, PHRASE_TYPE), pa.array(by_notice, NOTICE_TYPE)],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return texts(docs).mapInArrow(find, FOUND)


PHRASE_TYPE = pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()}))
NOTICE_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "edits": pa.int32(), "size": pa.int32()}))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents: those of exact phrases, and those with notices found despite errors.

    The score is 1 with an exact phrase, else the share of characters that the closest notice
    kept, else 0.
    """
    found = find_notices(load(spark, folder, "documents"))
    words, labels = F.col("phrases.word"), F.col("phrases.label")
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    kept = F.transform("notices", lambda n: 1 - n["edits"] / n["size"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(kept), F.lit(0.0))).alias("score"),
    )
