"""Secrets in documents: known forms, and strings that compression finds new.

Known forms are assignments to words like ``password``, access keys and long
hexadecimal strings. Beyond those, a string near a word like ``credential`` is a
secret when it is hard to foresee: a zstandard compressor that knows common
identifiers, and has just read the surrounding text, needs about as many bytes for a
random string as it has characters, but few for a name or a phrase.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.tables import load, texts, with_new_text
from dispensary.llm.words import Words, kept_by_process, slices, text_bytes

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "novel"]

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: A run that begins too late or ends too early is never longer than the whole run, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

SENSITIVE = re.compile(
    r"(?ai:password|passwd|pwd|secret|token|key|credential|bearer|authorization|signature|private|login)"
)
#: Strings are unbroken runs of these characters, of this length at least; all long known forms lie in them.
STRING_BYTES = np.zeros(256, bool)
STRING_BYTES[[*b"+/_=-", *(b for b in range(128) if chr(b).isalnum())]] = True
LEAST_STRING = 16
#: What stands between equals signs in a string; those at its end are padding of the last part.
PART = re.compile(r"[^=]+(?:=+\Z)?")
#: How far before a string a sensitive word may stand, and how much text around it is read first.
REACH, AROUND = 64, 256
#: Compressed bytes per character from which a string counts as new, alone and next to a string in the same context.
#: Random base64 takes 0.75 and varies by a few hundredths.
NOVELTY, NOVELTY_OF_PART = 0.7, 0.6

#: Names are made of words, which begin with a capital at most, and of short numbers. Words have vowels.
NAME = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]{3,}|[0-9]{1,4}|[+/_=-])+")
CONSONANTS = re.compile(r"(?i)[bcdfghjklmnpqrstvwxz]{5}")
#: Parts of one secret, such as the lines of a private key or the parts of a web token, are so close to each other.
GAP = 2
LAST_LINE = re.compile(r"\r?\n[A-Za-z0-9+/=]+(?=\r?\n-+END )")

#: Words that names in programs and settings are made of.
IDENTIFIERS = """
access account action address admin application argument array attribute authorization balance base64 bearer
buffer cache callback certificate channel character client cluster column command config configuration connection
constructor container content context controller cookie counter create credential current customer database datetime
default delete description destination directory document element encoding endpoint environment example exception
execute expires expression factory false filename filter format function generate gateway handler hash header host
identifier implementation import index initialize instance integer interface invalid iterator javascript language length
library listener localhost location login manager message metadata method module number object option output package
parameter parent parser password path pattern payment permission placeholder platform pointer position previous
primary private process production profile project property protocol provider proxy public python query queue reference
register release remote repository request resource response result return schema secret select sequence serialize server
service session setting signature source static status storage stream string structure subscription system table
target template temporary terminal thread timeout timestamp token transaction transform undefined update username
utility validate value variable version visibility volume warning webhook window worker workspace your-token-here
""".split()


class Novelty:
    """Measures how many compressed bytes a string adds to the text around it."""

    def __init__(self, identifiers: list[str] = IDENTIFIERS):
        names = "\n".join([*identifiers, *map(str.upper, identifiers), *map(str.title, identifiers)])
        primed = zstandard.ZstdCompressionDict(names.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode()
        size = lambda data: len(self.compressor.compress(data))
        return (size(around + text[start:end].encode()) - size(around)) / (end - start)


def long_strings(column: pa.Array) -> list[list[tuple[int, int]]]:
    """Character spans of the long unbroken strings of each text."""
    data, offsets = text_bytes(column)
    runs = Words(data, offsets, STRING_BYTES, lower=False)
    long = np.flatnonzero(runs.ends - runs.starts >= LEAST_STRING)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.searchsorted(offsets, runs.starts[long], "right") - 1
    found: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
    begun = characters[offsets[text]]
    for n, start, end in zip(text.tolist(), characters[runs.starts[long]] - begun, characters[runs.ends[long]] - begun):
        found[n].append((int(start), int(end)))
    return found


def find_spans(text: str, strings: list[tuple[int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets, sorted; ``strings`` are the long strings of the text."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    for start, end in strings:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text, start, end)]
    known = [(start, end) for start, _, end in spans]
    reached = -GAP - 1  # the end of the last string near a sensitive word or next to such a string

    def is_new(start: int, end: int) -> bool:
        if end - start < LEAST_STRING or any(a < end and start < b for a, b in known):
            return False
        joined = start - reached <= GAP
        near = joined or SENSITIVE.search(text, max(0, start - REACH), start)
        return bool(near) and not is_name(text[start:end]) and novelty(text, start, end) >= (NOVELTY_OF_PART if joined else NOVELTY)

    for start, end in strings:
        found = new_strings(text, start, end, is_new)
        if found and start - reached <= GAP and (last := LAST_LINE.match(text, found[-1][1])):
            found[-1] = found[-1][0], last.end()
        spans += [(a, 3, b) for a, b in found]
        if found or start - reached <= GAP:
            reached = end
    return sorted(spans)


def is_name(string: str) -> bool:
    """Whether a string reads like a name in a program, however new its words are to the compressor."""
    return bool(NAME.fullmatch(string)) and not CONSONANTS.search(string)


def new_strings(text: str, start: int, end: int, is_new: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """What is new in a string: the value after a sensitive name like ``signature=``, else all of it, else single parts."""
    parts = [part.span() for part in PART.finditer(text, start, end)]
    value = next((at for at, _ in parts[1:] if SENSITIVE.search(text, max(start, at - REACH), at)), start)
    wholes = list(dict.fromkeys([(value, end), (start, end)]))
    for whole in wholes:
        if is_new(*whole):
            return [whole]
    return [part for part in parts if part not in wholes and is_new(*part)]


SPANS = "array<struct<kind: string, start: long, end: long>>"
SPAN_TYPE = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in whole texts.

    Returns doc_id and ``spans`` (kind, start, end in characters, sorted by start), one row per
    input row. Null and empty texts have none. Spans of different kinds may overlap.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans] for _, spans in spans_of_texts(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, SPAN_TYPE)], ["doc_id", "spans"])

    return texts(docs).mapInArrow(find, f"doc_id long, spans {SPANS}")


def spans_of_texts(column: pa.Array) -> Iterator[tuple[str | None, list[tuple[int, int, int]]]]:
    novelty = kept_by_process(("novelty",), Novelty)
    for text, strings in zip(column.to_pylist(), long_strings(column)):
        yield text, find_spans(text or "", strings, novelty)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``, with all columns. Null texts stay null."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            changed = [redact(text, spans) if spans else text for text, spans in spans_of_texts(batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(changed, batch.schema.field(at).type))

    return with_new_text(docs.mapInArrow(replace, docs.schema), F.col("text"))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every stretch of secrets replaced by ``[secret]``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by known form, and digests of where they stand."""
    found = find_secrets(load(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
