"""Byte-pair encoding and decoding as streaming transducers.

Encoding. The tokens of a text are right exactly when every two neighbours
are: merging the characters of both by the merge list must give the same two
tokens again. So each prefix of a word has one last token, found from the last
tokens of shorter prefixes. A later prefix can only build on the last few
prefixes, no further back than the longest token the merge list makes; that is
the lookahead. Tokens shared by all those prefixes can never change and are
emitted, and the memory needed does not grow with the word.

Decoding. A state machine turns token bytes into text, keeping back the bytes
of a character that is not complete yet.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.tables import load, texts
from dispensary.llm.words import slices

#: Stands for the end of a word inside token strings; the byte alphabet has no such character.
END = "\0"
CACHED_STRINGS = 150_000
ATOM = (-1, "", "")
DECODED_AT_ONCE = 1 << 16


def byte_alphabet() -> dict[int, str]:
    """One printable character for each byte: itself where printable, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Encoder:
    """Encodes words with the merge list of a tokenizer file.

    The file must hold a BPE model over the byte alphabet whose text is lower-cased
    and split by a pattern, as in files with word ends.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {(self._own(a), self._own(b)): n for n, (a, b) in enumerate(model["merges"])}
        #: How each token is made: the rank of its merge and the two parts.
        self.made = {a + b: (n, a, b) for (a, b), n in reversed(self.ranks.items())}
        self.ids = {self._own(token): n for token, n in model["vocab"].items()}
        #: The next shorter token with which a token begins.
        self.shorter = {
            token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")
            for token in self.ids
        }
        self.prefixes = {token[:n] for token in self.ids for n in range(1, len(token) + 1)}
        #: No token is longer than this, so no prefix further back can matter.
        self.lookahead = max((len(a + b) for a, b in self.ranks), default=1)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        )
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.alphabet = byte_alphabet()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.words = Recent(lambda word: _packed(self.encode_word(word)))
        self.pieces = Recent(lambda text: b"".join(map(self.words.__getitem__, self.split.findall(text))))

    def _own(self, token: str) -> str:
        cut = len(self.suffix)
        return token[:-cut] + END if cut and len(token) > cut and token.endswith(self.suffix) else token

    def stand_together(self, left: str, right: str) -> bool:
        """Whether merging the characters of both tokens gives the same two tokens again.

        Merges are undone from the latest to the earliest. If the parts that then meet
        at the boundary could have merged before the undone merge took place, they
        would have. Of equal merges, the one further left comes first.
        """
        found = self.neighbours.get((left, right))
        if found is None:
            found, a, b, before = True, left, right, len(self.ranks)
            while a:
                if self.ranks.get((a, b), before) < before:
                    found = False
                    break
                (made_a, _, a_end), (made_b, b_start, _) = self.made.get(a, ATOM), self.made.get(b, ATOM)
                if made_a < 0 and made_b < 0:
                    break
                if made_a > made_b:
                    before, a = made_a, a_end
                else:
                    before, b = made_b + 1, b_start
            if len(self.neighbours) >= CACHED_STRINGS:
                self.neighbours.clear()
            self.neighbours[left, right] = found
        return found

    def stream(self, chunks: Iterable[str]) -> Iterator[str]:
        """The tokens of one word that arrives in chunks; each token comes as soon as it is final."""
        # last[n]: the last token of the first n pending characters; last[0]: the token emitted before them.
        pending, last = "", [""]
        held = ""
        for chunk in chunks:
            # The last character is kept back: it carries the word's end if nothing follows.
            chunk = held + chunk
            chunk, held = chunk[:-1], chunk[-1:]
            for at in range(0, len(chunk), self.lookahead):
                known = len(pending)
                pending += chunk[at : at + self.lookahead]
                last += [""] * (len(pending) - known)
                self._extend(pending, last, max(0, known - self.lookahead))
                if len(pending) > 2 * self.lookahead and (final := self._final(last)):
                    yield from final
                    done = sum(map(len, final))
                    pending, last = pending[done:], [final[-1], *last[done + 1 :]]
        text = pending + held + END
        for start in range(max(0, len(pending) - self.lookahead), len(pending) + 1):
            piece = text[start:]
            if (last[start] or not start) and piece in self.ids and self.stand_together(last[start], piece):
                yield from self._path(last, start)
                yield piece
                return

    def _extend(self, text: str, last: list[str], start: int) -> None:
        """Find the last tokens of the prefixes that end after ``start``."""
        prefixes, ids, neighbours, size = self.prefixes, self.ids, self.neighbours, len(text)
        for begin in range(start, size):
            left = last[begin]
            if begin and not left:
                continue
            for end in range(begin + 1, size + 1):
                piece = text[begin:end]
                if piece not in prefixes:
                    break
                if not last[end] and piece in ids:
                    fits = neighbours.get((left, piece))
                    if self.stand_together(left, piece) if fits is None else fits:
                        last[end] = piece

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        """The tokens of the prefix that ends at ``end``."""
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end]) - last[end].endswith(END)
        return path[::-1]

    def _final(self, last: list[str]) -> list[str]:
        """The tokens with which all prefixes begin that a later token can build on."""
        end = len(last) - 1
        return os.path.commonprefix([self._path(last, n) for n in range(end - self.lookahead, end + 1) if last[n]])

    def _longest(self, text: str, start: int) -> str:
        """The longest token with which the text goes on at ``start``."""
        prefixes, ids, end, best = self.prefixes, self.ids, start + 1, ""
        while end <= len(text) and (piece := text[start:end]) in prefixes:
            if piece in ids:
                best = piece
            end += 1
        return best

    def search(self, text: str) -> list[str]:
        """The tokens of a word no longer than the lookahead, longest tokens tried first.

        No token of such a word could be emitted before its end, so it needs no window.
        """
        shorter, neighbours, size = self.shorter, self.neighbours, len(text)
        path, places, dead = [""], [0], {size - 1}
        piece = self._longest(text, 0)
        while places[-1] < size:
            left, at = path[-1], places[-1]
            while piece:
                if at + len(piece) not in dead:
                    fits = neighbours.get((left, piece))
                    if self.stand_together(left, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece:
                path.append(piece)
                places.append(at + len(piece))
                piece = self._longest(text, places[-1])
            else:
                dead.add(places.pop())
                piece = shorter[path.pop()]
        return path[1:]

    def encode_word(self, word: str) -> list[int]:
        text = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.alphabet)
        tokens = self.search(text + END) if len(text) <= self.lookahead else self.stream([text])
        return [self.ids[token] for token in tokens]

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed little-endian 32-bit integers."""
        parts = []
        for n, part in enumerate(self.special_pattern.split(text) if self.special else [text]):
            if n % 2:
                parts.append(_packed([self.special[part]]))
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # str.split also cuts at four controls that the tokenizer counts as text.
            pieces = [part] if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
            parts += map(self.pieces.__getitem__, pieces)
        return b"".join(parts)


def _packed(ids: list[int]) -> bytes:
    values = array("I", ids)
    if memoryview(values).itemsize != 4:
        raise RuntimeError("this platform has no 32-bit unsigned int")
    return values.tobytes()


class Recent(dict):
    """Results for strings met lately, in two generations: when the newer is full, the older goes."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute, self.older = compute, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.compute(text)
        if len(text) <= 64:
            if len(self) >= CACHED_STRINGS:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


class Decoder:
    """Turns ids into text piece by piece.

    Where the tokenizer file names a byte-level decoder, tokens stand for bytes and
    join directly; where it names none, token strings join with one space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.between = b"" if spec["decoder"] else b" "
        to_byte = {c: b for b, c in byte_alphabet().items()}
        as_bytes = lambda t: bytes(map(to_byte.__getitem__, t)) if spec["decoder"] and set(t) <= set(to_byte) else t.encode()
        self.pieces = [b""] * (max(tokens.values()) + 1)
        for token, n in tokens.items():
            self.pieces[n] = as_bytes(token)

    def stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        state, before = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for chunk in chunks:
            if raw := self.between.join(map(self.pieces.__getitem__, chunk)):
                yield state.decode(before + raw)
                before = self.between
        yield state.decode(b"", final=True)

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        return "".join(self.stream(ids[n : n + DECODED_AT_ONCE] for n in range(0, len(ids), DECODED_AT_ONCE)))


ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``tokenizer`` is the path of a tokenizer file that every executor can open, or
    that the driver ships with ``SparkContext.addFile``. Returns doc_id, n_tokens, ids (packed little-endian
    32-bit integers) and decoded, one row per input row. A null or empty text has
    no tokens and decodes to the empty text; repeated rows stay repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task: kept any longer, their tables would take memory from other operators.
        encoder, decoder = Encoder(tokenizer), Decoder(tokenizer)
        for batch in slices(batches):
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array(map(decoder.decode, ids), pa.string()),
                }
            )

    return texts(docs).mapInArrow(encode, ENCODED)


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return encode_documents(load(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
