"""Encoding and decoding with byte-pair merges as a stream, in constant memory.

Encoding keeps, for each recent position, the token that would end there.
Once more symbols have been read than the merge list can look ahead, the
tokens before them can no longer change and are emitted. Decoding turns token
bytes into text as they come, holding back at most an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import tables
from tidepool.llm.merges import Bounded, Merges

VOCABULARY = "word_bpe_49k.json"
#: str.split() also cuts at these four, which the tokenizer takes for text.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")


def vocabulary_path(folder: str | None, name: str) -> str:
    """The file ``name`` in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sent_file(spark: SparkSession, path: str) -> str:
    """Send a small local file to all executors; tasks open it with ``SparkFiles.get`` of the returned name."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def byte_letters() -> dict[int, str]:
    """A printable letter for every byte: its own where printable, else one from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def lookahead(merges: Iterable[tuple[str, str]], length: dict[str, int]) -> int:
    """How many symbols after a token decide, at most, whether it stays.

    Joining x and y needs y whole and no higher-priority rule that takes y, or
    what y is still made of at its right edge, to the right first. So a rule
    looks ahead by y and by the farthest-looking of those rules.
    """
    right: dict[str, tuple[int, str]] = {}  # token: rank of its rule, its right part
    known: dict[str, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))  # by left part: ranks, most needed
    for rank, (x, y) in enumerate(merges):
        needed, part, before = 0, y, rank
        while True:
            ranks, most = known[part]
            if i := bisect_left(ranks, before):
                needed = max(needed, most[i - 1])
            if part not in right:
                break
            before, part = right[part]
        ranks, most = known[x]
        ranks.append(rank)
        most.append(max(needed + length[y], most[-1] if most else 0))
        right[x + y] = rank, y
    return max((most[-1] for _, most in known.values() if most), default=1)


class WordEncoder:
    """Token ids as the tokenizers library gives them for a word-level byte-pair vocabulary file.

    Text is composed (NFC), lower-cased and cut into words; white space goes.
    Special tokens written out in a text are their own ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.decoder = spec["decoder"] and spec["decoder"]["type"]
        self.letters = byte_letters()
        pairs = [tuple(m) for m in model["merges"]]
        ranks = {pair: i for i, pair in enumerate(pairs)}
        self.merges = Merges(lambda a, b: ranks.get((a, b)), self.symbols)
        length = {t: len(t) - len(self.end) * t.endswith(self.end) for t in self.ids}
        self.longest, self.ahead = max(length.values()), lookahead(pairs, length)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Ids as little-endian 32-bit numbers, which take the least memory: of words, and of stretches of text
        #: without white space.
        self.word_ids = Bounded(self._word_ids, 1 << 20)
        #: Decimal ids of stretches, joined by spaces.
        self.written = Bounded(lambda stretch: " ".join(map(str, array("I", self.encode_stretch(stretch)))), 1 << 19)

    def symbols(self, token: str) -> list[str]:
        out = list(token.removesuffix(self.end))
        if token.endswith(self.end):
            out[-1] += self.end
        return out

    def word_symbols(self, word: str) -> Iterator[str]:
        """A word's bytes as letters, the last one marked as the end of the word."""
        if word.isascii() and word.isprintable():
            letters = word  # printable ASCII stands for itself
        else:
            letters = [self.letters[b] for b in word.encode()]
        yield from islice(letters, len(letters) - 1)
        yield letters[-1] + self.end

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of a sequence of symbols, each emitted as soon as it is certain."""
        fit, known = self.merges.fit, self.ids
        before: str | None = None  # the last emitted token
        held: list[str] = []
        last: list[tuple[int, str]] = []  # for each held symbol: length and text of the token that ends there
        n, most = 0, 4 * (self.ahead + self.longest)
        for symbol in symbols:
            held.append(symbol)
            n, text, size = n + 1, symbol, 1
            # Exactly one token can end here.
            while not (text in known and fit[last[n - size - 1][1] if n > size else before, text]):
                size += 1
                text = held[n - size] + text
            last.append((size, text))
            if n >= most:
                done, ends = self._back(last, n), n
                while done and ends > n - self.ahead:
                    ends -= done.pop()[0]
                yield from (t for _, t in done)
                if done:
                    before = done[-1][1]
                    del held[:ends], last[:ends]
                    n -= ends
        yield from (t for _, t in self._back(last, len(held)))

    @staticmethod
    def _back(last: list[tuple[int, str]], end: int) -> list[tuple[int, str]]:
        out = []
        while end:
            out.append(last[end - 1])
            end -= last[end - 1][0]
        return out[::-1]

    def encode_stretch(self, stretch: str) -> bytes:
        """Ids of a stretch of text without white space."""
        if stretch.isascii() and stretch.isalpha():
            return self.encode_word(stretch.lower())
        out = b""
        for part in self.specials.split(stretch) if self.specials else [stretch]:
            if part in self.special:
                out += self.special[part].to_bytes(4, "little")
            elif part:
                # Lower-casing goes letter by letter: a sigma at the end of a word is like any other.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                for word in self.words.findall(plain.lower()):
                    out += self.encode_word(word)
        return out

    def _word_ids(self, word: str) -> bytes:
        return array("I", [self.ids[t] for t in self.stream(self.word_symbols(word))]).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a lower-case word; those of short words are kept."""
        return self.word_ids[word] if len(word) < 100 else self._word_ids(word)

    @staticmethod
    def stretches(text: str) -> list[str]:
        """``text`` cut at white space."""
        return SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()

    def encode(self, text: str) -> str:
        """The ids of a text in decimal, joined by spaces."""
        return " ".join(filter(None, map(self.written.__getitem__, self.stretches(text))))


class Decoder:
    """Text of token ids, as a stream: bytes go in, characters come out once complete.

    With a byte-level decoder tokens are bytes that join up. Without a decoder
    in the vocabulary file, tokens are written as they are listed there, with
    a space between them.
    """

    def __init__(self, encoder: WordEncoder):
        names = {str(i): t for t, i in (encoder.ids | encoder.special).items()}
        self.between = b"" if encoder.decoder == "ByteLevel" else b" "
        if encoder.decoder == "ByteLevel":
            of_letter = {x: b for b, x in encoder.letters.items()}
            self.bytes = {i: bytes(of_letter[x] for x in t) for i, t in names.items()}
        else:
            self.bytes = {i: t.encode() for i, t in names.items()}

    def stream(self, ids: Iterable[str], at_once: int = 1 << 16) -> Iterator[str]:
        """Pieces of the decoded text; ``ids`` are decimal."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids, lead = iter(ids), b""
        while some := list(islice(ids, at_once)):
            yield state.decode(lead + self.between.join(map(self.bytes.__getitem__, some)))
            lead = self.between
        yield state.decode(b"", final=True)


@cache
def loaded(name: str) -> tuple[WordEncoder, Decoder]:
    """Encoder and decoder of a vocabulary file sent to the executors; made once per worker process."""
    encoder = WordEncoder(SparkFiles.get(name))
    return encoder, Decoder(encoder)


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded_sha256) for every row of ``docs``.

    ``ids`` are the decimal token ids of the whole text, joined by spaces, and
    the digest is that of the text they decode to. Null and empty texts, and
    texts of white space, have no ids.
    """
    name = sent_file(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = loaded(name)
        for batch in tables.small_batches(batches):
            ids = [encoder.encode(t) for t in batch.column("text").to_pylist()]
            sums = []
            for written in ids:
                digest = hashlib.sha256()
                for piece in decoder.stream(written.split()):
                    digest.update(piece.encode())
                sums.append(digest.hexdigest())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.string()),
                                              "decoded_sha256": pa.array(sums, pa.string())})

    texts = tables.id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, ids string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digests of the tokens of every text of the ``documents`` table."""
    path = vocabulary_path(tokenizers, VOCABULARY)
    return encode_and_decode(tables.documents(spark, folder), path).selectExpr(
        "doc_id", "if(ids = '', 0, length(ids) - length(replace(ids, ' ')) + 1) * 1L as n_tokens",
        "sha2(ids, 256) as ids_sha256", "decoded_sha256")
