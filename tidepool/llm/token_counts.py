"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

A state holds, for every recent position where a token could still start,
what has been read since, the token before it, and the tokens up to it. A
transition reads one character and adds the change in the number of tokens.
States and transitions are made when first needed.

The transducer maps a piece of text from any entry state to an exit state and
a count. After a space that follows another character the entry state no
longer matters, so the map is short: the part before that space, and the count
and exit state after it. Maps of neighbouring pieces compose associatively.

Nor does it matter where letters and other characters meet, unless a token of
the vocabulary reaches across. So words are cut there too, and what many words
have in common is read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import tables
from tidepool.llm.bpe import sent_file, vocabulary_path
from tidepool.llm.merges import Bounded, Merges

VOCABULARY = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space in pieces
WORD = re.compile(" +[^ ]*")
PART = re.compile(r" *[^\W\d_]+|(?: *[^\w ]| *[\d_])+| +")
UNEVEN = f"^$|^ |  |{BLANK}"  # texts whose words are not simply what lies between single spaces
PIECE = 1 << 16
MOST_STATES = 1 << 18
MOST_WORDS = 1 << 19
START = (("", None, 0),)


class Map(NamedTuple):
    """What a piece of text does: read ``head`` from the entry state; then, if ``exit`` is set, it is known."""

    head: str
    count: int = 0
    exit: tuple | None = None


class Transducer:
    """Counts of the tokens that sentencepiece gives for a byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i).replace(BLANK, " "): -model.get_score(i) for i in ids}
        self.pieces, self.starts = pieces, {p[:n] for p in pieces for n in range(1, len(p))}
        self.fit = Merges(lambda a, b: pieces.get(a + b), list).fit
        self.next: dict[tuple, dict[str, tuple[tuple, int]]] = {}
        self.across = [p for p in pieces if len(PART.findall(p)) > 1]
        self.part_counts = Bounded(lambda part: self.read(part)[1], MOST_WORDS)
        self.word_counts = Bounded(self._word, MOST_WORDS)

    def _word(self, word: str) -> int:
        if any(piece in word for piece in self.across):
            return self.read(word)[1]
        return sum(map(self.part_counts.__getitem__, PART.findall(word)))

    def _step(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The next state and the change in the number of tokens; counts in a state are relative to its own."""
        alive, ended = [], None
        for since, before, count in state:
            text = since + char
            if ended is None and text in self.pieces and self.fit[before, text]:
                ended = text, count + 1
            if text in self.starts:
                alive.append((text, before, count))
        if ended is None:  # not in the vocabulary: one token for each of its bytes
            return START, len(char.encode())
        piece, change = ended
        return (*((t, b, n - change) for t, b, n in alive), ("", piece, 0)), change

    def read(self, text: str, state: tuple = START) -> tuple[tuple, int]:
        """The state after ``text``, and how many tokens it adds."""
        total, table = 0, self.next
        for char in text:
            steps = table.get(state)
            if steps is None:
                if len(table) >= MOST_STATES:
                    table.clear()
                steps = table[state] = {}
            if char not in steps:
                steps[char] = self._step(state, char)
            state, change = steps[char]
            total += change
        return state, total

    def map_of(self, piece: str) -> Map:
        first = re.search("[^ ] ", piece)
        if not first:
            return Map(piece)
        words = WORD.findall(piece, first.end() - 1)
        state, count = self.read(words.pop())
        return Map(piece[:first.end() - 1], sum(map(self.word_counts.__getitem__, words)) + count, state)

    def join(self, one: Map, two: Map) -> Map:
        """The map of two neighbouring pieces; this is associative."""
        if one.exit is None:
            return Map(one.head + two.head, two.count, two.exit)
        state, count = self.read(two.head, one.exit)
        return Map(one.head, one.count + count + two.count, two.exit or state)

    def count(self, text: str) -> int:
        """The number of tokens of a text; sentencepiece puts a space before it."""
        if not text:
            return 0
        text = " " + text.replace(BLANK, " ")
        maps = [self.map_of(text[i:i + PIECE]) for i in range(0, len(text), PIECE)]
        while len(maps) > 1:  # neighbours in pairs, as in a parallel scan
            maps = [self.join(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.read(maps[0].head)[1] + maps[0].count

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text of a column without nulls; each distinct word is looked up once."""
        alone = pc.or_(pc.match_substring_regex(texts, UNEVEN), pc.greater(pc.binary_length(texts), PIECE))
        words = pc.split_pattern(pc.if_else(alone, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        of_word = np.array([self.word_counts[" " + word] for word in coded.dictionary.to_pylist()], np.int64)
        ends = np.append(0, np.cumsum(of_word[coded.indices.to_numpy()]))
        counts = np.diff(ends[words.offsets.to_numpy()])
        for i in np.flatnonzero(alone.to_numpy(zero_copy_only=False)):
            counts[i] = self.count(texts[int(i)].as_py())
        return counts


@cache
def loaded(name: str) -> Transducer:
    """The transducer of a model file sent to the executors; made once per worker process."""
    return Transducer(SparkFiles.get(name))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``; null and empty texts have none."""
    name = sent_file(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = loaded(name)
        for batch in tables.small_batches(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64()),
                "n_tokens": pa.array(transducer.counts(batch.column("text")), pa.int64())})

    texts = tables.id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Token counts of every text of the ``documents`` table, and whether they exceed ``limit``."""
    counts = count_tokens(tables.documents(spark, folder), vocabulary_path(tokenizers, VOCABULARY))
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} as over_limit")
