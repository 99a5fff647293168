"""Token ids of whole Arrow text columns; each distinct word goes through the tokenizers library once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words encoded at once, and words kept at most.
AT_ONCE, MOST_WORDS = 1000, 1 << 20

Encoded = tuple[np.ndarray, np.ndarray]  # ids, and how many each word or text has


class WordTable:
    """Ids as the library gives them, without special tokens of its own, truncation or padding.

    Meant for vocabularies of words with a mark at their end, which white space
    separates. Words and ids are kept in plain arrays, about 30 bytes a word.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary, mark = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self._clear()

    def _clear(self) -> None:
        self.words, self.starts, self.ids = pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _one_by_one(self, words: list[str]) -> Encoded:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _together(self, words: list[str]) -> Encoded:
        """For words of letters alone: of the ids of a line of words, each word has those up to an end."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._one_by_one(words)

    def _learn(self, words: pa.Array) -> None:
        """Add words that are not yet known."""
        listed = words.to_pylist()
        plain = np.fromiter(map(str.isalpha, listed), bool, len(listed))
        parts = [(self.ids, np.diff(self.starts))]
        for encode, kind in (self._together, plain), (self._one_by_one, ~plain):
            at = np.flatnonzero(kind)
            parts += [encode([listed[i] for i in some]) for some in np.split(at, range(AT_ONCE, len(at), AT_ONCE))]
        self.words = pa.concat_arrays([self.words, words.filter(pa.array(plain)), words.filter(pa.array(~plain))])
        self.ids, length = map(np.concatenate, zip(*parts, strict=True))
        self.starts = np.append(0, np.cumsum(length))

    def encode(self, texts: pa.Array) -> Encoded:
        """The ids of all texts of a column without nulls, one after another, and how many each text has."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # fewer distinct words; special tokens, though, are told apart by case
        # A mark after a letter is a token of its own, so the word is looked up without it.
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2"))
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.string())
        if len(self.words) + len(distinct) > MOST_WORDS:
            self._clear()
        at = pc.index_in(distinct, value_set=self.words)
        if at.null_count:
            self._learn(distinct.filter(at.is_null()))
            at = pc.index_in(distinct, value_set=self.words)
        word = at.to_numpy()[coded.indices.to_numpy()]
        length = np.diff(self.starts)[word]
        end = np.cumsum(length)
        ids = self.ids[np.arange(length.sum()) + np.repeat(self.starts[word] - end + length, length)]
        return ids, np.diff(np.append(0, end)[lists.offsets.to_numpy()])
