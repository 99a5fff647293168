"""Tokens, counts, packing and archives: exact against the public libraries, and as round trips."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import bpe, packing, token_counts, warc

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the vocabulary files in TOKENIZER_DIR")


def odd_texts():
    r = random.Random(1)
    texts = [None, "", "  ", "a", "Σίσυφος ΟΔΟΣ İx", "it's WE'LL 123 ½²Ⅷ", "é ́x", "<|endoftext|>a<|startoftext|> b",
             "\x1ca\x1f b\x85c", "日本語テキスト 🎉", "a▁b ▁▁ c", "x\n\n\ty  z   ", "<s> </s> <0x0A>", "a" * 5000, "the" * 4000,
             " " * 300, "!!!???" * 500]
    for letters in ("aabeehint rsof.,'!é日 ", "ane r", "ab"):
        texts += ["".join(r.choices(letters, k=r.choice([5, 30, 400, 2000]))) for _ in range(60)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd_texts())], "doc_id long, text string, ids int")


def test_ids_and_decoded_text_equal_the_library(docs):
    library = Tokenizer.from_file(os.path.join(FOLDER, bpe.VOCABULARY))
    rows = {r.doc_id: r for r in bpe.encode_and_decode(docs, os.path.join(FOLDER, bpe.VOCABULARY)).collect()}
    for i, text in enumerate(odd_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == " ".join(map(str, ids)), repr(text)[:80]
        back = library.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_counts.VOCABULARY))
    rows = token_counts.count_tokens(docs, os.path.join(FOLDER, token_counts.VOCABULARY)).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(odd_texts())}


def test_what_words_have_in_common_is_read_once():
    counter = token_counts.Transducer(os.path.join(FOLDER, token_counts.VOCABULARY))
    texts = ["water water. water.\nlevel$$$ x². 3².a", "level $$$water level.", "", " level  x "]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_counts.VOCABULARY))
    assert counter.counts(pa.array(texts)).tolist() == [len(library.encode(t)) for t in texts]
    assert {p for p in counter.part_counts if "water" in p} == {" water", "water"}


def test_maps_of_pieces_compose_at_any_cut():
    counter = token_counts.Transducer(os.path.join(FOLDER, token_counts.VOCABULARY))
    text = " the quick  brownfox jumps\nover   it"
    whole = counter.read(text)[1]
    for i in range(len(text)):
        for j in range(i, len(text), 5):
            a, b, c = counter.map_of(text[:i]), counter.map_of(text[i:j]), counter.map_of(text[j:])
            for m in (counter.join(counter.join(a, b), c), counter.join(a, counter.join(b, c))):
                assert counter.read(m.head)[1] + m.count == whole


def test_every_id_lies_in_one_piece_and_windows_have_no_gaps(docs):
    library = Tokenizer.from_file(os.path.join(FOLDER, bpe.VOCABULARY))
    pieces = packing.pack(docs, os.path.join(FOLDER, bpe.VOCABULARY)).toPandas()
    for i, text in enumerate(odd_texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        at = 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window.offset == window.length.cumsum() - window.length).all()
        size = window.length.sum()
        assert size <= 4096
        assert size & (size - 1) == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "u", ""),
             (5, "u", "only"), (5, "u", "only"), (None, "u", "<p>é</p>"), *[(i, "u", f"{i}\r\n\r\n" * 99) for i in range(10, 60)]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archive(table, str(tmp_path), shard_bytes=5000, most_bytes=500)
    assert {r.file for r in manifest.collect()} == set(os.listdir(tmp_path))
    rows = sorted(warc.read_archive(manifest, str(tmp_path)).drop("url").collect(), key=lambda r: (r[0] or 0, r[1]))
    last = {html or "": i for i, _, html in sorted(pages[:6] + pages[7:])}
    expected = []
    for i, _, html in sorted(pages, key=lambda p: p[0] or 0):
        data = (html or "").encode()
        response = i is None or last[html or ""] == i
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if response else "revisit", None if response else last[html or ""]))
    assert list(map(tuple, rows)) == expected
    again = warc.write_archive(table, str(tmp_path), shard_bytes=5000, most_bytes=500)
    assert sorted(again.collect()) == sorted(manifest.collect())
    none = warc.write_archive(table.limit(0), str(tmp_path))
    assert warc.read_archive(none, str(tmp_path)).count() == 0
