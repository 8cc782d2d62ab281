"""Token ids against the public libraries, and the record files against themselves."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from covisit.llm import pieces, token_records

ODD = ["", " ", "  a", "a  b   c", "x \n y\t", "▁x▁▁y", "aaaaaaaaaaaaaaaa", "漢字 かな 😀 é", "<s> </s> <0x0A>",
       "it's  don't", "a\xa0b ² ½", "\x1c a", "word." * 300]


def made_up_texts(letters, n=1500):
    pick = random.Random(5)
    return ODD + ["".join(pick.choice(letters) for _ in range(pick.randint(1, 40))) for _ in range(n)]


def test_pieces_equal_the_library():
    coder = pieces.PieceEncoder(pieces.read_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    for text in made_up_texts("aabeinst  he.,\n▁é1"):
        assert coder.encode(text) == library.encode(text), text


def test_words_equal_the_library():
    config = token_records.read_tokenizer()
    coder, library = token_records.WordEncoder(config), Tokenizer.from_str(config)
    for text in [*made_up_texts("ab1 ,.'s_\n\té² \xa0漢"), "a <|endoftext|> b"]:
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_damaged_records_are_found():
    data = token_records.frame(7, np.array([1, 70_000, 0])) + b"\n"
    doc_id, ids, length = token_records.unframe(data)
    assert (doc_id, ids.tolist(), length) == (7, [1, 70_000, 0], len(data))
    for at in range(len(data) - 1):
        with pytest.raises(ValueError):
            token_records.unframe(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:])


def test_record_files_round_trip(spark, tmp_path):
    rows = [(3, "b c"), (1, None), (None, "x"), (2, ""), (3, "b c"), (4, "long " * 5000)]
    path = os.path.join(str(tmp_path), "records")
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumnRenamed("text", "text")
    token_records.write_records(docs, token_records.read_tokenizer(), path)
    index = token_records.build_index(spark, path)
    found = index.orderBy("start").collect()
    library = Tokenizer.from_str(token_records.read_tokenizer())
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    shuffled = token_records.read_shuffled(spark, path, index, seed=1).collect()
    assert sorted(len(r.ids) for r in shuffled) == sorted(r.n_tokens for r in found)


def test_piece_columns_for_null_texts(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 6)], "doc_id BIGINT, text STRING, piece_ids INT")
    found = pieces.with_pieces(docs, pieces.read_model()).collect()
    assert {(r.doc_id, len(r.piece_ids), r.decoded) for r in found} == {(1, 0, ""), (None, 2, "a b")}
