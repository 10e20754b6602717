"""Piece encoding and decoding, against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lakeworks.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


ODD = ["", " ", "  a  b ", "▁x", "a" * 3000, "ab" * 50, "日本語テスト", "😀 ok\n\n\t é", "\x00a", "<s> </s> <unk>", "= " * 9 + "=" * 300]


def test_ids_and_texts_equal_the_library(path, library):
    own, draw = pieces.PieceVocabulary(path), random.Random(7)
    pool = [*library.id_to_piece(list(range(259, 32000, 11))), " ", "\n"]
    texts = ODD + ["".join(draw.choices(draw.choice([pool, "ab", "the er in", "= -_", "0123456789abcdef"]), k=draw.randint(1, 60)))
                   for _ in range(2000)]
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, cuts = own.encode(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    decoded, ends = own.decode(ids, cuts)
    for k, text in enumerate(texts):
        wanted = library.encode(text, add_bos=True, add_eos=True)
        assert ids[cuts[k] : cuts[k + 1]].tolist() == wanted
        assert decoded[ends[k] : ends[k + 1]].tobytes().decode() == library.decode(wanted)


def test_tables(spark, library, tmp_path):
    rows = [(k, text, k) for k, text in enumerate([*ODD, None])]
    docs = spark.createDataFrame([*rows, rows[2], (None, "null id", None)], "doc_id long, text string, decoded int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = pieces.document_pieces(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 2
    texts = {k: text or "" for k, text, _ in rows} | {None: "null id"}
    for row in found:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        raw = np.array(ids, "<u4").tobytes()
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert pieces.encode_texts(docs.where("false"), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        pieces.decode_ids(pieces.encode_texts(docs, ["decoded"]), ["decoded"])
