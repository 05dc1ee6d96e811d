"""SentencePiece encoding against the library itself, on texts made up for the test."""

import hashlib
import os
import random

import pytest
import sentencepiece

from tallyframe.llm import pieces
from tallyframe.llm.queries import piece_round_trip

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "▁", "a", "the", "\n", "\t", "é", "𝕏", "ﬁ", "\x00", "　", "\xa0", "12", "<s>", "<0x41>", "​", "́", ".", "ing"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(3000)]
    return [None, "", " ", "  ", "x" * 5000, "".join(rng.choices("acgt", k=100_000)), "word " * 50_000, *made, *made[:50]]


def test_ids_and_text_are_those_of_the_library(spark, library):
    given = texts()
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(given)], "doc_id int, text string, ids string, `▁ids` int")
    found = pieces.encode(docs, MODEL, ids="found").collect()
    assert len(found) == len(given)
    for row in found:
        assert row.found == library.encode(given[row.doc_id] or ""), given[row.doc_id]
        assert (row.text, row.ids, row["▁ids"]) == (given[row.doc_id], "kept", row.doc_id)
    back = pieces.decode(spark.createDataFrame(found), MODEL, ids="found").collect()
    assert all(r.decoded == library.decode(r.found) for r in back)


def test_digests(spark, library):
    given = texts()
    docs = spark.createDataFrame([*enumerate(given)], "doc_id int, text string")
    for row in pieces.round_trip_digests(docs, MODEL).collect():
        ids = library.encode(given[row.doc_id] or "")
        expected = [",".join(map(str, ids)), library.decode(ids)]
        assert row.n_tokens == len(ids)
        assert [row.ids_sha256, row.decoded_sha256] == [hashlib.sha256(e.encode()).hexdigest() for e in expected]


def test_whole_documents_table(spark, library, data_root):
    found = {r.doc_id: r for r in piece_round_trip(spark, f"{data_root}/odd").collect()}
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len({r.doc_id for r in rows})
    for r in rows:
        ids = library.encode(r.text or "")
        assert (found[r.doc_id].n_tokens, found[r.doc_id].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


def test_no_rows_and_no_ids(spark):
    assert pieces.encode(spark.createDataFrame([], "text string"), MODEL).collect() == []
    rows = pieces.decode(spark.createDataFrame([(None,), ([],)], "ids array<int>"), MODEL).collect()
    assert [r.decoded for r in rows] == ["", ""]


def test_models_that_change_characters_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    with open(MODEL, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="spaces"):
        pieces.check_model(model.SerializeToString())
