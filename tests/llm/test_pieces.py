import os

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from sparktab.llm.piece_counts import count_pieces
from sparktab.llm.pieces import SPACE, decode, encode, encode_and_decode, read_pieces, same_text
from tests.llm.samples import LONG, TEXTS, docs

ODD = TEXTS + [(20, "  two  spaces "), (21, f"a{SPACE}b 😀\n\n\tz"), (22, "<s> </s> <0x0A>"), (23, SPACE), (24, " ")]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_library(path):
    """The public implementation, with the same vocabulary and log scores."""
    model, pieces = model_format.ModelProto(), read_pieces(path)
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    for piece, score, whole in zip(model.pieces, pieces.scores, pieces.whole):
        if whole:
            piece.score = float(score)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_ids_equal_the_public_implementation(spark, sf_tiny, model):
    """Up to some 1,500 pieces; beyond, that implementation's single-precision sums lose exact ties."""
    library = unigram_library(model)
    rows = ODD + [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect()]
    compared = 0
    for r in encode(docs(spark, rows), model).collect():
        expected = library.encode(r.text) if r.text is not None else None
        if expected is None or len(expected) < 1500:
            assert r.piece_ids == expected, r.text
            compared += 1
    assert compared > 150


def test_decoding_returns_the_text_and_counts_equal_lengths(spark, model):
    out = decode(encode(docs(spark, ODD), model), model)
    both = encode_and_decode(docs(spark, ODD), model)
    assert both.collect() == out.collect() and both.where(~same_text()).count() == 0
    for r in count_pieces(out, model).collect():
        assert r.decoded == (r.text.replace(SPACE, " ") if r.text is not None else None)
        assert r.n_pieces == len(r.piece_ids or [])


def test_a_long_text_is_segmented_like_its_words(spark, model):
    out = {r.doc_id: r.piece_ids for r in encode(docs(spark, [(1, LONG.strip()), (2, LONG[:94].strip())]), model).collect()}
    assert out[1] == out[2] * 3000


def test_broken_bytes_and_empty_tables(spark, model):
    first = read_pieces(model).bytes_from
    ids = spark.createDataFrame([([first + 0xC3],), ([],), (None,)], "piece_ids array<int>")
    assert [r.decoded for r in decode(ids, model).collect()] == ["�", "", None]
    assert encode(docs(spark, []), model).count() == count_pieces(docs(spark, []), model).count() == 0
