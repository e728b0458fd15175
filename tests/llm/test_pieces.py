import os

import pyarrow as pa
import pytest
import sentencepiece

from tideflow.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "Hello  world", "  a b ", "a\nb\t c\r\n", "", None, "ﬁ Å é é", "　x y", "日本語 😀 𓀀", " " * 40, " " * 17 + "日", "\x00a", "a\x00", "x" * 500,
    "<s> <0x0A> </s>", "the " * 30, "1234567 89", "unbelievable antidisestablishmentarianism", "Ünïcödé ñandú straße", "日本" * 300,
]


@pytest.fixture(scope="module")
def model():
    return pieces.Pieces.load(MODEL)


def test_ids_are_those_of_the_library(model, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for size in (pieces.TOGETHER, 20):
        monkeypatch.setattr(pieces, "TOGETHER", size)
        ids = model.encode(pa.array(TEXTS))
        assert ids.to_pylist() == [library.encode(t or "") for t in TEXTS]
        assert model.decode(ids).to_pylist() == [t or "" for t in TEXTS]


def test_broken_ids_decode_with_replacements(model):
    assert model.decode(pa.array([[model.byte_ids[0xC3]], None, []], pa.list_(pa.int32()))).to_pylist() == ["�", "", ""]


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + ["a▁b"])], "doc_id long, text string, ids string")
    rows = pieces.encode_texts(docs, model=MODEL).collect()
    # The model writes spaces with this sign, so it can't be told from one.
    assert [r.row.text for r in rows if not r.lossless] == ["a▁b"]
    assert pieces.encode_texts(docs.limit(0), model=MODEL).count() == 0
