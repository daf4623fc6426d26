from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from conftest import data_dir
from eventlens.llm.subwords import DropoutEncoder, decode, document_pieces, encode, piece_model

ODD = [
    "", None, " ", "  two  spaces ", "\n", "a\r\nb;\r\n);\r", "▁ as text▁", "日本語 é \U0001f600", "a\x00b", "x" * 3000,
    "word " * 3000, " lead", "it's <s> </s> <unk> <0x0A>",
]


def split(encoder, texts):
    seeds = np.arange(len(texts))
    return [ids[a:b].tolist() for _, ids, bounds in encoder.encode(pa.array(texts, pa.string()), seeds=seeds) for a, b in zip(bounds, bounds[1:])]


def test_without_dropout_it_is_the_models_segmentation(spark):
    model = SentencePieceProcessor(model_file=piece_model())
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()
    texts = [" ".join(d.text.split()) for d in docs] + ["Hello (world): it's 12.5%", "naïve café"]
    assert split(DropoutEncoder(piece_model(), 0.0, 1), texts) == model.encode(texts)


def test_dropout_varies_by_seed_and_place_and_decodes(spark):
    model = SentencePieceProcessor(model_file=piece_model())
    found = [split(DropoutEncoder(piece_model(), 0.3, seed, cache_size=size), ODD) for seed, size in ((1, 9), (1, 999), (2, 999))]
    assert found[0] == found[1] != found[2]
    assert len(found[0][10]) > len(model.encode(ODD[10]))
    ordinary = "several ordinary words " * 20
    assert model.decode(split(DropoutEncoder(piece_model(), 0.3, 5), [ordinary])[0]) == ordinary
    everything = split(DropoutEncoder(piece_model(), 1.0, 1), ["all single"])[0]
    assert model.id_to_piece(everything) == list("▁all▁single")


def test_each_occurrence_of_a_word_varies_by_itself():
    model = SentencePieceProcessor(model_file=piece_model())
    (ids,) = split(DropoutEncoder(piece_model(), 0.1, 0), [" ordinary" * 5000])
    found = Counter(" ".join(model.id_to_piece(ids)).replace(" ▁", "\n▁").split("\n"))
    assert len(found) > 20
    assert found.most_common(1)[0][0] == "▁ordinary"


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.9])
def test_round_trip(spark, dropout):
    docs = spark.createDataFrame([*enumerate(ODD), (None, "no id"), (3, ODD[3])], "doc_id long, text string").selectExpr("*", "1 AS ids")
    rows = decode(encode(docs, piece_model(), dropout), piece_model()).collect()
    assert len(rows) == len(ODD) + 2
    assert all(r.decoded == (r.text or "") for r in rows)
    assert decode(encode(docs.limit(0), piece_model()), piece_model()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pieces_of_a_corpus(spark, scale):
    found = document_pieces(spark, data_dir(scale))
    assert found.where("NOT lossless").count() == 0 < found.count()
