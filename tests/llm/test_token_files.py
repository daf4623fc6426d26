import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from eventlens.llm import packing, token_files
from eventlens.llm.encoding import Encoder

ODD = [
    "", "  ", None, "a   b", "a   b", "x \n\n y  ", "'s it's don't", "é Σς AΣ", "a\x1c b\x85 c",
    "!\x1c !", "\tA\r\n B", " ", "123 456", "日本 語　 。", "a\x00b", "<|endoftext|> a <|endoftext|>",
    "word " * 5000, "x" * 20000,
]


def reference(path, texts, end_id):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids + [end_id] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [token_files.byte_tokenizer(), packing.word_tokenizer()])
@pytest.mark.parametrize("cache_size", [5, 1000])
def test_encoding_by_parts_equals_whole_texts(path, cache_size):
    encoder = Encoder(path, cache_size)
    for texts in (ODD, ODD[::-1], []):
        found = [
            ids[a:b].tolist()
            for _, ids, bounds in encoder.encode(pa.array(texts, pa.string()), 7)
            for a, b in zip(bounds, bounds[1:])
        ]
        assert found == reference(path, texts, 7)


def test_documents_come_back_in_order(spark, scratch):
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(ODD * 5)] + [(None, "no id", "x"), (5, "again", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    manifest = token_files.write_tokens(docs, f"{scratch}/tokens", token_files.byte_tokenizer(), 2)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    assert len(found) == len(rows) == sum(s["documents"] for s in manifest["shards"])
    for row, (doc_id, _, _), ids in zip(found, rows, reference(token_files.byte_tokenizer(), [r[1] for r in rows], 2)):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch}/tokens", token_files.byte_tokenizer(), 2)
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
    assert packing.pack(docs, packing.word_tokenizer(), 1).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_of_a_corpus(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    found = token_files.document_tokens(spark, data_dir(scale)).collect()
    ids = reference(token_files.byte_tokenizer(), [d.text for d in docs], 2)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (str(d.doc_id), len(i), crc(i)) for d, i in zip(docs, ids)
    )
    assert max(r.start + r.n_tokens for r in found) == sum(map(len, ids))


def test_differencing_gives_near_equal_groups():
    assert packing.balance(np.array([8, 7, 6, 5, 4]), 2)[1].tolist() == [16, 14]
    lengths = np.random.default_rng(1).integers(1, 512, 2000)
    groups, sums = packing.balance(lengths, 200)
    assert np.bincount(groups, lengths).tolist() == sums.tolist()
    assert sums[0] - sums[-1] < 20
    assert np.bincount(packing.fit(lengths, 600), lengths).max() <= 600


def check_packed(rows, docs, capacity):
    """Every id of every document in one piece, sequences without gaps; returns the share filled."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, ids in docs.items():
        found = sorted(pieces.pop(doc_id), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in found]).tolist() == ids
        assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        assert {r.doc_tokens for r in found} == {len(ids)}
    assert not pieces
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        assert sum(r.length for r in found) <= capacity
    return sum(r.length for r in rows) / (capacity * len(sequences))


def test_packed_sequences(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    ids = dict(enumerate(reference(packing.word_tokenizer(), ODD, 1)))
    check_packed(packing.pack(docs, packing.word_tokenizer(), 1, 64, 16).collect(), ids, 64)


def test_a_packed_corpus_has_little_padding(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    ids = dict(zip((d.doc_id for d in rows), reference(packing.word_tokenizer(), [d.text for d in rows], 1)))
    assert check_packed(packing.pack(docs, packing.word_tokenizer(), 1).collect(), ids, 2048) > 0.98
