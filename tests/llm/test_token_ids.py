"""Packed token ids: exact round trips and the same ids as encoding texts whole."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from subscription_warehouse.llm.token_ids import (
    CachedEncoder,
    id_bits,
    pack_ids,
    read_token_ids,
    unpack_ids,
    write_token_ids,
)
from subscription_warehouse.session import work_location


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _texts():
    rnd = random.Random(8)
    pieces = ["the", "The", " ", " ", " ", "\n", "  ", "\t", "\r\n", "don't", "é", "漢字", "🙂", "12", "3.5", "--", "'s", " ",
              "\x1c", " ", "<|endoftext|>", "\x00"]
    return (["", None, " ", "\n", "a", " a", "a ", "\n\na", "word\n", "a\nb", "a \nb", "x" * 5000]
            + ["".join(rnd.choices(pieces, k=rnd.randint(1, 12))) for _ in range(1500)]
            + [" ".join(rnd.choices(["of", "thin\nThe", "1.", "it's", "über"], k=30)) for _ in range(20)])


def _whole(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_cached_words_give_the_ids_of_whole_texts(tokenizer_file):
    texts = _texts()
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = CachedEncoder(file.read(), 2, cached_words=50)
    got = []
    for i in range(0, len(texts), 9):
        ids, lengths = encoder.encode(pa.array(texts[i:i + 9], pa.string()))
        got += [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert got == _whole(tokenizer_file, texts)
    assert [a.tolist() for a in encoder.encode(pa.array([], pa.string()))] == [[], []]


def test_packing_and_random_access():
    rng = np.random.default_rng(0)
    for vocabulary in (2, 3, 50257, 65536, 65537, 2**31):
        bits = id_bits(vocabulary)
        ids = np.r_[rng.integers(0, vocabulary, 1001), vocabulary - 1, 0].astype(np.uint32)
        packed = pack_ids(ids, bits)
        assert len(packed) == -(-len(ids) * bits // 8)
        assert (unpack_ids(packed, bits, len(ids)) == ids).all()
        assert (unpack_ids(packed, bits, 77, 123) == ids[123:200]).all()
    assert unpack_ids(b"", 16, 0).tolist() == []


def test_ids_are_moved_as_whole_words(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = CachedEncoder(file.read(), 2)
    texts = pa.array([" ".join(["some ordinary words that every text repeats"] * 500)] * 50)
    encoder.encode(texts)
    tracemalloc.start()
    try:
        ids, _ = encoder.encode(texts)
        gathered = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        packed = pack_ids(ids, 16)
        spread = tracemalloc.get_traced_memory()[1] - held
    finally:
        tracemalloc.stop()
    # No list of positions for every id, and no byte for every bit.
    assert gathered < 4 * ids.nbytes and spread < 3 * len(packed)


def test_many_new_words_are_encoded_in_small_pieces(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = CachedEncoder(file.read(), 2)
    sizes, whole = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: sizes.append(len(text)) or whole(text))
    text = " ".join(f"w{i}" for i in range(50_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert max(sizes) < len(text) / 4
    assert ids.tolist() == _whole(tokenizer_file, [text])[0]


def test_files_hold_all_documents_in_order(spark, tokenizer_file):
    texts = _texts()[:400]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "again"), (3, "again")]
    location = work_location(spark, "token-ids-test")
    write_token_ids(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), tokenizer_file, location,
                    block_tokens=300)
    got = sorted(read_token_ids(spark, location).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    found = sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    expected = _whole(tokenizer_file, [t for _, t in rows])
    assert found == sorted((-1 if i is None else i, e) for (i, _), e in zip(rows, expected))


def test_pipeline_keeps_the_training_order(spark, tokenizer_file):
    order = [(i * 37 % 101) // 2 for i in range(100)]
    location = work_location(spark, "token-order-test")
    (spark.createDataFrame(list(enumerate(order)), "place int, doc_id long").withColumn("text", F.lit("some words"))
     .repartitionByRange(4, "place").sortWithinPartitions("place").drop("place").write.parquet(location))
    got = corpus_pipeline.write_tokens(spark, spark.read.parquet(location), "").orderBy("start").collect()
    assert [r.doc_id for r in got] == order


def test_no_rows(spark, tokenizer_file):
    location = work_location(spark, "token-ids-test")
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, location)
    assert read_token_ids(spark, location).count() == 0
