"""Exact round trips of token shards, and queries on the wavelet matrix."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketfold.llm import text_arrays as ta
from marketfold.llm.wavelet import SHARD_SCHEMA, TokenShards, WaveletMatrix, WordIds, matrix_of, read_documents, write_shards


@pytest.mark.parametrize("size", [0, 1, 511, 512, 3000])
def test_queries_agree_with_the_tokens(size):
    tokens = np.random.default_rng(size).zipf(1.3, size).astype(np.uint32) % 1000
    matrix = WaveletMatrix.build(tokens, 10)
    assert (matrix.tokens() == tokens).all()
    assert all(matrix.access(i) == tokens[i] for i in range(0, size, 37))
    for token in (0, 1, 2, 7, 999):
        assert matrix.positions(token) == np.flatnonzero(tokens == token).tolist()
        assert matrix.count(token, size // 3, size // 2) == (tokens[size // 3:size // 2] == token).sum()


def test_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "Don't STOP\tnow\x0bÉté é x\x85y\x1cz", "<|endoftext|> a<|startoftext|>b", "İstanbul ΑΣ ΑΣ. 東京1234 🙂",
             "long " * 3000, "a " * 5, "word",
             "it's.'s x×, é, ÷! (né)–… «q».'re 1,5.a =\u0338 x<\u0338 e\u0301, \x01 a\x01.b A.B,C'S"]
    rows = [(i * 3 % 13, t, "x") for i, t in enumerate(texts)] + [(None, "null id", None), (50, "twice", None), (50, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_shards(docs, str(tmp_path / "shards"), TokenShards(path, shard_tokens=2000, known_words=6))
    found = sorted(map(tuple, read_documents(spark, str(tmp_path / "shards")).collect()), key=lambda r: r[1])
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    shards = spark.read.schema(SHARD_SCHEMA).parquet(str(tmp_path / "shards")).collect()
    assert sum(matrix_of(s.asDict()).count(2) for s in shards) == len(rows)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_shards(docs, str(tmp_path / "none"), TokenShards(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert read_documents(spark, str(tmp_path / "none")).count() == 0


def test_combining_marks_and_capitals_of_any_script():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, rnd = Tokenizer.from_file(path), random.Random(5)
    signs = ["J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a", "j\u030c", "\u01f0", "ΟΔΟΣ", "İ", "É", "e\u0301", "E\u0301", "ß", "ẞ", "Mill", " ", "'s", "7", "."]
    for _ in range(60):
        texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 12))) for _ in range(8)]
        encoder = WordIds(path, 1000)
        for _, _, data, offsets in ta.text_blocks(pa.array(texts)):
            ids, cuts = encoder.encode(data, offsets)
            assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
