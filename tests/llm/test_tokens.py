"""Tests for chunked tokenization and wavelet matrix token storage. All texts are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor

from profilecast.llm.byte_bpe import ByteBpeEncoder
from profilecast.llm.corpus import get_tokenizer_path
from profilecast.llm.sentence_pieces import SentencePieceTokenizer
from profilecast.llm.token_shards import TokenShards
from profilecast.llm.wavelet import WaveletMatrix
from tests.llm import brute_force as expected
from tests.llm.corpora import create_docs_df, generate_prose

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]


def generate_adversarial_docs(count=3000):
    rng = random.Random(8)
    fragments = (
        [" "] * 20
        + ["\n"] * 8
        + WHITESPACE_CHARS
        + ["the", "a", "é", "1", "'s", "'", ".", "▁", "▁"] * 2
    )
    fragments += ["😀", "\0", "᠎", "​", "<|endoftext|>", "<s>", "�", " " * 17, "漢"]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(count)
    ]


@pytest.mark.parametrize(
    ("size", "largest"), [(1, 0), (64, 3), (129, 255), (1000, 70_000)]
)
def test_wavelet_matrix_queries_match_plain_array(size, largest):
    ids = np.random.default_rng(size).choice(
        [0, largest // 3, largest // 2, largest], size
    )
    matrix = WaveletMatrix(WaveletMatrix.encode(ids), size)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in {*ids.tolist(), 2, -1, 1 << 20}:
        assert matrix.rank(token, np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_token_shards_support_read_count_and_search(spark, tmp_path):
    docs = [(n * 7 % 40, generate_prose(n, n * 5)) for n in range(40)]
    encode = ByteBpeEncoder(spark, get_tokenizer_path("byte_bpe_50k.json")).encode
    TokenShards.write(
        create_docs_df(spark, docs), str(tmp_path), encode, end_id=0, shard_bytes=2000
    )
    assert len(list(Path(tmp_path, "shards").glob("*.zstd.parquet"))) > 8
    with pytest.raises(AnalysisException):
        TokenShards.write(create_docs_df(spark, []), str(tmp_path), encode, end_id=0)

    shards = TokenShards(spark, str(tmp_path))
    expected_ids = dict(expected.encode_byte_bpe(docs))
    stream = [
        (token, doc_id, i)
        for doc_id, ids in expected_ids.items()
        for i, token in enumerate(ids)
    ]
    doc_rows = shards.documents().collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in doc_rows
    } == expected_ids
    token_rows = sorted(shards.tokens(700, 2900).collect())
    assert token_rows == [
        (position, stream[position][0]) for position in range(700, 2900)
    ]
    token = stream[700][0]
    occurrences = [
        (i, doc_id, offset)
        for i, (candidate, doc_id, offset) in enumerate(stream)
        if candidate == token
    ]
    assert sorted(shards.occurrences(token).collect()) == occurrences
    assert sorted(shards.counts([0, token, 99_999]).collect()) == [
        (0, 40, 40),
        (token, len(occurrences), len({doc_id for _, doc_id, _ in occurrences})),
        (99_999, 0, 0),
    ]


def test_token_positions_are_contiguous_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = generate_adversarial_docs(200)
    encode = ByteBpeEncoder(spark, get_tokenizer_path("byte_bpe_50k.json")).encode
    stored_df = TokenShards.write(
        create_docs_df(spark, docs), str(tmp_path), encode, end_id=0
    ).documents()
    assert spark.read.parquet(str(tmp_path / "parts")).count() > 1
    checksums_df = stored_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)")
    assert sorted(checksums_df.collect()) == list(
        expected.compute_token_checksums(docs)
    )


@pytest.mark.parametrize("memory_bytes", [20_000, 1 << 20])
def test_chunked_byte_bpe_matches_reference_tokenizer(spark, memory_bytes):
    docs = generate_adversarial_docs()
    tokenizer = ByteBpeEncoder(
        spark, get_tokenizer_path("byte_bpe_50k.json"), memory_bytes
    )
    texts = pa.array([text for _, text in docs])
    encoded = [
        ids for i in range(0, 3000, 100) for ids in tokenizer.encode(texts[i : i + 100])
    ]
    assert [[*ids.as_py(), 0] for ids in encoded] == [
        ids for _, ids in expected.encode_byte_bpe(docs)
    ]


def test_rejects_tokenizer_that_does_not_support_chunking(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeEncoder(spark, get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("max_bytes", [0, 1000, 1 << 20])
def test_sentencepiece_matches_reference_for_any_chunk_table_size(spark, max_bytes):
    path = get_tokenizer_path("piece_bpe_32k.model")
    docs = generate_adversarial_docs()
    tokenizer = SentencePieceTokenizer.load(path)
    reference = SentencePieceProcessor(model_file=path)
    table = tokenizer.chunk_table(create_docs_df(spark, docs, 8), max_bytes)
    assert min(max_bytes, 1) <= len(table) == len(table["chunk"].unique())
    assert not len(table) or table.nbytes <= max_bytes
    encoded_df = tokenizer.encode(create_docs_df(spark, docs, 8), table_bytes=max_bytes)
    assert dict(encoded_df.collect()) == {n: reference.encode(text) for n, text in docs}


def test_sentencepiece_encode_decode_round_trip(spark):
    tokenizer = SentencePieceTokenizer.load(get_tokenizer_path("piece_bpe_32k.model"))
    docs = [(n, text) for n, text in generate_adversarial_docs(500) if "▁" not in text]
    encoded_df = tokenizer.encode(create_docs_df(spark, docs)).union(
        spark.sql("SELECT -1L, NULL")
    )
    assert sorted(tokenizer.decode(encoded_df).collect()) == [(-1, ""), *docs]
