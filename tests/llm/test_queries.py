"""Check each corpus query against a brute-force reference on edge-case, empty and sample data."""

import zlib

import pyarrow.parquet as pq

from profilecast.llm import queries
from tests.llm import brute_force as expected
from tests.llm.brute_force import sha256
from tests.llm.corpora import read_id_text_pairs
from tests.support.expected import bag


def assert_leading_columns_equal(result_df, schema, expected_rows):
    """Assert that the leading columns of ``result_df`` match ``schema`` and ``expected_rows``."""
    columns = [tuple(column.split()) for column in schema.split(", ")]
    assert result_df.dtypes[: len(columns)] == columns
    assert bag(row[: len(columns)] for row in result_df.collect()) == bag(expected_rows)


def test_substring_dedup(spark, corpus_dir):
    rows = expected.remove_repeated_ngrams(read_id_text_pairs(corpus_dir), 35)
    assert_leading_columns_equal(
        queries.substring_dedup(spark, corpus_dir),
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, n_spans int",
        [(*counts, sha256(text), len(spans)) for *counts, spans, text in rows],
    )


def test_suffix_array_dedup(spark, corpus_dir):
    rows = expected.deduplicate_substrings(read_id_text_pairs(corpus_dir), 50)
    assert_leading_columns_equal(
        queries.suffix_array_dedup(spark, corpus_dir),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [
            (doc_id, n, n - len(deduped), len(spans), sha256(deduped))
            for doc_id, n, spans, deduped in rows
        ],
    )


def test_quality_rules(spark, corpus_dir):
    assert_leading_columns_equal(
        queries.quality_rules(spark, corpus_dir),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean",
        [
            (doc_id, *expected.compute_quality_metrics(text))
            for doc_id, text in read_id_text_pairs(corpus_dir)
        ],
    )


def test_token_id_output(spark, corpus_dir):
    assert_leading_columns_equal(
        queries.token_id_output(spark, corpus_dir),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        expected.compute_token_checksums(read_id_text_pairs(corpus_dir)),
    )


def test_simhash_near_dedup(spark, corpus_dir):
    assert_leading_columns_equal(
        queries.simhash_near_dedup(spark, corpus_dir),
        "doc_id bigint, fingerprint string, component_id bigint",
        expected.find_near_duplicates(read_id_text_pairs(corpus_dir)),
    )


def test_sentencepiece_round_trip(spark, corpus_dir):
    assert_leading_columns_equal(
        queries.sentencepiece_round_trip(spark, corpus_dir),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        expected.compute_sentencepiece_digests(read_id_text_pairs(corpus_dir)),
    )


def test_license_scan(spark, corpus_dir):
    assert_leading_columns_equal(
        queries.license_scan(spark, corpus_dir),
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string",
        [
            (doc_id, *expected.find_license_phrases(text))
            for doc_id, text in read_id_text_pairs(corpus_dir)
        ],
    )


def test_benchmark_decontamination(spark, corpus_dir):
    assert_leading_columns_equal(
        queries.benchmark_decontamination(spark, corpus_dir),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
        expected.measure_contamination(
            read_id_text_pairs(corpus_dir), read_id_text_pairs(corpus_dir, "benchmark")
        ),
    )


def test_language_id_classifies_every_text_containing_letters(spark, corpus_dir):
    check_exprs = "lang_pred != 'und' AS is_known", "score BETWEEN 0 AND 1 AS in_range"
    assert_leading_columns_equal(
        queries.language_id(spark, corpus_dir).selectExpr(
            "doc_id", "held_out", *check_exprs
        ),
        "doc_id bigint, held_out boolean, is_known boolean, in_range boolean",
        [
            (
                doc_id,
                doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1,
                any(map(str.isalpha, text or "")),
                True,
            )
            for doc_id, text in read_id_text_pairs(corpus_dir)
        ],
    )


def test_html_extraction_returns_one_row_per_page(spark, corpus_dir):
    rows = queries.html_extraction(spark, corpus_dir).collect()
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    assert bag(row[:2] for row in rows) == bag(
        (page["page_id"], page["url"]) for page in pages
    )
    assert all(
        row.n_chars == len(row.text) and not row.text.startswith("menu") for row in rows
    )
