"""Check each corpus pipeline stage against a brute-force reference run on the same input."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from profilecast.llm import stages
from profilecast.llm.corpus import read_table
from tests.llm import brute_force as expected
from tests.llm.corpora import read_id_text_pairs
from tests.support.expected import bag


def to_id_text_pairs(rows):
    return [(row["doc_id"], row["text"]) for row in rows]


def to_row_multiset(rows):
    return bag(row.values() for row in rows)


def check_quality(input_rows, output_rows, data_dir):
    assert to_row_multiset(output_rows) <= to_row_multiset(input_rows)
    assert not any(
        expected.compute_quality_metrics(row["text"])[-1] for row in output_rows
    )
    assert len(output_rows) >= 0.55 * len(input_rows)


def check_near_duplicates(input_rows, output_rows, data_dir):
    input_hashes = [
        (doc_id, expected.fingerprint(text))
        for doc_id, text in to_id_text_pairs(input_rows)
    ]
    groups = expected.find_connected_components([value for _, value in input_hashes], 2)
    output_hashes = [
        (doc_id, expected.fingerprint(text))
        for doc_id, text in to_id_text_pairs(output_rows)
    ]
    for group in groups:
        min_id = min(
            (doc_id for doc_id, x in input_hashes if x in group), key=expected.id_order
        )
        assert [doc_id for doc_id, x in output_hashes if x in group] == [min_id]
    assert to_row_multiset(output_rows) <= to_row_multiset(input_rows)


def check_repeats(input_rows, output_rows, data_dir):
    input_rows = sorted(input_rows, key=lambda row: expected.id_order(row["doc_id"]))
    expected_rows = []
    for row, (*_, spans, _) in zip(
        input_rows, expected.deduplicate_substrings(to_id_text_pairs(input_rows), 50)
    ):
        data = bytearray((row["text"] or "").encode())
        for start, end in spans:
            data[start:end] = b"\xff" * (end - start)
        text = data.decode(errors="ignore")
        expected_rows.append(
            row | {"text": text, "n_chars": len(text)} if spans else row
        )
    assert to_row_multiset(output_rows) == to_row_multiset(expected_rows)


def check_contamination(input_rows, output_rows, data_dir):
    metrics = expected.measure_contamination(
        to_id_text_pairs(input_rows), read_id_text_pairs(data_dir, "benchmark")
    )
    contaminated_ids = {doc_id for doc_id, *_, contaminated in metrics if contaminated}
    assert to_row_multiset(output_rows) == to_row_multiset(
        row for row in input_rows if row["doc_id"] not in contaminated_ids
    )


def check_tokens(input_rows, output_rows, data_dir):
    digests = expected.compute_sentencepiece_digests(to_id_text_pairs(input_rows))
    assert bag(list(row.values())[:4] for row in output_rows) == bag(digests)
    assert all(len(row["ids"]) == row["n_tokens"] for row in output_rows)


STAGE_CHECKS = {
    stages.drop_low_quality: check_quality,
    stages.drop_near_duplicates: check_near_duplicates,
    stages.cut_repeated_passages: check_repeats,
    stages.drop_contaminated: check_contamination,
    stages.tokenize: check_tokens,
}


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    assert [stage for _, stage in corpus_pipeline.STAGES] == list(STAGE_CHECKS)
    input_rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    for name, stage in corpus_pipeline.STAGES:
        output_rows = pq.read_table(tmp_path / name).to_pylist()
        STAGE_CHECKS[stage](input_rows, output_rows, corpus_dir)
        input_rows = output_rows
    assert result_df.count() == len(input_rows)


@pytest.mark.parametrize("stage", list(STAGE_CHECKS)[:-1])
def test_each_stage_handles_edge_cases_in_isolation(spark, odd_corpus, stage):
    docs_df = read_table(spark, odd_corpus)
    result_df = stage(spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    STAGE_CHECKS[stage](
        docs_df.toArrow().to_pylist(), result_df.toArrow().to_pylist(), odd_corpus
    )
