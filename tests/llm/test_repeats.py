"""Tests for repeated word windows and maximal byte repeats. All texts are synthetic."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from profilecast.llm.anchors import split_anchored_runs
from profilecast.llm.arrays import Texts
from profilecast.llm.maximal_repeats import (
    RoutingConfig,
    find_repeat_occurrences,
    remove_later_repeats,
)
from profilecast.llm.repeated_windows import (
    remove_repeated_windows,
    compute_rolling_hashes,
)
from profilecast.llm.suffix_array import (
    build_enhanced_suffix_array,
    find_maximal_repeats,
)
from tests.llm import brute_force as expected
from tests.llm.corpora import EDGE_CASE_DOCS, PASSAGE, create_docs_df, generate_prose

byte_texts = strategies.lists(
    strategies.text("ab\0", max_size=24).map(str.encode), max_size=4
)
many_examples = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)

# Thresholds are low enough for small corpora to exercise every routing path.
SMALL_ROUTING_CONFIG = RoutingConfig(
    block_bytes=2000, page_bytes=64, frequent_above=3, hot_above=8
)


def make_texts(values):
    return Texts.of(pa.array(values, pa.binary()))


def generate_overlapping_docs(fragments, count=60):
    """Generate documents that copy substrings from each other, with IDs in random order."""
    rng, texts = random.Random(3), [""]
    for _ in range(count):
        shared_text = rng.choice(texts)[rng.randrange(40) :][: rng.randrange(200)]
        random_parts = [
            "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(2)
        ]
        texts.append(shared_text.join(random_parts))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def to_row_multiset(rows):
    """Return a multiset of rows, converting span lists to hashable tuples."""
    return Counter(
        tuple(tuple(map(tuple, x)) if isinstance(x, list) else x for x in row)
        for row in rows
    )


def test_rolling_hashes_match_direct_polynomial_hashes():
    values = [random.Random(n).getrandbits(64) for n in range(20)]
    expected_hashes = [
        sum(x * 7**j for j, x in enumerate(w)) % 2**64
        for w in expected.sliding_windows(values, 5)
    ]
    assert (
        compute_rolling_hashes(np.array(values, np.uint64), 5, 7).tolist()
        == expected_hashes
    )


@pytest.mark.parametrize("window", [1, 6])
def test_repeated_windows_merge_into_maximal_intervals(spark, window):
    docs = generate_overlapping_docs(["a ", "b\n", "é\t", "A ", "c"])
    result_df = remove_repeated_windows(
        create_docs_df(spark, docs), window, block_bytes=500
    )
    assert to_row_multiset(result_df.collect()) == to_row_multiset(
        expected.remove_repeated_ngrams(docs, window)
    )


@many_examples
@given(byte_texts)
def test_suffix_and_lcp_arrays_match_brute_force(values):
    suffixes = [value[start:] for value in values for start in range(len(value))]
    suffix_array, lcp = build_enhanced_suffix_array(make_texts(values))
    assert [suffixes[position] for position in suffix_array] == sorted(suffixes)
    pairs = expected.sliding_windows(sorted(suffixes), 2)
    assert lcp[1:-1].tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


@many_examples
@given(byte_texts, strategies.integers(1, 4))
def test_maximal_repeats_match_brute_force(values, min_length):
    copy_counts = np.array([1 + (index == 0) for index in range(len(values))])
    repeats = find_maximal_repeats(make_texts(values), copy_counts, min_length)
    actual = defaultdict(set)
    lengths = repeats.per_occurrence(repeats.length)
    for text_index, offset, length in zip(repeats.text, repeats.offset, lengths):
        actual[values[text_index][offset : offset + length]].add((text_index, offset))
    expected_repeats = expected.maximal_repeats(values + values[:1], min_length)
    assert actual == {
        x: {p for p in positions if p[0] < len(values)}
        for x, positions in expected_repeats.items()
    }
    assert len(actual) == len(repeats.length)


@pytest.mark.parametrize("window", [1, 2, 3, 11, 50, 130])
def test_each_window_has_one_content_defined_anchor(window):
    values = [
        (text or "").encode() for _, text in EDGE_CASE_DOCS if len(text or "") < 10_000
    ]
    runs, anchors = split_anchored_runs(make_texts(values), window)
    data = b"".join(values)
    anchor_by_window = {}
    seen_windows = []
    for start, size, anchor in zip(*runs, anchors):
        for offset in range(start, start + size):
            seen_windows.append(data[offset : offset + window])
            assert anchor_by_window.setdefault(seen_windows[-1], anchor) == anchor
    assert seen_windows == [
        x[i : i + window] for x in values for i in range(len(x) - window + 1)
    ]


@pytest.mark.parametrize(
    ("min_bytes", "routing"), [(9, SMALL_ROUTING_CONFIG), (20, RoutingConfig())]
)
def test_removes_later_repeats_regardless_of_routing(spark, min_bytes, routing):
    docs = generate_overlapping_docs(["a", "b", "é", "è", "abc" * 9])
    result_df = remove_later_repeats(
        create_docs_df(spark, docs), min_bytes, routing=routing
    ).drop("text")
    assert to_row_multiset(result_df.collect()) == to_row_multiset(
        expected.deduplicate_substrings(docs, min_bytes)
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    docs = [
        (n, f"{n} {PASSAGE * (n % 3 == 1)} {generate_prose(n, 20)}") for n in range(300)
    ]
    result_df = remove_later_repeats(
        create_docs_df(spark, docs), routing=RoutingConfig(hot_above=80)
    ).drop("text")
    assert to_row_multiset(result_df.collect()) == to_row_multiset(
        expected.deduplicate_substrings(docs, 50)
    )


def test_deduplicates_multi_megabyte_hot_pattern(spark):
    docs = [(1, "ab " * 700_000), (2, "<" + "ab " * 700_000 + ">")]
    result_df = remove_later_repeats(create_docs_df(spark, docs)).selectExpr(
        "doc_id", "length(kept)"
    )
    assert sorted(result_df.collect()) == [(1, 2_100_000), (2, 2)]


def test_repeat_groups_include_all_occurrences(spark):
    long_text = PASSAGE.encode()[:200].decode(errors="ignore")
    short_text = PASSAGE[:70]
    docs = [
        (1, f"<{long_text}>"),
        (2, f"[{long_text}]"),
        (3, f"({short_text}) {{{short_text}}}"),
        (4, None),
    ]
    groups = defaultdict(set)
    for row in find_repeat_occurrences(create_docs_df(spark, docs)).collect():
        groups[row.length, row.n_occurrences, row.first_doc_id].add(
            (row.doc_id, row.start)
        )
    n_bytes = len(short_text.encode())
    assert groups[n_bytes, 4, 1] == {(1, 1), (2, 1), (3, 1), (3, n_bytes + 4)}
    assert all(
        len(occurrences) == n_occurrences
        for (_, n_occurrences, _), occurrences in groups.items()
    )
    doc2_positions = set()
    for (length, *_), occurrences in groups.items():
        doc2_positions |= expected.get_covered_positions(
            (start for doc_id, start in occurrences if doc_id == 2), length
        )
    assert expected.find_contiguous_spans(doc2_positions) == [
        (1, 1 + len(long_text.encode()))
    ]


def test_partial_utf8_characters_are_dropped_from_text(spark):
    docs = [(1, "é" + "x" * 50 + "é"), (2, "<ĩ" + "x" * 50 + "è>")]
    row = remove_later_repeats(create_docs_df(spark, docs)).filter("doc_id = 2").first()
    assert (row.kept, row.text) == (b"<\xc4\xa8>", "<>")


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_later_repeats])
def test_documents_are_scanned_once(spark, odd_corpus, capsys, operator):
    result_df = operator(spark.read.parquet(f"{odd_corpus}/documents.parquet"))
    result_df.collect()
    result_df.explain()
    plan_lines = capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
    assert sum("FileScan" in line for line in plan_lines) == 1
