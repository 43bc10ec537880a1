"""Tests for Golay blocking keys and near-duplicate edges between SimHash fingerprints."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from profilecast.llm.golay import GolayDecoder
from profilecast.llm.simhash import fingerprints, find_near_duplicate_edges
from tests.llm import brute_force as expected
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df
from tests.support.expected import bag


def test_words_within_hamming_distance_two_share_a_codeword():
    # The code is linear, so testing one representative of each of its 2,048 cosets is sufficient.
    decoder = GolayDecoder()
    words = np.arange(1 << 11) | 0b1011 << 17

    def compute_keys(values):
        word_index, codeword_index = decoder.nearby_indices(values)
        return word_index << 12 | codeword_index

    assert set(np.bincount(compute_keys(words) >> 12)) == {1, 6}
    for mask_a, mask_b in combinations([0, *(1 << bit for bit in range(23))], 2):
        shared_keys = np.intersect1d(
            compute_keys(words), compute_keys(words ^ mask_a ^ mask_b)
        )
        assert len(np.unique(shared_keys >> 12)) == len(words)


@pytest.mark.parametrize("max_distance", [1, 2])
@pytest.mark.parametrize("crowded_above", [1, 8, 10_000])
def test_near_duplicate_components_match_brute_force(
    spark, max_distance, crowded_above
):
    rng = random.Random(5)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(500):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 3))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    signed_values = np.unique(np.array(values, np.uint64).view(np.int64))
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_values})),
        max_distance,
        crowded_above,
    )
    components = {value: frozenset([value]) for value in signed_values.tolist()}
    for left, right in edges_df.collect():
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    expected_components = expected.find_connected_components(
        signed_values.tolist(), max_distance
    )
    assert set(components.values()) == set(map(frozenset, expected_components))


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 3, 256)


@pytest.mark.parametrize("size", [1, 5])
def test_shingle_size_is_configurable(spark, size):
    rows = fingerprints(create_docs_df(spark, EDGE_CASE_DOCS), size).collect()
    assert bag((row.doc_id, row.fingerprint % 2**64) for row in rows) == bag(
        (doc_id, expected.fingerprint(text, size)) for doc_id, text in EDGE_CASE_DOCS
    )
