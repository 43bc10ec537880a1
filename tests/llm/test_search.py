"""Tests for the containment join and the positional index. All texts are synthetic."""

import random

import pytest

from profilecast.llm.decontamination import find_contamination
from profilecast.llm.licenses import scan_licenses
from profilecast.llm.positional_index import PositionalIndex
from tests.llm.brute_force import terms
from tests.llm.corpora import create_docs_df
from tests.support.expected import bag


def generate_random_words(rng, letters, max_words):
    weights = range(1, len(letters) + 1)
    return " ".join(rng.choices(letters, weights, k=rng.randint(1, max_words)))


@pytest.mark.parametrize("percent", [40, 70, 100])
def test_finds_all_sentences_meeting_containment_threshold(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{n}", generate_random_words(rng, "abcdefghijklmn", 14)) for n in range(12)
    ]
    sentences_by_doc = [
        [generate_random_words(rng, "zyabcdefghijklmn", 25) for _ in range(8)]
        for _ in range(30)
    ]
    expected = []
    for doc_id, sentences in enumerate(sentences_by_doc):
        for sentence_index, sentence in enumerate(sentences):
            for label, template in templates:
                template_terms = set(terms(template))
                overlap = len(template_terms & set(terms(sentence)))
                if 100 * overlap >= percent * len(template_terms):
                    word_offset = len(terms(" ".join(sentences[:sentence_index])))
                    expected.append(
                        (doc_id, word_offset, label, overlap / len(template_terms))
                    )
    docs = [
        (n, [". ", "!\n", "\r\n\r\n"][n % 3].join(doc_sentences))
        for n, doc_sentences in enumerate(sentences_by_doc)
    ]
    result_df = scan_licenses(create_docs_df(spark, docs), templates, percent / 100)
    assert bag(result_df.selectExpr("doc_id", "inline(matches)").collect()) == bag(
        expected
    )


def test_labels_common_license_notices(spark):
    cases = {
        "Intro. Released under the MIT License.": ["mit"],
        "# Licensed under the Apache\n# License, Version 2.0 (the License)": [
            "apache-2.0"
        ],
        "Permission is granted, free of charge, to any person obtaining a copy\nof this "
        "software and associated documentation files": ["mit"],
        "It is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "ALL RIGHTS\nreserved. Licensed under CC BY-NC 4.0.": [
            "cc-by",
            "cc-by-nc",
            "reserved",
        ],
        "Komm mit. He was released under the license.": [],
        None: [],
    }
    rows = (
        scan_licenses(create_docs_df(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == list(cases.values())


def find_shortest_matches(words, phrase, slop):
    for start in range(len(words)):
        end = start
        for term in phrase:
            end = words.index(term, end) + 1 if term in words[end:] else len(words) + 99
        if phrase and words[start] == phrase[0] and end - start <= len(phrase) + slop:
            yield start, end


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_phrase_search_finds_all_matches_within_slop(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [(n, generate_random_words(rng, "abcdeF", 40)) for n in range(60)] + [
        (60, None),
        (61, ""),
    ]
    phrases = {generate_random_words(rng, "abcdef", 6) for _ in range(60)}
    phrases |= {"a unseen", "E, f!", "", None}
    index = PositionalIndex.build(
        create_docs_df(spark, docs), str(tmp_path / "index"), segment_bytes=600
    )
    matches_df = index.search(
        spark.createDataFrame([(x,) for x in phrases] * 2, "phrase string"), slop
    )
    assert bag(matches_df.drop("segment", "row").collect()) == bag(
        (phrase, doc_id, *match)
        for doc_id, text in docs
        for phrase in phrases
        for match in find_shortest_matches(terms(text), terms(phrase), slop)
    )


def test_stored_index_detects_contamination_from_reworded_item(spark, tmp_path):
    texts = [
        "So, what is the real capital of France?",
        "What is the capital",
        "of France",
    ]
    docs = list(enumerate(texts, start=1))
    PositionalIndex.build(
        create_docs_df(spark, docs, 1).sortWithinPartitions("doc_id"),
        str(tmp_path / "i"),
    )
    items_df = spark.sql(
        "SELECT 'q' AS item_id, 'what is the capital of france' AS text"
    )
    result_df = find_contamination(
        PositionalIndex(spark, str(tmp_path / "i")), items_df, slop=1
    )
    assert sorted(result_df.collect()) == [
        (1, 8, 7, ["q"]),
        (2, 4, 0, []),
        (3, 2, 0, []),
    ]
