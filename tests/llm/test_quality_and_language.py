"""Tests for quality rules and language identification. Inline texts are synthetic."""

import re
from collections import Counter

import pytest

from profilecast.llm import language, queries
from profilecast.llm.corpus import read_table
from profilecast.llm.quality import QualityRule, evaluate_quality
from profilecast.llm.stages import drop_low_quality
from tests.llm.corpora import create_docs_df, generate_prose


def test_each_quality_rule_flags_its_violation(spark):
    clean_text = generate_prose(1, 120)
    lines = clean_text.split("\n")
    cases = {
        clean_text: [],
        generate_prose(1, 50): [],
        generate_prose(1, 49): ["too_short"],
        None: ["too_short"],
        f"{clean_text} {' '.join(lines[:2])}": [],
        f"{clean_text} {' '.join(lines[:4])}": ["repetitive"],
        f"{clean_text} {'x' * 5000}": ["word_length"],
        clean_text + "#" * 12: [],
        clean_text + "#" * 13: ["symbols"],
        re.sub(" (the|of|and) ", " ", clean_text): ["stop_words"],
        clean_text + "\nAgain" * 11: ["duplicate_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}.. \r" for line in lines): ["cut_off_lines"],
    }
    rows = evaluate_quality(create_docs_df(spark, list(enumerate(cases)))).collect()
    assert {row.text: row.failed_rules for row in rows} == cases
    assert all(row.kept == (not row.failed_rules) for row in rows)


def test_rules_and_stop_words_are_configurable(spark):
    rules = [QualityRule("chatty", "n_stop_words", per="n_lines", at_most=1)]
    result_df = evaluate_quality(
        create_docs_df(spark, [(1, "Ja JA"), (2, "ja\nthe"), (3, "")]), rules, ["ja"]
    )
    assert dict(result_df.select("doc_id", "kept").collect()) == {
        1: False,
        2: True,
        3: True,
    }


def test_quality_filter_computes_metrics_once_in_jvm(spark, odd_corpus, capsys):
    drop_low_quality(spark, read_table(spark, odd_corpus), odd_corpus).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("xxhash64") == 1


def test_quality_results_match_sample_labels(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir).filter("n_words >= 50")
    labelled_df = result_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, sample_dir), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def get_top_ngrams(text, top_k):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        x[i : i + n] for x in padded for n in (1, 2, 3) for i in range(len(x) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def test_predictions_minimize_out_of_place_distance(spark):
    train_rows = [
        ("x", generate_prose(1, 12_000)),
        ("x", "Ça 9 𐐀 va"),
        ("y", "the other one"),
        ("y", None),
    ]
    train_rows += [("z", "the other one"), (None, "unlabelled"), ("digits", "123")]
    profiles = language.train_language_profiles(
        spark.createDataFrame(train_rows, ["lang", "text"]), 60
    )
    assert profiles.languages == ("x", "y", "z")
    expected_profiles = {
        "x": get_top_ngrams(f"{train_rows[0][1]} {train_rows[1][1]}", 60)
    }
    expected_profiles["y"] = get_top_ngrams("the other one", 60)

    docs = list(
        enumerate([generate_prose(2, 15_000), "another THEME", "漢字", "4 2", None])
    )
    rows = sorted(
        language.identify_languages(create_docs_df(spark, docs), profiles, 25).collect()
    )
    for (_, text), row in zip(docs[:3], rows):
        ngrams = get_top_ngrams(text, 25)
        distance, lang = min(
            (
                sum(
                    abs(ranks.index(x) - i) if x in ranks else 60
                    for i, x in enumerate(ngrams)
                ),
                lang,
            )
            for lang, ranks in expected_profiles.items()
        )
        assert row[1:] == (lang, pytest.approx(1 - distance / (60 * len(ngrams))))
    assert [row[1:] for row in rows[3:]] == [("und", 0)] * 2


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        language.train_language_profiles(
            spark.range(4).selectExpr("id AS lang", "'a' AS text"), 9, 3
        )
