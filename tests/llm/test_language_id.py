import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import language_id, queries
from tests.llm.corpora import SYLLABLES, documents, generate_text, read_table


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, generate_text(seed, 200, language))
        for language in SYLLABLES
        for seed in range(5)
    ]
    rows += [(None, "qqq zzz"), ("xx", None), ("yy", "123"), rows[0]]
    return language_id.fit_language_profiles(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_fit_ignores_examples_without_label_or_letters(profiles):
    assert profiles.languages == ("de", "en", "ru")


def test_score_is_cosine_similarity_of_summed_trigram_vectors(profiles):
    text = "Keitver, SCHUNG-ein 42 keitver"
    padded = re.sub("[^a-z]", "\0", f" {text.lower()} ")
    trigrams = Counter(
        padded[i - 1 : i + 2] for i in range(len(padded)) if padded[i] != "\0"
    )
    packed = np.array([ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in trigrams])
    text_vector = language_id.dampen_counts(
        np.array(list(trigrams.values()))
    ) @ language_id.encode_trigrams(packed, 2048)
    german_prototype = profiles.prototypes[0]
    cosine = (
        text_vector
        @ german_prototype
        / np.linalg.norm(text_vector)
        / np.linalg.norm(german_prototype)
    )
    assert profiles.classify(pa.array(["other", text]))[1].as_py() == {
        "language": "de",
        "score": pytest.approx(cosine),
    }


def test_trigram_encoding_is_order_sensitive():
    abc, cba = language_id.encode_trigrams(
        np.array([97 << 42 | 98 << 21 | 99, 99 << 42 | 98 << 21 | 97]), 2048
    ).astype(int)
    assert set(abc) == {-1, 1} and abs(abc @ cba) < 0.1 * 2048


def test_handles_edge_case_texts_and_column_name_collisions(spark, profiles):
    long_text = generate_text(9, 200_000, "ru")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²³ !?"),
        (None, generate_text(7, 8, "de").upper()),
        (5, long_text),
        (5, long_text),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS score", "7 AS value")
    predictions = language_id.identify_languages(docs_df, profiles).collect()
    assert [(row.lang_pred, row.value) for row in predictions] == [
        (lang, 7) for lang in "und und und de ru ru".split()
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and 0.9 < predictions[
        4
    ].score == predictions[5].score <= 1

    unknown_lang_df = documents(
        spark, [(6, "これは別の言語で書かれた文章です")]
    ).selectExpr("*", "'old'", "7")
    filtered_df = language_id.keep_known_languages(
        docs_df.union(unknown_lang_df), profiles
    )
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.drop("text").collect()
    ] == [None, 5, 5]


def test_filter_keeps_short_texts_in_known_languages(spark, profiles):
    known_lang_texts = ["Ly.", "Pf!", "Ж", generate_text(20, 40)]
    unknown_lang_texts = [
        "ეს ტექსტი სხვა ენაზეა დაწერილი და არცერთ ნასწავლ ენას არ ჰგავს",
        "これは別の言語で書かれた文章です" * 5,
    ]
    assert (
        min(profiles.classify(pa.array(known_lang_texts)).field("score").to_pylist())
        < 0.15
    )
    docs_df = documents(
        spark, enumerate([*known_lang_texts, *unknown_lang_texts, None, "", "?"])
    )
    assert [
        row.text
        for row in language_id.keep_known_languages(docs_df, profiles, 0.15).collect()
    ] == known_lang_texts


def test_ties_are_broken_alphabetically(spark):
    identical_profiles = language_id.fit_language_profiles(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    assert identical_profiles.classify(pa.array(["same"]))[0]["language"].as_py() == "a"


def test_handles_empty_training_set_and_empty_input(spark):
    empty_profiles = language_id.fit_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert language_id.identify_languages(
        documents(spark, [(1, "text")]), empty_profiles
    ).first()[2:] == ("und", 0)
    assert (
        language_id.identify_languages(documents(spark, []), empty_profiles).collect()
        == []
    )
    assert language_id.keep_known_languages(
        documents(spark, [(1, "é"), (2, "1")]), empty_profiles
    ).collect() == [(1, "é")]


def test_held_out_accuracy(spark, small_data):
    labels = {row["doc_id"]: row["lang"] for row in read_table(small_data, "documents")}
    predictions = queries.document_languages(spark, small_data).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
