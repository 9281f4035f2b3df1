import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from orderloom.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table

FRAGMENTS = [
    *" \n\t\r  \x85\x1c'.,!<|>s1é́漢",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library_count(vocabulary):
    tokenizer = vocabulary.tokenizer()
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary, find_single_token_strings(vocabulary))


@settings(max_examples=500, deadline=None)
@given(TRICKY_TEXTS)
def test_token_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_count, texts)
    )


def test_single_token_strings_exclude_entries_unreachable_by_merges(
    vocabulary, tmp_path
):
    config = json.loads(vocabulary.definition)
    config["added_tokens"] = []
    config["model"] |= {"vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}}
    config["model"] |= {"merges": [["a", "b"], ["b", "c"], ["a", "bc"]]}
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    tiny_vocab = Vocabulary.read("tiny.json", str(tmp_path))
    assert find_single_token_strings(tiny_vocab) == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tiny_vocab, find_single_token_strings(tiny_vocab))(
        pa.array(["abc", "bc"])
    ).to_pylist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        find_single_token_strings(Vocabulary.read(queries.PACKING_TOKENIZER))


def test_count_tokens_handles_edge_cases_and_flags_rows_over_limit(
    spark, vocabulary, library_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        " the" * 5,
        " the" * 6,
        " the" * 6,
        generate_text(1, 160_000),
    ]
    docs = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'x' AS n_tokens", "3 AS value"
    )
    counts_df = count_tokens(docs, vocabulary, limit=5).select(
        "n_bytes", "n_tokens", "over_limit", "value"
    )
    expected = [
        (len((text or "").encode()), n_tokens := library_count(text), n_tokens > 5, 3)
        for text in texts
    ]
    assert counts_df.collect() == expected
    assert count_tokens(documents(spark, []), vocabulary, limit=5).collect() == []


def test_query_matches_reference_tokenizer(spark, small_data, library_count):
    expected = {
        row["doc_id"]: library_count(row["text"])
        for row in read_table(small_data, "documents")
    }
    assert (
        dict(
            queries.document_token_counts(spark, small_data)
            .select("doc_id", "n_tokens")
            .collect()
        )
        == expected
    )


def test_trailing_whitespace_token_count_is_independent_of_next_text(
    counter, library_count
):
    texts = ["\n\n", "'", "a\n\n", "", "b"]
    assert counter(pa.array(texts)).to_pylist() == list(map(library_count, texts))
