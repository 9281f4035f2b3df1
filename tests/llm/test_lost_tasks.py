"""Test that operators that shuffle return the same result after task retries and with reordered input."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from orderloom.llm.near_dedup import NearDuplicateDetector
from orderloom.llm.packing import pack_documents
from orderloom.llm.queries import PACKING_TOKENIZER
from orderloom.llm.substring_dedup import RepeatedPassageDetector
from orderloom.llm.vocabulary import Vocabulary
from tests.llm.corpora import documents, replace_random_words, generate_text

OPERATORS = {
    "near_dedup": NearDuplicateDetector().classes,
    "substring_dedup": RepeatedPassageDetector().find,
    "packing": lambda docs_df: pack_documents(
        docs_df, Vocabulary.read(PACKING_TOKENIZER), end_id=1
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_when_python_tasks_fail_after_last_row(
    spark, monkeypatch, tmp_path, name
):
    rows = [
        (
            doc_id,
            replace_random_words(generate_text(doc_id % 7, 200), doc_id, doc_id % 3),
        )
        for doc_id in range(80)
    ]
    expected = sorted(OPERATORS[name](documents(spark, rows)).collect())
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise OSError("The executor is gone.")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert (
        sorted(
            OPERATORS[name](documents(spark, reversed(rows)).repartition(2)).collect()
        )
        == expected
    )
    assert (tmp_path / "died").exists()
