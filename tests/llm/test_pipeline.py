import numpy as np
import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.runtime import checkpoint_and_release
from orderloom.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpora import replace_random_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, position int"
ITEM = generate_text(100, 30)
PASSAGE = generate_text(101, 60)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    texts = {n: generate_text(n, 300, "de" if n % 2 else "en") for n in range(6)} | {
        6: generate_text(6, 30_000)
    }
    texts |= {
        10: None,
        11: "",
        12: "404 !!!",
        20: texts[0],
        21: replace_random_words(texts[1], 1, 2),
    }
    texts |= {
        30: f"{generate_text(30, 99)}.{PASSAGE}",
        31: f"{generate_text(31, 99)}!{PASSAGE}",
        32: PASSAGE,
        40: f"{generate_text(40, 99)} {ITEM}",
    }
    languages = {0: "en", 1: "de", 2: "en", 3: "de"}
    rows = [
        (n, text, languages.get(n), None, None, "extra", 7)
        for n, text in [*texts.items(), (5, texts[5]), (None, texts[4])]
    ]
    docs, remaining = spark.createDataFrame(rows, SCHEMA), dict(texts)

    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [(10, 11, 12), (20, 21), (32,), (40,)]
    ):
        docs = checkpoint_and_release(stage(spark, docs, folder), name)
        remaining = {n: text for n, text in remaining.items() if n not in removed_ids}
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        assert {row.doc_id for row in docs.select("doc_id").dropna().collect()} == set(
            remaining
        ), name

    # The row with a null doc_id is never matched as a duplicate, so its text is unchanged.
    remaining |= {31: f"{generate_text(31, 99)}!", None: texts[4]}
    expected = [
        (n, text, languages.get(n), None, len(text), "extra", 7)
        for n, text in remaining.items()
    ]
    assert_same_rows(docs.collect(), expected)

    chunks = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (list(remaining).index(chunk.doc_id), chunk.start)
    )
    packed = np.frombuffer(b"".join(chunk.ids for chunk in sorted_chunks), "<u4")
    tokenizer = Vocabulary.read(queries.PACKING_TOKENIZER).tokenizer()
    assert packed.tolist() == [
        token
        for text in remaining.values()
        for token in [*tokenizer.encode(text).ids, 1]
    ]


def test_pipeline_handles_empty_corpus(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
