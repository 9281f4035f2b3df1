"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import re

import pytest

from orderloom.llm import decontamination, queries
from orderloom.llm.decontamination import Decontaminator
from orderloom.operators.joins import lookup_join
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the old mill and {b} walks {m} {unit} to the river. "
    "How much further than {c} does {d} walk, if {p} keeps to the path?"
)
ORIGINAL_VALUES = {
    "a": "Maria",
    "b": "Tom",
    "c": "Tom",
    "d": "Maria",
    "n": "12",
    "m": "7",
    "unit": "miles",
    "p": "she",
}
VARIANT_VALUES = {
    "a": "Olu",
    "b": "Priya",
    "c": "Priya",
    "d": "Olu",
    "n": "1,200.5",
    "m": "three",
    "unit": "km",
    "p": "he",
}
PASSAGE = generate_text(1, 60)


def benchmark(spark, extra_items=()):
    items = [
        (1, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)),
        (2, PASSAGE),
        (3, "name the tallest tree on earth"),
        (4, "why not"),
    ]
    return spark.createDataFrame([*items, *extra_items], "item_id long, text string")


@pytest.mark.parametrize("stock_uses", [0, Decontaminator.stock_uses])
def test_flags_verbatim_and_templated_matches(spark, stock_uses):
    cases = {
        "as it stands": (QUESTION_TEMPLATE.format(**ORIGINAL_VALUES), 1, True),
        "shouted and rewrapped": (
            QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).upper().replace(" ", "!!\n"),
            1,
            True,
        ),
        "other names, numbers and units": (
            QUESTION_TEMPLATE.format(**VARIANT_VALUES),
            1,
            False,
        ),
        "one name replaced by two": (
            QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"d": "Sam"}),
            None,
            False,
        ),
        "two names replaced by one": (
            QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"b": "Olu", "c": "Olu"}),
            None,
            False,
        ),
        "thirteen words": (" ".join(PASSAGE.split()[20:33]), 2, True),
        "twelve words": (" ".join(PASSAGE.split()[20:32]), None, False),
        "a whole short item": ("“Name the tallest tree on Earth”", 3, True),
        "most of a short item": ("name the tallest tree on", None, False),
        "an item too short to tell": ("why not", None, False),
    }
    rows = [
        (n, f"{generate_text(n + 10, 30)} {text} {generate_text(n + 50, 30)}")
        for n, (text, *_) in enumerate(cases.values())
    ]
    flagged_rows = sorted(
        Decontaminator(stock_uses=stock_uses)
        .flag(documents(spark, rows), benchmark(spark))
        .collect()
    )
    actual = {
        name: (row.contaminated, row.item_id, row.verbatim)
        for name, row in zip(cases, flagged_rows)
    }
    assert actual == {
        name: (item_id is not None, item_id, verbatim)
        for name, (_, item_id, verbatim) in cases.items()
    }


@pytest.mark.parametrize("stock_uses", [0, Decontaminator.stock_uses])
def test_slot_heavy_items_match_with_substituted_values(spark, stock_uses):
    run_template = "Tom ran {} km in {} minutes on Monday and {} {} in {} minutes on Friday. How far did he run?"
    relay_template = (
        "Ann ran {} km, Bob swam {} m, Cy rode {} miles, Di rowed {} yards."
    )
    scores_template = "Given {} find the median of these scores after {} of the worst ones are struck out."
    items = [
        run_template.format(5, 20, 7, "km", 35),
        relay_template.format(1, 2, 3, 4),
        scores_template.format("1 2 3 4 5 5 6 7 8 9", "two"),
    ]
    cases = {
        "other numbers": (run_template.format(8, 31, 9, "km", 44), 0, 22),
        "one unit replaced by two": (
            run_template.format(8, 31, 9, "miles", 44),
            None,
            0,
        ),
        "every window mostly slots": (relay_template.format(5, 6, 7, 8), 1, 16),
        "the same slots among other words": (
            relay_template.format(5, 6, 7, 8).replace(" r", " b"),
            None,
            0,
        ),
        "a list with the same repeat": (
            scores_template.format("11 12 13 14 15 15 16 17 18 19", "three"),
            2,
            26,
        ),
        "a list without the repeat": (
            scores_template.format("11 12 13 14 15 16 17 18 19 20", "three"),
            2,
            19,
        ),
    }
    rows = [
        (n, f"{generate_text(n + 10, 30)} {text} {generate_text(n + 50, 30)}")
        for n, (text, *_) in enumerate(cases.values())
    ]
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    flagged_rows = sorted(
        Decontaminator(stock_uses=stock_uses)
        .flag(documents(spark, rows), items)
        .collect()
    )
    actual = {
        name: (row.item_id, row.matched_words, row.verbatim)
        for name, row in zip(cases, flagged_rows)
    }
    assert actual == {
        name: (item_id, matched_words, False)
        for name, (_, item_id, matched_words) in cases.items()
    }


def test_number_sequences_produce_no_candidate_pairs_for_clean_documents(
    spark, monkeypatch
):
    numbers = " ".join(map(str, range(20)))
    pair_counts = []

    def spy_lookup_join(*args):
        joined_df = lookup_join(*args)
        if {"row", "item"} <= set(joined_df.columns):
            pair_counts.append(joined_df.filter("item.id >= 10").count())
        return joined_df

    monkeypatch.setattr(decontamination, "lookup_join", spy_lookup_join)
    docs_df = documents(
        spark, [(1, " ".join([*PASSAGE.split()[:8], *map(str, range(100, 200))]))]
    )
    items_df = benchmark(
        spark, [(n, f"{generate_text(n, 10)} {numbers}") for n in range(10, 30)]
    )
    assert Decontaminator().leaks(docs_df, items_df).isEmpty()
    assert pair_counts and not any(pair_counts)


def test_handles_edge_case_rows_and_column_name_collisions(spark, as_if_large):
    words = PASSAGE.split()
    numbers = " ".join(map(str, range(100, 130)))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(words[:12])),
        (21, " ".join(words[12:24])),
        (22, numbers),
        (30, "clean"),
    ]
    leaked_rows = [
        (30, PASSAGE),
        (None, PASSAGE),
        (31, f"{PASSAGE} " * 40),
        *[(32, f"{generate_text(2, 160_000)} {PASSAGE}")] * 2,
    ]
    docs_df = documents(spark, clean_rows + leaked_rows).selectExpr(
        "*", "'x' AS contaminated", "1 AS row", "2 AS doc"
    )
    items_df = benchmark(
        spark,
        [
            (5, None),
            (6, ""),
            (None, generate_text(3, 20)),
            (7, PASSAGE),
            (8, " ".join(map(str, range(30)))),
        ],
    )
    flagged_df = (
        Decontaminator()
        .flag(docs_df, items_df)
        .select("contaminated", "n_items", "item_id", "matched_words", "row")
    )
    assert sorted(flagged_df.collect()) == [(False, 0, None, 0, 1)] * len(
        clean_rows
    ) + [(True, 1, 2, 60, 1)] * len(leaked_rows)
    assert sorted(Decontaminator().drop(docs_df, items_df).collect()) == [
        (*row, "x", 1, 2) for row in clean_rows
    ]


def make_items_with_boilerplate(spark, prefix, suffix):
    """Return item texts and their DataFrame. Items 0-19 start with ``prefix``; items 20-39 end with ``suffix``."""
    texts = [
        (
            f"{prefix} {generate_text(n + 100, 20)}"
            if n < 20
            else f"{generate_text(n + 100, n)} {suffix}"
        )
        for n in range(40)
    ]
    return texts, spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    )


def test_boilerplate_counts_towards_matched_words(spark, as_if_large):
    prefix = generate_text(4, 12)
    suffix = generate_text(5, 20)
    item_texts, items_df = make_items_with_boilerplate(spark, prefix, suffix)
    doc_texts = [
        prefix,
        " ".join(item_texts[3].split()[:13]),
        item_texts[7],
        " ".join(suffix.split()[4:17]),
        item_texts[25],
    ]
    leaks_df = Decontaminator().leaks(documents(spark, enumerate(doc_texts)), items_df)
    expected = [(1, 3, 13), (2, 7, 32), *((3, n, 13) for n in range(20, 40))]
    expected += [(4, n, 45 if n == 25 else 20) for n in range(20, 40)]
    assert (
        sorted(leaks_df.select("row.doc_id", "item_id", "matched_words").collect())
        == expected
    )


def test_boilerplate_produces_no_candidate_pairs_for_clean_documents(
    spark, monkeypatch
):
    prefix = generate_text(4, 12)
    suffix = generate_text(5, 20)
    pair_counts = []

    def spy_lookup_join(*args):
        joined_df = lookup_join(*args)
        if {"row", "item"} <= set(joined_df.columns):
            pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "lookup_join", spy_lookup_join)
    docs_df = documents(
        spark,
        (
            (n, f"{prefix} {generate_text(n + 500, 9)} {' '.join(suffix.split()[:12])}")
            for n in range(50)
        ),
    )
    assert (
        Decontaminator()
        .leaks(docs_df, make_items_with_boilerplate(spark, prefix, suffix)[1])
        .isEmpty()
    )
    assert pair_counts and not any(pair_counts)


def test_handles_empty_inputs(spark):
    assert Decontaminator().flag(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        Decontaminator()
        .drop(documents(spark, [(1, PASSAGE)]), benchmark(spark).limit(0))
        .count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, small_data):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    item_texts = [normalize(row["text"]) for row in read_table(small_data, "benchmark")]
    doc_texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table(small_data, "documents")
    }
    expected = {
        doc_id: any(item in text for item in item_texts)
        for doc_id, text in doc_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, small_data)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
