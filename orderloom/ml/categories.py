"""Category suggestions for new products, based on the words in their names.

The model is a table of word-label weights that is joined and never collected to the driver, so it scales
to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import as_scalar_subquery, first_per_key
from orderloom.operators.joins import lookup_join
from orderloom.scratch import materialize

LABEL_COLUMNS = ("category", "sub_category")

_WORDS = r"explode(array_distinct(regexp_extract_all(lower(product_name), r'[\p{L}\p{M}\p{N}]+', 0))) AS word"


def compute_word_label_weights(products: DataFrame) -> DataFrame:
    """Compute a weight (``vote``) for each word and label pair.

    The weight is the square of the label's smoothed share of the products containing the word, so one
    label-specific word outweighs many generic ones. Weights are scaled to integers to keep sums deterministic.
    """
    counts = (
        products.selectExpr(*LABEL_COLUMNS, _WORDS)
        .groupBy("word", *LABEL_COLUMNS)
        .count()
    )
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return counts.select(
        "word", *LABEL_COLUMNS, (share * share * 1e9).cast("long").alias("vote")
    )


def suggest_categories(products: DataFrame, staged: DataFrame) -> DataFrame:
    """Suggest an existing label for each distinct id and name in ``staged`` whose id is not in ``products``.

    Names with no known words fall back to the most common label.
    """
    candidates = staged.select("product_id", "product_name").dropna().distinct()
    # Key the exploded words by a hash of the name, since the name itself can be thousands of characters long.
    new_products = materialize(
        candidates.join(products, "product_id", "left_anti").withColumn(
            "digest", F.expr("sha2(lower(product_name), 256)")
        ),
        "new-products",
    )
    words = new_products.dropDuplicates(["digest"]).selectExpr("digest", _WORDS)
    label_scores = (
        lookup_join(words, compute_word_label_weights(products), "word")
        .groupBy("digest", *LABEL_COLUMNS)
        .agg(F.expr("-sum(vote) AS rank"))
    )
    best_labels = first_per_key(
        label_scores, ["digest"], ["rank", *LABEL_COLUMNS], LABEL_COLUMNS
    )
    most_common = as_scalar_subquery(
        products.groupBy(*LABEL_COLUMNS)
        .count()
        .orderBy(F.desc("count"), *LABEL_COLUMNS)
        .limit(1)
    )
    predictions = lookup_join(new_products, best_labels, "digest", "left").withColumn(
        "usual", most_common
    )
    suggestion_exprs = (
        f"coalesce({name}, usual.{name}) AS suggested_{name}" for name in LABEL_COLUMNS
    )
    return predictions.selectExpr("product_id", "product_name", *suggestion_exprs)
