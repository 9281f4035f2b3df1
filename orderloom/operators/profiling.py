"""Field-level profiling to find data quality issues in an extract before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import fields
from orderloom.functions.measures import sum_counts
from orderloom.operators.cleaning import normalize_extract
from orderloom.operators.frames import union_all
from orderloom.operators.joins import materialized_lookup_join
from orderloom.schemas import CUSTOMERS, LINE_FIELDS, LINE_TYPES, ORDER_HEADER, PRODUCTS
from orderloom.scratch import materialize

# Maps each entity to its key column and the attributes that should be consistent across its lines.
ENTITIES = {
    "order": ("order_id", ORDER_HEADER),
    "customer": ("customer_id", CUSTOMERS.attributes),
    "product": ("product_id", PRODUCTS.attributes),
}


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute each field's maximum length and counts of missing, present, malformed, padded and distinct values.

    Values are grouped first, so each distinct value is validated once regardless of its frequency.
    """
    value_counts = (
        normalize_extract(raw)
        .unpivot([], list(LINE_FIELDS), "field_name", "text")
        .groupBy("field_name", "text")
        .agg(F.count("*").alias("lines"))
    )
    malformed_checks = []
    for data_type in sorted(set(LINE_TYPES.values()) - {"string"}):
        field_names = [name for name in LINE_FIELDS if LINE_TYPES[name] == data_type]
        malformed_checks.append(
            F.when(
                F.col("field_name").isin(field_names),
                fields.parse("text", data_type).isNull(),
            )
        )
    flagged = value_counts.withColumns(
        {
            "is_present": ~fields.is_missing("text"),
            "is_malformed": F.coalesce(*malformed_checks),
            "is_padded": fields.strip("text") != F.col("text"),
        }
    )
    all_fields = raw.sparkSession.sql(
        f"SELECT explode(array{LINE_FIELDS}) AS field_name"
    )
    return (
        union_all([flagged, all_fields])
        .groupBy("field_name")
        .agg(
            sum_counts("IF(is_present, 0, lines)").alias("missing"),
            sum_counts("IF(is_present, lines, 0)").alias("present"),
            sum_counts("IF(is_present AND is_malformed, lines, 0)").alias("malformed"),
            sum_counts("IF(is_present AND is_padded, lines, 0)").alias("padded"),
            F.expr("count_if(is_present) AS distinct_values"),
            F.expr("max(IF(is_present, length(text), NULL)) AS max_length"),
        )
    )


def attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across the cleaned lines of an order, customer or product.

    ``first_value`` is the value the model keeps; ``differing_lines`` counts lines with a different value.
    """
    stack_args = ", ".join(
        f"struct('{entity}' AS entity, {key} AS id), array({', '.join(f'string({name})' for name in attributes)})"
        for entity, (key, attributes) in ENTITIES.items()
    )
    versions = materialize(
        lines.selectExpr(
            "line_no", f"stack({len(ENTITIES)}, {stack_args}) AS (subject, version)"
        )
        .groupBy("subject", "version")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no")),
        "versions",
    )
    # Only explode the attributes of entities that have multiple versions.
    conflicting_entities = versions.groupBy("subject").count().filter("count > 1")
    attribute_cases = " ".join(
        f"WHEN '{entity}' THEN array{tuple(attributes)}"
        for entity, (_, attributes) in ENTITIES.items()
    )
    return (
        materialized_lookup_join(versions, conflicting_entities, "subject", "left_semi")
        .selectExpr(
            "subject.*", "posexplode(version) AS (place, value)", "lines", "line_no"
        )
        .groupBy("entity", "id", "place", "value")
        .agg(F.sum("lines").alias("lines"), F.min("line_no").alias("line_no"))
        .groupBy(
            "entity",
            F.expr("id AS entity_id"),
            F.expr(f"(CASE entity {attribute_cases} END)[place] AS attribute"),
        )
        .agg(
            F.expr("count(*) AS distinct_values"),
            F.expr("min_by(value, line_no) AS first_value"),
            F.expr("sum(lines) - min_by(lines, line_no) AS differing_lines"),
        )
        .filter("distinct_values > 1")
    )
