"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import (
    FILE_LINES,
    LINE_CHANGES,
    MODEL_TABLES,
    RAW_LINES,
    SELECTIONS,
    StarSchema,
)

WAREHOUSE = "wh"
STAGED = "stg"

INPUT_TABLES = {
    **{
        table.name: table for table in (RAW_LINES, FILE_LINES, LINE_CHANGES, SELECTIONS)
    },
    **{
        f"{layer}_{name}": table
        for layer in (WAREHOUSE, STAGED)
        for name, table in zip(StarSchema._fields, MODEL_TABLES)
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name].ddl).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str, layer: str = WAREHOUSE) -> StarSchema:
    """Read the four star schema tables from the existing warehouse or the staged batch."""
    return StarSchema(
        *(read_table(spark, data_dir, f"{layer}_{name}") for name in StarSchema._fields)
    )
