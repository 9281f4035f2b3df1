"""Small JSON documents, such as metrics and run summaries, represented in Spark as single-row DataFrames."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources.files import Location


@dataclass(frozen=True)
class JsonDocument:
    """A JSON document that has been written to ``path``."""

    path: str
    schema: StructType
    text: str

    @property
    def content(self) -> dict:
        """The parsed document, with monetary values as exact decimals."""
        return json.loads(self.text, parse_float=Decimal)

    def as_column(self) -> Column:
        """Return the document as a literal struct column for use in another query."""
        return F.from_json(F.lit(self.text), self.schema, {"mode": "FAILFAST"})

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.json(
            self.path, self.schema, multiLine=True, mode="FAILFAST", encoding="UTF-8"
        )


def write_metrics_json(df: DataFrame, path: str) -> JsonDocument:
    """Write a single-row DataFrame to one indented UTF-8 file, preserving nulls, exact decimals and non-ASCII text."""
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    ((text,),) = df.select(json_col).take(2)
    Location(df.sparkSession, path).write_text(text + "\n")
    return JsonDocument(path, df.schema, text)
