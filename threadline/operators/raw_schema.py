"""Which fields and types the landed lines really hold, to notice changes at the source."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from threadline.schemas import RAW_FIELD_KINDS

FOUND = "ds date, field string, json_type string, lines long"


class _Number(str):
    """A number as it is written."""


class _Integer(_Number):
    """A number written without fraction or exponent."""


def _no_json(text: str) -> None:
    raise ValueError(text)


def json_type(value: object) -> str:
    """The JSON type of a value that `top_level_types` has read."""
    if value is None:
        return "null"
    kinds = {bool: "boolean", _Integer: "integer", _Number: "number", str: "string", dict: "object", list: "array"}
    return kinds[type(value)]


def top_level_types(line: str | None) -> dict[str, str]:
    """JSON type of each top-level key of a line; none if the line is no single JSON object.

    The last value of a repeated key counts. An object nested deeper than Python can follow counts as no object.
    """
    try:
        found = json.loads(line or "", parse_int=_Integer, parse_float=_Number, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return {}
    if not isinstance(found, dict):
        return {}
    # Half of a surrogate pair is no text that can be stored.
    return {key.encode("utf-8", "replace").decode(): json_type(value) for key, value in found.items()}


def discover_raw_schema(lines: DataFrame) -> DataFrame:
    """One row per top-level key and JSON type in `line`: how many lines, on which run dates, and whether it fits.

    The lines are read in Python because Spark's parser rejects repeated keys and does not keep how a
    number was written. Each batch is counted where it is read, so only counts are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((ds, *pair) for ds, line in zip(batch.ds, batch.line) for pair in top_level_types(line).items())
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["ds", "field", "json_type", "lines"])

    fits = F.lit(False)
    for field, kind in RAW_FIELD_KINDS.items():
        kinds = [kind, "null", *(["integer"] if kind == "number" else [])]
        fits = fits | ((F.col("field") == field) & F.col("json_type").isin(kinds))
    return lines.select("ds", "line").mapInPandas(count, FOUND).groupBy("field", "json_type").agg(
        F.sum("lines").alias("lines"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")).withColumn("expected", fits)
