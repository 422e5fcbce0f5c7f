"""JSON Lines parsing and writing for raw posts.

A raw line is parsed once into a VARIANT. The type of each top-level field
(`schema_of_variant`) tells its JSON kind, so a value of the wrong kind reads
as null instead of being coerced (a number is never read as text, nor a quoted
number as a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from threadline.schemas import RAW_FIELD_KINDS, RAW_POST_COLUMNS, RAW_POST_SCHEMA

# Variant type names each JSON kind may take.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_KIND_TYPES = {
    "string": ["STRING"],
    "integer": _INTEGER_TYPES,
    "number": _INTEGER_TYPES + ["DECIMAL", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
}
_SPARK_TYPES = {f.name: f.dataType.simpleString() for f in RAW_POST_SCHEMA.fields}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def closed_array(line: Column) -> Column:
    """The VARIANT of an array that holds a line and then a hash of the line; null if that is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")))


def one_value(line: Column, array: Column) -> Column:
    """The VARIANT of a line that holds exactly one JSON value, else null, from its `closed_array`.

    The parser ignores what follows a value, but text after the value breaks
    the array or moves the hash. An object with a repeated key is malformed.
    """
    whole = F.try_variant_get(array, "$[1]", "bigint") == F.xxhash64(line)
    return F.when(whole, F.try_variant_get(array, "$[0]", "variant"))


def with_value(df: DataFrame, line: str, name: str) -> DataFrame:
    """Adds the VARIANT of column `line`, parsed once, in a projection that Catalyst keeps apart from its uses."""
    parsed = df.withColumn("_array", closed_array(F.col(line)))
    return parsed.withColumn(name, one_value(F.col(line), F.col("_array"))).drop("_array")


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False))


def json_type_of(value: Column, key: str) -> Column:
    """Variant type name of a top-level field; '' when absent."""
    kind = F.schema_of_variant(F.try_variant_get(value, f"$.{key}", "variant"))
    return F.coalesce(F.regexp_extract(kind, "^[A-Z]+", 0), F.lit(""))


def _raw_fields(value: Column) -> Column:
    fields = []
    for name in RAW_POST_COLUMNS:
        kind_ok = json_type_of(value, name).isin(_KIND_TYPES[RAW_FIELD_KINDS[name]])
        extracted = F.try_variant_get(value, f"$.{name}", _SPARK_TYPES[name])
        fields.append(F.when(is_object(value) & kind_ok, extracted).alias(name))
    return F.struct(*fields)


def parse_raw_line(line: Column | str) -> Column:
    """A struct of the 14 raw fields parsed from one JSON Lines line.

    A line that is not one JSON object gives nulls in every field; a missing
    key, a JSON null or a value of the wrong JSON kind gives null in that
    field; extra keys are ignored. For whole tables prefer `with_raw_fields`,
    which parses each line once.
    """
    return _raw_fields(one_value(_col(line), closed_array(_col(line))))


def with_raw_fields(df: DataFrame, line: str, name: str = "raw") -> DataFrame:
    """Adds the parsed 14 raw fields of column `line` as struct column `name`, parsing each line once."""
    parsed = with_value(df, line, "_variant")
    return parsed.withColumn(name, _raw_fields(F.col("_variant"))).drop("_variant")


def with_line_kinds(df: DataFrame, line: str) -> DataFrame:
    """Adds audit flags of column `line`: blank, malformed, missing_keys, extra_keys, wrong_type.

    Blank lines are empty or white space; malformed lines are non-blank but
    not one JSON object; the other flags apply to objects. The line is parsed
    once, in a projection of its own.
    """
    text = F.col(line)
    parsed = with_value(df, line, "_variant").withColumn(
        "_keys", F.coalesce(F.json_object_keys(text), F.array().cast("array<string>")))
    value = F.col("_variant")
    blank = text.rlike(r"^\s*$")
    expected = F.array(*[F.lit(c) for c in RAW_POST_COLUMNS])
    wrong = F.lit(False)
    for name in RAW_POST_COLUMNS:
        t = json_type_of(value, name)
        wrong = wrong | ((t != "") & (t != "VOID") & ~t.isin(_KIND_TYPES[RAW_FIELD_KINDS[name]]))
    good_object = ~blank & is_object(value)
    return parsed.withColumns({
        "blank": blank,
        "malformed": ~blank & ~is_object(value),
        "missing_keys": good_object & (F.size(F.array_except(expected, F.col("_keys"))) > 0),
        "extra_keys": good_object & (F.size(F.array_except(F.col("_keys"), expected)) > 0),
        "wrong_type": good_object & wrong,
    }).drop("_variant", "_keys")


LINE_KINDS = ["blank", "malformed", "missing_keys", "extra_keys", "wrong_type"]


def to_json_line(cols: list[str]) -> Column:
    """One JSON object per row with the given columns, writing JSON nulls instead of omitting them."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
