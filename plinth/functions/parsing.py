"""Parsing steps shared by the readers: one evaluation per row, and strict JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The value comes out of a one-element generator, whose output cannot be
    inlined into later filters and projections, so an expensive parse (JSON,
    XML) is not repeated for every field that is read from it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


# How a variant names the JSON types that fit each column type.
_JSON_TYPES = {
    "string": "STRING|VOID", "date": "STRING|VOID", "timestamp": "STRING|VOID", "boolean": "BOOLEAN|VOID",
    "int": "BIGINT|VOID", "bigint": "BIGINT|VOID", "double": "BIGINT|DECIMAL.*|DOUBLE|FLOAT|VOID",
}
JSON_SPACE = " \t\r\n"


def strict_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the text's one JSON object as a variant, or NULL.

    Spark's JSON reader accepts single quotes and ignores what follows the
    first object; this does not.  An object that repeats a field name is
    ambiguous and gives NULL.
    """
    # The text's own hash ends the list, so nothing in the text can close the list before it.
    end = F.xxhash64(text)
    df = parse_once(df, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]"))), name)
    second = F.try_variant_get(name, "$[1]", "bigint") == end
    only = F.schema_of_variant(F.try_variant_get(name, "$[0]", "variant")).startswith("OBJECT<") & second
    return df.withColumn(name, F.when(only, F.col(name)))


def fits_schema(name: str, schema: T.StructType) -> Column:
    """Whether the fields of a :func:`strict_json` object have JSON types that fit ``schema``; absent and null ones do.

    Text is not a number, and a number is not text.  Nested types are left to the JSON reader.
    """
    fits = F.col(name).isNotNull()
    for f in schema.fields:
        allowed = _JSON_TYPES.get(f.dataType.simpleString())
        if allowed:
            value = F.try_variant_get(name, f'$[0]["{f.name}"]', "variant")
            fits = fits & F.coalesce(F.schema_of_variant(value).rlike(f"^({allowed})$"), F.lit(True))
    return fits


def json_columns(texts: DataFrame, name: str) -> DataFrame:
    """One column per field of the JSON objects in column ``name``, in order of field name.

    A field is BIGINT when it holds integers only, else STRING; one that an
    object lacks is NULL.  Names that differ by case only are two columns.
    Texts that are not one whole JSON object are left out.  The types come from
    one aggregation over all texts, of which only the field names reach Spark's
    driver.
    """
    objects = strict_json(texts.select(name), F.col(name), "_json").where(F.col("_json").isNotNull())
    objects = objects.select(F.try_variant_get("_json", "$[0]", "map<string,variant>").alias("_fields"))
    kind = F.schema_of_variant("value")
    whole = F.bool_and(kind.isin("BIGINT", "VOID")) & F.bool_or(kind == "BIGINT")
    found = objects.select(F.explode("_fields")).groupBy("key").agg(whole.alias("whole")).orderBy("key").collect()
    return objects.select(*[
        F.try_variant_get(F.try_element_at("_fields", F.lit(f["key"])), "$", "bigint" if f["whole"] else "string").alias(f["key"])
        for f in found
    ])


def quote_numbers(text: Column) -> Column:
    """JSON text with every number in quotes, so that reading it as text keeps its spelling (``5.950``)."""
    # Strings and all else are passed over whole; what is left to match is a number.  Each match starts where the last one ended.
    skipped = r'(?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
    return F.regexp_replace(text, rf"\G({skipped})(-?\d[\d.eE+-]*+)", '$1"$2"')
