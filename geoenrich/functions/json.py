"""Strict JSON-object decoding and typed field access, as Spark column expressions.

A payload decodes to a ``map<string, variant>`` so that every top-level name, its JSON
type and its value survive; the typed getters below read fields from that map with the
coercion rules the enrichment job needs.  Everything stays inside Catalyst expressions,
so decoding runs in whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict JSON: no single quotes and no NaN/Infinity literals.  The other lenient
# parser features (comments, unquoted names, leading zeros, control characters in
# strings) are off by default in Spark.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Variant type names that stand for JSON numbers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


def decode_object(payload: Column) -> Column:
    """Decode JSON text into ``map<string, variant>``; null unless it is one JSON object.

    Null, empty, malformed and non-object text (``42``, ``[1]``, ``null``) give null.
    Text after the closing brace is ignored.  A name given more than once keeps its
    last value.
    """
    return _last_value_wins(F.from_json(payload, "map<string,variant>", STRICT_JSON_OPTIONS))


def with_decoded(df: DataFrame, payload: str = "payload", name: str = "doc") -> DataFrame:
    """``df`` plus the decoded object of column ``payload`` as column ``name``.

    Each step is computed in a one-row generator, so the optimizer cannot copy the parse
    into filters it pushes down: every payload is parsed exactly once per row.
    """
    raw = F.from_json(F.col(payload), "map<string,variant>", STRICT_JSON_OPTIONS)
    parsed = computed_once(df, "_raw_doc", raw)
    return computed_once(parsed, name, _last_value_wins(F.col("_raw_doc"))).drop("_raw_doc")


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df.withColumn(name, expr)``, evaluated once per row even under later filters."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def _last_value_wins(m: Column) -> Column:
    keys = F.map_keys(m)
    entries = F.map_entries(m)
    # Keep an entry only if no later entry has the same name.  The quadratic scan runs
    # only on the rare rows that repeat a name.
    deduped = F.map_from_entries(
        F.filter(
            entries,
            lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later.key == e.key),
        )
    )
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), m).otherwise(deduped)


def field(doc: Column, name: str) -> Column:
    """The variant value of a top-level name, or null when absent."""
    return F.try_element_at(doc, F.lit(name))


def has_field(doc: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(doc, F.lit(name)), F.lit(False))


def json_type(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, array or object."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"


def as_coordinate(doc: Column, name: str) -> Column:
    """Read a coordinate the lenient way: number as is, numeric text parsed (``"NaN"`` is
    NaN), ``true``/``false`` as 1/0, and 0.0 for any other present value (null, other
    text such as ``"inf"``, array, object).  Null only when the name is absent."""
    v = field(doc, name)
    value = F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0))
    # Spark also reads words for infinity, hexadecimal numbers and Java's type letters.
    other = (F.schema_of_variant(v) == "STRING") & ~F.try_variant_get(v, "$", "string").rlike(_DECIMAL_TEXT)
    return F.when(has_field(doc, name), F.when(other, F.lit(0.0)).otherwise(value))


def as_number(doc: Column, name: str) -> Column:
    """A JSON number as double, anything else null."""
    v = field(doc, name)
    return F.when(_is_number(F.schema_of_variant(v)), F.try_variant_get(v, "$", "double"))


def as_integer(doc: Column, name: str) -> Column:
    """A JSON integer as int, anything else (fractions, text) null."""
    v = field(doc, name)
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def as_string(doc: Column, name: str) -> Column:
    """A JSON string's value, anything else null."""
    v = field(doc, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A variant as text: a string's value (escapes resolved), any other value as its
    JSON text, null for JSON null or a missing value."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def canonical_json(doc: Column) -> Column:
    """JSON text of an object with its top-level names sorted, for comparing records by
    content: field order and white space vanish, nested objects are sorted by the variant
    encoding, and numbers at any depth are written by value (``1.0``, ``1e0`` and ``1`` agree)."""
    names = F.array_sort(F.map_keys(doc))
    return F.to_json(F.map_from_arrays(names, F.transform(names, lambda k: _by_value(F.try_element_at(doc, k)))))


# The parts of a JSON text: strings, numbers, and runs of anything else.
_JSON_PARTS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def _by_value(v: Column) -> Column:
    """A value with all its numbers written alike; text, truth values and null stay as they are."""
    parts = F.transform(F.regexp_extract_all(F.to_json(v), F.lit(_JSON_PARTS), F.lit(0)), lambda p: F.when(p.rlike("^[0-9-]"), _plain_number(p)).otherwise(p))
    as_is = v.isNull() | F.schema_of_variant(v).isin("STRING", "BOOLEAN", "VOID")
    return F.when(as_is, v).otherwise(F.coalesce(F.try_parse_json(F.array_join(parts, "")), v))


def _plain_number(text: Column) -> Column:
    """A JSON number without needless zeros or exponent, worked out on its digits so that none is lost."""
    whole, fraction = F.regexp_extract(text, r"^-?([0-9]+)", 1), F.regexp_extract(text, r"\.([0-9]+)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]\+?(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    written = F.concat(whole, fraction)
    digits = F.regexp_replace(written, "0+$", "")
    # The value is ``digits`` times ten to the power of ``zeros``.
    zeros = exponent - F.char_length(fraction) + F.char_length(written) - F.char_length(digits)
    digits = F.regexp_replace(digits, "^0+", "")
    padded = F.concat(F.expr("repeat('0', 40)"), digits)
    decimal = F.regexp_replace(F.concat(F.substr(padded, F.lit(1), F.char_length(padded) + zeros), F.lit("."), F.right(padded, -zeros)), r"^0+(?=[0-9])", "")
    size = (
        F.when(zeros.between(0, 30), F.concat(digits, F.substr(F.lit("0" * 30), F.lit(1), zeros)))
        .when(zeros.between(-30, -1), decimal)
        .otherwise(F.concat(digits, F.lit("E"), zeros.cast("string")))
    )
    return F.when(digits == "", "0").otherwise(F.concat(F.when(text.startswith("-"), "-").otherwise(""), size))


def variant_string(c: Column) -> Column:
    """A string column as a variant string value."""
    return c.cast("variant")
