"""Column expressions that parse and check a scoring request's JSON body.

The body is parsed once into Spark's VARIANT type, which keeps JSON types:
a number, a numeric string, a boolean and null stay distinguishable, which
text-based extraction (``get_json_object``) cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_FIELDS = ("age", "sex", "height", "weight")

# A numeric string: optional sign, digits, optional fraction and exponent.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# JSON numbers parse to one of these variant types.
NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"

MALFORMED = "malformed_json"
MISSING = "missing_field"
BAD_VALUE = "bad_value"
OK = "ok"


def accept_repeated_keys(df: DataFrame) -> None:
    """Let the session's JSON parser read objects that repeat a key; the last value
    counts.  Such objects are valid JSON, but the parser rejects them by default."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(body: Column) -> Column:
    """The body as a VARIANT; null when it is null or not valid JSON."""
    return F.try_parse_json(body)


def is_object(body: Column, variant: Column) -> Column:
    """True for a body that is exactly one JSON object.

    The parser ignores text after the first complete value.  Inside an array the
    body must therefore be the only element, and inside an object the only value;
    text that closes one of them early cannot close the other as well."""
    obj = F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()
    in_array = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.coalesce(obj & (F.size(in_array) == 1) & in_object.isNotNull(), F.lit(False))


def object_keys(body: Column) -> Column:
    """Top-level key names, each once, sorted by code point."""
    return F.array_sort(F.array_distinct(F.json_object_keys(body)))


def field(variant: Column, name: str) -> Column:
    """A top-level field as a VARIANT (SQL null when absent)."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def field_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def field_text(value: Column) -> Column:
    """A scalar field as text: numbers in their decimal form, strings as is."""
    return F.try_variant_get(value, "$", "string")


def is_number_like(value: Column, allow_nan: bool) -> Column:
    """A JSON number, or a string holding a number (or 'NaN' if allowed)."""
    t = field_type(value)
    text = field_text(value)
    number = t.rlike(NUMBER_TYPE)
    numeric_text = (t == F.lit("STRING")) & text.rlike(NUMERIC_TEXT)
    if allow_nan:
        numeric_text = numeric_text | ((t == F.lit("STRING")) & (text == F.lit("NaN")))
    return F.coalesce(number | numeric_text, F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(field_type(value) == F.lit("STRING"), F.lit(False))


def number_value(value: Column) -> Column:
    return field_text(value).try_cast("double")


def whole_value(value: Column) -> Column:
    """The number truncated toward zero, as a bigint; null beyond 64 bits.  Digits are
    cut off as text, so that no large number passes through a double."""
    text = field_text(value)
    digits = F.regexp_extract(text, r"^[+-]?[0-9]+", 0).try_cast("bigint")
    return F.when(text.rlike("[eE]"), text.try_cast("decimal(38,18)").try_cast("bigint")).otherwise(digits)
