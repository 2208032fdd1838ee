"""Column expressions over JSON message values.

Topic values arrive as UTF-8 JSON bytes. They are parsed once into Spark's
VARIANT type and read field by field; every helper here is a native column
expression, so parsing and typing stay inside the JVM.

JSON typing follows the producer's conventions: an integral field must be a
JSON integer, a "text" field takes the JSON string or the literal text of a
number, and presence of a key is checked separately from its value (a key
holding JSON null is present).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
#: Longest string, in characters, that try_parse_json accepts.
LONG_STRING = 20_000_000
#: from_json takes longer strings, and with these options the same JSON as try_parse_json.
STRICT_JSON = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(value: Column | str = "value") -> Column:
    """The value bytes as text (invalid bytes are replaced; see is_json_object)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_value(value: Column | str = "value") -> Column:
    """The value parsed as a VARIANT, or null when it is not valid JSON or too large for one (128 MiB)."""
    text = value_text(value)
    return F.when(F.octet_length(text) > LONG_STRING, F.from_json(text, "variant", STRICT_JSON)).otherwise(F.try_parse_json(text))


def is_too_large(value: Column | str, v: Column) -> Column:
    """True when the value is a JSON object that no VARIANT can hold."""
    text = value_text(value)
    return v.isNull() & (F.octet_length(text) > LONG_STRING) & F.json_object_keys(text).isNotNull()


def kind(v: Column) -> Column:
    """JSON type of a variant as Spark names it: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID,
    OBJECT<...> or ARRAY<...>; SQL null when the variant itself is null (absent key)."""
    return F.schema_of_variant(v)


def _k(x: Column, k: Column | None) -> Column:
    return kind(x) if k is None else k


def is_object_kind(k: Column) -> Column:
    return F.startswith(k, F.lit("OBJECT"))


def is_array_kind(k: Column) -> Column:
    return F.startswith(k, F.lit("ARRAY"))


def is_integral_kind(k: Column) -> Column:
    return k.isin(*INTEGER_TYPES)


def is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | F.startswith(k, F.lit("DECIMAL"))


def is_json_object(value: Column | str, v: Column) -> Column:
    """True when the raw bytes are valid UTF-8 and their JSON top level is an object."""
    raw = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.is_valid_utf8(raw) & is_object_kind(kind(v)), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The named top-level field as a variant; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def has_field(v: Column, name: str) -> Column:
    """Presence of a key; a key holding JSON null counts as present."""
    return field(v, name).isNotNull()


def as_text(x: Column, k: Column | None = None) -> Column:
    """A JSON string's value, or the literal text of a number or boolean; null for null, lists and objects."""
    t = _k(x, k)
    return F.when((t == "STRING") | (t == "BOOLEAN") | is_number_kind(t), F.try_variant_get(x, "$", "string"))


def as_string(x: Column, k: Column | None = None) -> Column:
    """A JSON string's value; null for any other JSON type."""
    return F.when(_k(x, k) == "STRING", F.try_variant_get(x, "$", "string"))


def as_integral(x: Column, k: Column | None = None) -> Column:
    """The value of an integral JSON number as bigint; null for anything else."""
    return F.when(is_integral_kind(_k(x, k)), F.try_variant_get(x, "$", "bigint"))


def is_number(x: Column, k: Column | None = None) -> Column:
    return is_number_kind(_k(x, k))


def as_double(x: Column, k: Column | None = None) -> Column:
    """A JSON number widened to double; null for strings and other types."""
    return F.when(is_number_kind(_k(x, k)), F.try_variant_get(x, "$", "double"))


def as_list(x: Column, k: Column | None = None) -> Column:
    """A JSON array as array<variant>; null for every other type."""
    return F.when(is_array_kind(_k(x, k)), F.try_variant_get(x, "$", "array<variant>"))


_NUMERIC_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def number_list(x: Column, k: Column | None = None) -> Column:
    """A JSON array whose items are all numbers, as array<double>; else null (an empty array is []).

    Decided from the array's merged element type, so no per-element lambda runs.
    """
    t = _k(x, k)
    numeric = F.regexp_like(t, F.lit(_NUMERIC_ARRAY))
    empty = (t == "ARRAY<VOID>") & (F.size(F.try_variant_get(x, "$", "array<variant>")) == 0)
    return (F.when(numeric, F.try_variant_get(x, "$", "array<double>"))
            .when(empty, F.array().cast("array<double>")))


def missing_keys(v: Column, names: list[str]) -> Column:
    """The absent keys among names, in the given order, as array<string>."""
    return F.filter(F.array(*[F.when(~has_field(v, n), F.lit(n)) for n in names]), lambda k: k.isNotNull())


def key_text(key: Column | str = "key") -> Column:
    """The message key as UTF-8 text, null if the key is null."""
    return F.col(key).cast("string") if isinstance(key, str) else key.cast("string")
