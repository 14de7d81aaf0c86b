"""Strictly typed access to JSON stored as Spark variants.

Spark's JSON reader is too permissive for provider files: it coerces numbers and objects to strings,
ignores content after the first value, and drops an entire array if one element is invalid. Variants
preserve each value's original type, so fields can be accepted or rejected individually.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    rint,
    schema_of_variant,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from jobatlas.functions.columns import as_column, bind_once, typed_literal
from jobatlas.schemas import DOUBLE, LONG, STRING, STRING_ARRAY, build_schema

# Maps the first three letters of a Spark type name to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}

# Spark traverses variants recursively, so values nested deeper than this are read as null.
MAX_DEPTH = 100

# Matches a single bracket or all the text between two brackets.
_BRACKET_OR_RUN = r'(?s)(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++|.'
_NO_LIMIT = 2**31 - 1

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unfit",
    "maxNumLen": str(_NO_LIMIT),
    "maxStringLen": str(_NO_LIMIT),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column | str, schema: StructType) -> Column:
    """Parse the `schema` fields of a JSON document; return null unless it is exactly one complete value.

    Fields are variants or variant arrays, and are null if missing or if an array field holds a non-array.
    Spark's parsers stop after the first value, so the text is wrapped in an array with its own hash as a
    sentinel. Finding the sentinel in the second element confirms there is no trailing content.
    """
    text = as_column(text)
    sentinel = xxhash64(text)
    wrapper_schema = build_schema(
        pair=ArrayType(build_schema(schema, _seal=LONG)), _unfit=STRING
    )

    def wrap_with_sentinel(value: Column) -> Column:
        return concat(
            lit('{"pair": ['),
            value,
            lit(', {"_seal": '),
            sentinel.cast("string"),
            lit("}]}"),
        )

    def extract_from_struct(parsed: Column) -> Column:
        is_valid = parsed["_unfit"].isNull() & (
            get(parsed["pair"], 1)["_seal"] == sentinel
        )
        return when(is_valid, parsed["pair"][0].dropFields("_seal"))

    def extract_from_variant(parsed: Column) -> Column:
        fields = [
            try_variant_get(
                parsed["pair"], f"$[0].{field.name}", field.dataType.simpleString()
            ).alias(field.name)
            for field in schema
        ]
        return when(
            try_variant_get(parsed["pair"], "$[1]._seal", "bigint") == sentinel,
            struct(*fields),
        )

    # Reparse only text that fails the first parse, to distinguish a schema mismatch from malformed JSON.
    # Values beyond the depth limit are syntax-checked before they are truncated.
    syntax_check = parse_line(
        wrap_with_sentinel(text), build_schema(_unfit=STRING, _seal=LONG), _NO_LIMIT
    )
    reparsed = parse_line(
        wrap_with_sentinel(_truncate_nesting(text)), build_schema(pair=VariantType())
    )
    document = coalesce(
        bind_once(
            parse_line(wrap_with_sentinel(text), wrapper_schema), extract_from_struct
        ),
        when(
            bind_once(syntax_check, lambda parsed: parsed["_unfit"].isNull()),
            bind_once(reparsed, extract_from_variant),
        ),
    )
    return when(is_valid_utf8(text), document)


def parse_line(
    text: Column | str, schema: StructType, max_depth: int = MAX_DEPTH + 2
) -> Column:
    """Parse the `schema` fields of a JSON object, with no length limit on strings or numbers."""
    return from_json(
        text, schema, _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(max_depth)}
    )


def _truncate_nesting(text: Column) -> Column:
    """Replace arrays and objects nested deeper than `MAX_DEPTH` with null. Expects valid JSON text."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        pos = state["at"]
        bounds = state["cuts"]
        delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        crosses_limit = 2 * depth + delta == 2 * MAX_DEPTH + 1
        bounds = when(
            crosses_limit, array_append(bounds, pos + (delta < 0).cast("int"))
        ).otherwise(bounds)
        return struct(
            (depth + delta).alias("depth"),
            (pos + length(token)).alias("at"),
            bounds.alias("cuts"),
        )

    def join_segments(bounds: Column) -> Column:
        segments = transform(
            bounds,
            lambda start, i: when(
                i % 2 == 0, substr(text, start, bounds[i + 1] - start)
            ),
        )
        return array_join(segments, "null")

    initial_state = typed_literal(
        {"depth": 0, "at": 1, "cuts": [1]}, "depth int, at int, cuts array<int>"
    )
    tokens = regexp_extract_all(text, lit(_BRACKET_OR_RUN), 0)
    return aggregate(
        tokens,
        initial_state,
        scan_token,
        lambda state: join_segments(array_append(state["cuts"], state["at"])),
    )


def to_json_line(record: Column) -> Column:
    """Serialize a struct to one line of JSON, preserving null fields and microsecond precision."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    time_options = {
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": f"{timestamp_format}XXX",
        "timeZone": "UTC",
    }
    return to_json(record, {"ignoreNullFields": "false", **time_options})


def get_member(value: Column | str, path: str) -> Column:
    """Return the value at a case-sensitive dotted path, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def json_type(value: Column | str) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null', or SQL null for a missing value."""
    return typed_literal(_JSON_TYPES, "map<string,string>")[
        substring(schema_of_variant(value), 1, 3)
    ]


def as_object(value: Column | str) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_strings(value: Column) -> Column:
    """Return a JSON array as strings, or null for any other type. Non-string elements become null."""
    return transform(as_array(value), as_string)


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Return a JSON number written without a fraction or exponent as a bigint, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_whole_number(value: Column) -> Column:
    """Return a JSON number in any notation as a bigint if it is whole and in range, otherwise null."""
    approx = value.try_cast("double")
    fits_bigint = when(
        schema_of_variant(value) == "DOUBLE",
        (approx == rint(approx)) & (F.abs(approx) < 2.0**63),
    )
    is_whole = fits_bigint.otherwise(to_json(value).rlike(r"^-?\d+(\.0*)?$"))
    return when((json_type(value) == "number") & is_whole, value.try_cast("long"))


def as_identifier(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other type."""
    variant_type = schema_of_variant(value)
    overflows_bigint = (
        variant_type.like("DECIMAL(%,0)") & value.try_cast("long").isNull()
    )
    return when(
        variant_type.isin("STRING", "BIGINT") | overflows_bigint,
        value.try_cast("string"),
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Return the value as a posting field's declared type, or null on a type mismatch."""
    return {STRING: as_string, STRING_ARRAY: as_strings, DOUBLE: as_number}[data_type](
        value
    )
