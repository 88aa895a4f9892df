"""Column expressions for JSON strings. Malformed input returns null and never fails a job."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from yearline.functions.text import quoted

TEXT_FIELDS = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SIMPLE_CODE_LABEL_PATTERN = (
    r'^\{"id": ?"[^"\\\x00-\x1f]*+", ?"value": ?"[^"\\\x00-\x1f]*+"\}\z'
)
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = rf"(?:{_STRING_LITERAL}|[\w.+-]++)"
_FLAT_CONTAINER = rf"[{{\[](?:{_SCALAR}|[:,])*+[}}\]]"

# Captures the text since the previous match, then the next number that a parser might reformat.
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![.eE0-9])"
_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_LITERAL}|[^"0-9-]++|{_PLAIN_INTEGER})*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# Generated randomly per process to avoid collisions with document content.
_NUMBER_SENTINEL = f"~{uuid.uuid4().hex[:20]}"
_PROTECTED_NUMBER_PATTERN = f'"?{_NUMBER_SENTINEL}([^~]++)~"?'


def protect_numbers(text: Column) -> Column:
    """Wrap non-integer JSON numbers in sentinel strings, to be unwrapped by `restore_numbers`.

    Spark's JSON functions parse decimals as doubles even when a string is requested, which
    turns `2020.10` into `2020.1` and loses precision. Malformed JSON stays malformed.
    """
    return F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2~"')


def _restore_numbers_sql(column: str) -> str:
    restored = f"regexp_replace({column}, '{_PROTECTED_NUMBER_PATTERN}', '$1')"
    return f"if(contains({column}, '{_NUMBER_SENTINEL}'), {restored}, {column})"


def restore_numbers(text: Column | str) -> Column:
    """Restore the original number literals in a field or element of a protected document."""
    text = F.col(text) if isinstance(text, str) else text
    restored = F.regexp_replace(text, _PROTECTED_NUMBER_PATTERN, "$1")
    return F.when(text.contains(_NUMBER_SENTINEL), restored).otherwise(text)


def restore_numbers_in_all_columns(df: DataFrame) -> DataFrame:
    """Apply `restore_numbers` to every column, scaling to thousands of columns."""
    names = map(quoted, df.columns)
    return df.selectExpr([f"{_restore_numbers_sql(name)} AS {name}" for name in names])


def parse_document(text: Column, schema: DataType) -> Column:
    """Parse text with the given schema, returning null unless it is exactly one valid JSON value.

    Where the schema specifies a string, objects, arrays and numbers are returned as JSON text.
    Spark stops reading after the first value, so the text is parsed as the start of a two-element
    array: any trailing content then either invalidates the array or changes its length.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )
    # Spark would re-parse for each reference to `parsed`; a lambda's argument is evaluated once.
    validated = F.transform(
        F.array(parsed), lambda pair: F.when(F.size(pair) == 2, F.get(pair, 0))
    )
    return F.get(validated, 0)


def is_json_object(text: Column) -> Column:
    """Check whether text is exactly one well-formed JSON object."""
    return parse_document(text, TEXT_FIELDS).isNotNull()


def json_field(text: Column, name: str) -> Column:
    """Extract a top-level field of a JSON object as a string; null if it is missing or null.

    Wrapping the object makes trailing content a parse error. The fast variant parser also rejects
    duplicate keys at any depth. Such input is revalidated, and the first occurrence is used.
    """
    wrapped = F.concat(F.lit('[{"text":'), text, F.lit("}]"))
    fast_path = F.try_variant_get(
        F.try_parse_json(wrapped), f'$[0].text["{name}"]', "string"
    )
    is_well_formed = (
        F.size(F.from_json(wrapped, ArrayType(TEXT_FIELDS), _STRICT_JSON_OPTIONS)) == 1
    )
    return F.coalesce(
        fast_path, F.when(is_well_formed, F.get_json_object(text, f"$['{name}']"))
    )


def parse_code_and_label(text: Column) -> tuple[Column, Column]:
    """The code and the label of an object such as `{"id": "AA", "value": "Alpha"}`.

    Nearly all of these are in that order and free of escapes. They are cut at their quotes, which
    is faster than starting a JSON parser for every row; the rest go to the parser.
    """
    is_simple = text.rlike(_SIMPLE_CODE_LABEL_PATTERN)

    def extract_field(name: str, closing_quote: int) -> Column:
        fast_path = F.substring_index(
            F.substring_index(text, '"', closing_quote), '"', -1
        )
        return F.when(is_simple, fast_path).otherwise(json_field(text, name))

    return extract_field("id", 4), extract_field("value", 8)


def json_keys(text: Column) -> Column:
    """Return a JSON object's top-level keys in order, with duplicates; null for other input."""
    return F.map_keys(parse_document(text, TEXT_FIELDS))


def member_kinds(text: Column) -> Column:
    """Return the JSON type of each top-level value, in `json_keys` order; null for null values."""

    def infer_json_type(value: Column) -> Column:
        return (
            F.when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.isNotNull(), "number")
        )

    # Empty every string literal so that the string "1" is not mistaken for the number 1.
    masked = F.regexp_replace(text, _STRING_LITERAL, '""')
    return F.transform(
        F.map_values(parse_document(masked, TEXT_FIELDS)), infer_json_type
    )


def append_json_fields(text: Column, fields: Column, replacing: str) -> Column:
    """Append the fields of a struct, including nulls, to a compact JSON object string.

    The object is not parsed, so all other content is preserved exactly. The existing field
    `replacing` is removed unless that requires skipping deeply nested values; the key is then
    duplicated, and readers use the last occurrence.
    """
    key_prefix = f'"{replacing}":'
    other_field = rf"(?!{key_prefix}){_STRING_LITERAL}:(?:{_SCALAR}|{_FLAT_CONTAINER}),"
    unclosed = F.when(text == "{}", "{").otherwise(
        F.overlay(text, F.lit(","), F.length(text))
    )
    retained = F.regexp_replace(
        unclosed, rf"^(\{{(?:{other_field})*+){key_prefix}{_SCALAR},", "$1"
    )
    return F.overlay(F.to_json(fields, {"ignoreNullFields": "false"}), retained, 1, 1)
