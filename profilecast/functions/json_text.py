"""Strict validation and minification of JSON text.

All repeated groups are possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    format_string,
    get,
    get_json_object,
    json_array_length,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    to_json,
    transform,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

_SPACE = r"[ \t\n\r]*"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER_TAIL = r"(?:\.[0-9]+)?+(?:[eE][+-]?[0-9]+)?+(?![\w.+-])"

# Braces are hex-escaped because unbalanced ones break the printing of Spark's generated code.
_OPEN, _CLOSE = r"[\[\x7b]", r"[\]\x7d]"

# Match strict JSON tokens in a plausible order. Nesting is validated by the parser.
_LEAF = rf"{_STRING}|-?[0-9]++{_NUMBER_TAIL}|true|false|null|(?={_CLOSE})"
_ITEM = rf"{_SPACE}(?:{_OPEN}{_SPACE})*+(?:{_LEAF}){_SPACE}(?:{_CLOSE}{_SPACE})*+"
_TOKENS = rf"\A(?>{_ITEM})(?:[,:](?!{_SPACE}{_CLOSE}){_ITEM})*+\z"

# Spark's parser limit on nesting depth and number length. Shorter text cannot exceed either.
_PARSER_LIMIT = 1000

_SURROGATE_PAIR = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_LONE_SURROGATE = r"\A\\u[dD][89a-fA-F]..\z"


def is_json(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON value, and false or null otherwise.

    Spark's parser also accepts single quotes, unescaped control characters and trailing content.
    The regex rejects the first two. Trailing content is caught by wrapping the text in two
    different arrays: to pass the first check it must close the array early, which hides the
    extra element that the second check expects.
    """
    array_prefix = concat(lit("["), text)
    return when(
        text.rlike(_TOKENS)
        & json_array_length(concat(array_prefix, lit("]"))).eqNullSafe(1),
        json_array_length(concat(array_prefix, lit(",0]"))) == 2,
    )


def is_json_of_any_size(text: Column) -> Column:
    """Like ``is_json``, but without the parser's limits on nesting depth and token length.

    Long text that the parser rejects is tokenized into strings (s) and other values (v). Each
    closing bracket then reduces the preceding array or object to a single value.
    """
    tokens = regexp_replace(text, _STRING, "S")
    literal_pattern = rf"-?(?:0|[1-9][0-9]*+){_NUMBER_TAIL}|true|false|null"
    tokens = translate(regexp_replace(tokens, literal_pattern, "v"), "S \t\n\r", "s")
    # Store the stack reversed so the regex can be anchored at its top.
    reduce_pattern = r"\A(?:\](?:[sv](?:,[sv])*+)?\[|\x7d(?:[sv]:s(?:,[sv]:s)*+)?\x7b)"
    reduced = aggregate(
        split(tokens, f"(?<={_CLOSE})"),
        lit(""),
        lambda stack, part: regexp_replace(
            concat(reverse(part), stack), reduce_pattern, "v"
        ),
    )
    is_long = length(text) > _PARSER_LIMIT
    return is_json(text) | (is_long & text.rlike(_TOKENS) & (reduced == "v"))


def to_json_string(text: Column) -> Column:
    """Serialize non-null text as a JSON string with minimal escaping."""
    return btrim(to_json(array(text)), lit("[]"))


def compact_json(text: Column) -> Column:
    """Minify valid JSON by removing whitespace and redundant escapes.

    Operates on the raw text to preserve number formatting and key order. Unpaired surrogates
    stay escaped because UTF-8 cannot encode them.
    """

    def normalize_escape(part: Column) -> Column:
        encoded = to_json_string(
            try_parse_json(format_string('"%s"', part)).cast("string")
        )
        can_normalize = part.rlike(r"\A\\[u/]") & ~part.rlike(_LONE_SURROGATE)
        return when(
            can_normalize, encoded.substr(lit(2), length(encoded) - 2)
        ).otherwise(part)

    minified = array_join(regexp_extract_all(text, lit(rf'{_STRING}|[^"\s]+'), 0), "")
    part_pattern = rf"{_SURROGATE_PAIR}|\\u....|\\/|(?:[^\\]+|\\[^u/])++"
    normalized = transform(
        regexp_extract_all(minified, lit(part_pattern), 0), normalize_escape
    )
    return when(text.contains("\\"), array_join(normalized, "")).otherwise(minified)


def json_outline(text: Column) -> Column:
    """Replace JSON string values with empty strings and truncate numbers to one digit.

    Keys, types and nesting are preserved, and the outline is valid JSON if and only if the input
    is. Millions of documents share a few outlines, so structural checks can run on those instead.
    """
    preserved_pattern = rf'(?:[^"0-9-]+|{_STRING}{_SPACE}:)*+'
    value_pattern = rf'("){_STRING_BODY}"|-?(?:(0)|([1-9])[0-9]*+){_NUMBER_TAIL}'
    return regexp_replace(
        text, rf"\G({preserved_pattern})(?:{value_pattern})", "$1$2$2$3$4"
    )


def extract_property_text(properties: Column, data_type: DataType, name: str) -> Column:
    """Extract a top-level property as a string from JSON text, a map, a struct or a variant.

    Returns null if the property is missing or the JSON is malformed.
    """
    if isinstance(data_type, MapType):
        return try_element_at(properties, lit(name)).cast("string")
    if isinstance(data_type, StructType):
        return (properties[name] if name in data_type.names else lit(None)).cast(
            "string"
        )
    if isinstance(data_type, VariantType):
        return try_variant_get(properties, f"$['{name}']", "string")
    parsed = when(is_json(properties), get_json_object(properties, f"$['{name}']"))
    return coalesce(_extract_simple_member(properties, name), parsed)


def _extract_simple_member(text: Column, name: str) -> Column:
    """Extract a string member from a compact, shallow JSON object with no escapes.

    This fast path covers most event properties: one regex replaces validation and parsing at a
    quarter of the cost. Returns null for any other input.
    """
    string_body = r'[^"\\\x00-\x1f]*'
    key = f'"{string_body}":'
    scalar = f'(?>"{string_body}"|0|[1-9][0-9]*|true|false|null)'
    value = rf"(?>{scalar}|\{{{key}{scalar}(?:,{key}{scalar})*+\}}|\[{scalar}(?:,{scalar})*+\])"
    target_key = rf'"\Q{name}\E":'
    pattern = rf'\A\{{(?:(?!{target_key}){key}{value},)*+{target_key}"({string_body})"(?:,{key}{value})*+\}}\z'
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
