"""Strict JSON and base64 handling, for cases where Spark's built-ins are more lenient than the producers' formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_URI_PREFIX = "data:image"

# By default the parser limits strings to 20 million characters, numbers to 1,000 digits and nesting to 1,000 levels.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# The parser's key length limit is not configurable. This value is well below it.
_MAX_KEY_LENGTH = 10_000

# Regexes for JSON string contents: a lenient match of the whole body, and a strict match of one character.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'

# Magic bytes of common image formats, in hex.
_FILE_SIGNATURES = {
    "png": "89504E47",
    "bmp": "424D",
    "jpeg": "FFD8FF",
    "gif": "47494638",
    "tiff": "49492A00|4D4D002A",
    "webp": "52494646.{8}57454250",
}


def validate_json(text: str) -> Column:
    """Return ``text`` if it is exactly one strictly valid JSON value, of any size and depth; otherwise null.

    Keys too long for Spark's parser are replaced with empty strings, which does not affect lookups by name.
    """
    long_key_or_string = rf'(?s)"(?:{_STRING_CHAR_PATTERN}{{{_MAX_KEY_LENGTH},}}+(?="\s*+:)|({_STRING_BODY_PATTERN}))("?)'
    without_long_keys = F.array(F.regexp_replace(text, long_key_or_string, '"$1$2'))
    fallback = F.get(F.filter(without_long_keys, _is_valid_json), 0)
    return F.when(_is_valid_json(F.col(text)), F.col(text)).when(
        F.octet_length(text) > _MAX_KEY_LENGTH, fallback
    )


def _is_valid_json(text: Column) -> Column:
    """Check that ``text`` is exactly one valid JSON value.

    ``from_json`` ignores anything after the first value, so the text is embedded as a field the parser must skip.
    Only a single value is valid both as a field value and as the contents of an array. Parsing succeeded if it reaches
    the next field, a sentinel holding the text's own hash, which the text cannot spoof.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"":' + prefix),
            text,
            F.lit(suffix + ',"seal":"'),
            _hash_sentinel(text),
            F.lit('"}'),
        )
        return F.from_json(wrapped, "seal string", JSON_OPTIONS)["seal"].eqNullSafe(
            _hash_sentinel(text)
        )

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def _hash_sentinel(text: Column | str) -> Column:
    return F.xxhash64(text).cast("string")


def extract_string_field(json: str, key: str) -> Column:
    """Look up ``key`` in a valid JSON object, returning ``has_key`` and, if it is a string, its last value as ``text``.

    With a string schema, the number 12 is indistinguishable from the string "12". Non-string values are therefore
    first moved to an empty key and replaced with the object's hash as a sentinel.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    replacement = F.concat(F.lit('$0"'), _hash_sentinel(json), F.lit('","":'))
    masked_json = F.regexp_replace(
        json, F.lit(rf'"{key_pattern}"\s*+:\s*+(?!")'), replacement
    )

    def to_result_struct(value: Column) -> Column:
        return F.struct(
            value.isNotNull().alias("has_key"),
            F.when(value != _hash_sentinel(json), value).alias("text"),
        )

    return F.transform(
        F.array(F.from_json(masked_json, f"{key} string", JSON_OPTIONS)[key]),
        to_result_struct,
    )[0]


def clear_array_strings(json: Column) -> Column:
    """Replace string elements of arrays in valid JSON with empty strings, so none can be mistaken for an object."""
    value_or_key = rf':\s*+"{_STRING_BODY_PATTERN}|"{_STRING_BODY_PATTERN}(?="\s*+:)'
    return F.regexp_replace(
        json, rf'(?:({value_or_key})|("){_STRING_BODY_PATTERN})"', '$1$2"'
    )


def truncate_nested_values(json: str, max_depth: int = 100) -> Column:
    """Empty the arrays and objects at nesting depth ``max_depth`` in valid JSON."""
    token_pattern = rf"""r'\G(?:"{_STRING_BODY_PATTERN}"|[^"\[\]{{}}]++)*+[\[\]{{}}]'"""
    is_opening = "right(token, 1) IN ('[', '{')"
    end_offset = "state.seen + length(token)"
    accumulated = (
        f"state.kept || substr({json}, state.start, {end_offset} - state.start + 1)"
    )
    return F.expr(f"""
        aggregate(
            regexp_extract_all({json}, {token_pattern}, 0),
            struct(0 AS depth, 0 AS seen, 1 AS start, '' AS kept),
            (state, token) -> struct(
                state.depth + IF({is_opening}, 1, -1) AS depth,
                {end_offset} AS seen,
                IF(NOT {is_opening} AND state.depth = {max_depth}, {end_offset}, state.start) AS start,
                IF({is_opening} AND state.depth = {max_depth - 1}, {accumulated}, state.kept) AS kept),
            state -> state.kept || substr({json}, state.start))
    """)


def file_format(content: str) -> Column:
    """Detect the image format from a file's magic bytes; null if unrecognized."""
    header = F.hex(F.substring(content, 1, 12))
    return F.coalesce(
        *(
            F.when(header.rlike(rf"\A(?:{magic})"), name)
            for name, magic in _FILE_SIGNATURES.items()
        )
    )


def has_data_uri(text: str) -> Column:
    """Check whether ``text`` starts with an image data URI header; false for null."""
    return F.expr(f"startswith({text}, '{DATA_URI_PREFIX}') <=> true")


def strip_data_uri(text: str) -> Column:
    """Strip any image data URI header from ``text``; null if the header has no terminating comma."""
    return F.when(
        has_data_uri(text), F.expr(f"get(split({text}, ',', 3), 1)")
    ).otherwise(F.expr(text))


def from_base64(text: str) -> Column:
    """Decode padded base64, ignoring non-base64 characters; null if the padding is invalid.

    Regex cleanup is slow, so it only runs when the decoded length and padding do not account for every character.
    """
    has_valid_padding = (
        r"octet_length(symbols) % 4 = 0 AND symbols RLIKE r'\A[^=]*+={0,2}\z'"
    )
    cleaned = f"regexp_replace({text}, '[^A-Za-z0-9+/=]+', '')"
    fallback = f"transform(array({cleaned}), symbols -> IF({has_valid_padding}, unbase64(symbols), NULL))[0]"
    padding_length = f"int(endswith({text}, '=')) + int(endswith({text}, '=='))"
    length_matches = (
        f"4L * (length(bytes) + {padding_length}) = 3L * octet_length({text})"
    )
    return F.expr(
        f"transform(array(try_to_binary({text}, 'base64')), bytes -> IF({length_matches}, bytes, {fallback}))[0]"
    )


def to_base64(content: str) -> Column:
    """Encode as padded base64 on a single line; Spark's built-in wraps lines at 76 characters."""
    return F.expr(rf"replace(base64({content}), '\r\n', '')")
