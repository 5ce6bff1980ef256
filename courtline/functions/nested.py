"""Strict parsing of nested payloads: JSON bodies and the Python literals in snapshot files.

``repr`` output differs from JSON only in its quotes, three keywords and a few escape sequences, so it is
rewritten with string functions and passed to ``from_json``. Handwritten literals, which may contain tuples
or numbers like ``.5``, are rewritten token by token. All parsing runs in the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from courtline.functions.columns import ColumnOrName, as_column, let
from courtline.functions.text import from_code_point, trimmed
from courtline.schemas import BOOLEAN, STRING, make_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PYTHON_STRING_OPTIONS = _STRICT_JSON_OPTIONS | {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
}

_JSON_TO_PYTHON_KEYWORDS = {"null": "None", "true": "True", "false": "False"}
_PYTHON_TO_JSON_KEYWORDS = {
    python: json for json, python in _JSON_TO_PYTHON_KEYWORDS.items()
}

_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_EXPONENT_PATTERN = r"(?<=[\d.])[eE]"
# Each match starts where the previous one ended (\G) and skips whole strings, so a word inside quotes
# is never matched as a token.
_NEXT_BARE_TOKEN_PATTERN = rf"""(?s)\G((?:{_QUOTED_STRING_PATTERN}|[^'"A-Za-z_]++|{_EXPONENT_PATTERN})*+)([A-Za-z_]\w*+)"""
_TOKEN_PATTERN = (
    rf"(?s)[uUrR]?(?:{_QUOTED_STRING_PATTERN})|[+-]?(?:[eE][+-]|[\w.])++|\S"
)
_JSON_SCALAR_PATTERN = r"^(null|true|false|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?)\z"
_OPENERS, _CLOSERS = "([{", ")]}"
# NUL is invalid in both JSON and Python literals, so any token still marked with it makes parsing fail.
_SENTINEL = "\0"

_NUMERIC_ESCAPE_PATTERN = (
    r"(?s)^\\(?:x(\p{XDigit}{2})|U(\p{XDigit}{8})|([0-7]{1,3}))(.*)"
)
_PYTHON_ONLY_ESCAPES = {"\\a": "\a", "\\v": "\v", "\\\n": ""}
# Python treats a backslash before any other character as a literal backslash.
_LITERAL_BACKSLASH_PATTERN = r"""^\\[^'"bfnrtuxU]"""


def parse_json_value(
    text: ColumnOrName,
    schema: DataType,
    options: Mapping[str, str] = _STRICT_JSON_OPTIONS,
) -> Column:
    """Parse text as exactly one JSON value of type ``schema``; return null for anything else.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input. To detect both,
    the text is wrapped in an array ending in a sentinel null, inside an object whose last field must be reached.
    If the parser reports an error, or the text could have supplied that null itself, syntax-only passes decide:
    only a single complete value is well formed both as an array element and as an object field.
    """
    options = {**options, "columnNameOfCorruptRecord": "flawed"}

    def parse(text: Column) -> Column:
        as_element = F.concat(
            F.lit('{"value":['), text, F.lit(',null],"reached_end":true}')
        )
        as_field = F.concat(F.lit('{"value":'), text, F.lit(',"reached_end":true}'))

        def is_valid_json(wrapped: Column) -> Column:
            return F.from_json(
                wrapped, make_struct(reached_end=BOOLEAN), options
            ).reached_end

        def extract_if_valid(parsed: Column) -> Column:
            is_single_value = (
                parsed.reached_end
                & (F.array_size(parsed.value) == 2)
                & F.get(parsed.value, 1).isNull()
            )
            no_error = parsed.flawed.isNull()
            is_valid = (no_error | is_valid_json(as_element)) & (
                no_error & ~text.contains("null") | is_valid_json(as_field)
            )
            return F.when(is_single_value & is_valid, F.get(parsed.value, 0))

        wrapper_schema = make_struct(
            value=ArrayType(schema), reached_end=BOOLEAN, flawed=STRING
        )
        return let(F.from_json(as_element, wrapper_schema, options), extract_if_valid)

    return let(as_column(text), parse)


def parse_json_records(
    text: ColumnOrName,
    record_schema: StructType,
    options: Mapping[str, str] = _STRICT_JSON_OPTIONS,
) -> Column:
    """Parse text as exactly one JSON array of objects; return null for anything else."""
    parsed = parse_json_value(text, ArrayType(record_schema), options)
    return let(
        parsed,
        lambda items: F.when(F.forall(items, lambda item: item.isNotNull()), items),
    )


def parse_python_records(text: ColumnOrName, record_schema: StructType) -> Column:
    """Parse text as exactly one Python literal list of dicts, or return null. Sets and bytes are not supported."""
    text = as_column(text)
    # Fast path: most payloads contain no escapes or keywords that differ from JSON and need no rewriting.
    rewrite_triggers = [
        "\\",
        *_JSON_TO_PYTHON_KEYWORDS,
        *_JSON_TO_PYTHON_KEYWORDS.values(),
    ]
    skip_rewrite = ~reduce(operator.or_, map(text.contains, rewrite_triggers))
    repr_json = F.when(skip_rewrite, text).otherwise(
        let(
            _replace_bare_tokens(text, _PYTHON_TO_JSON_KEYWORDS),
            _convert_python_escapes,
        )
    )
    fallback_json = let(
        let(
            F.regexp_extract_all(trimmed(text), F.lit(_TOKEN_PATTERN), 0),
            _tokens_to_json,
        ),
        _convert_python_escapes,
    )
    return F.coalesce(
        *(
            parse_json_records(candidate, record_schema, _PYTHON_STRING_OPTIONS)
            for candidate in (repr_json, fallback_json)
        )
    )


def python_literal(json_text: ColumnOrName) -> Column:
    """Convert JSON text to the Python literal format used in snapshot files."""
    return _replace_bare_tokens(as_column(json_text), _JSON_TO_PYTHON_KEYWORDS)


def payload_status(text: ColumnOrName, n_items: Column) -> Column:
    """Classify ``text`` as ``ok``, ``empty``, ``undecodable`` or ``missing``, given the length of its parsed list."""
    return (
        F.when(n_items > 0, "ok")
        .when(n_items == 0, "empty")
        .when(trimmed(text) != "", "undecodable")
        .otherwise("missing")
    )


def _replace_bare_tokens(text: Column, replacements: Mapping[str, str]) -> Column:
    text = F.regexp_replace(
        text, _NEXT_BARE_TOKEN_PATTERN, f"$1{_SENTINEL}$2{_SENTINEL}"
    )
    for token, replacement in replacements.items():
        text = F.replace(text, F.lit(_SENTINEL + token + _SENTINEL), F.lit(replacement))
    return text


def _tokens_to_json(tokens: Column) -> Column:
    """Convert a tokenized Python list to JSON, leaving escapes unconverted; null if the tokens cannot form a list."""

    def is_token_in(index: Column, chars: str) -> Column:
        return F.get(tokens, index).isin(*chars)

    def is_parenthesized_scalar(index: Column) -> Column:
        return (
            is_token_in(index - 1, "(")
            & ~is_token_in(index, f"{_OPENERS}{_CLOSERS},:")
            & is_token_in(index + 1, ")")
        )

    def convert_token(token: Column, index: Column) -> Column:
        is_trailing_comma = (
            (token == ",")
            & is_token_in(index + 1, _CLOSERS)
            & ~is_token_in(index - 1, _OPENERS)
        )
        return (
            F.when(
                is_trailing_comma
                | is_parenthesized_scalar(index + 1)
                | is_parenthesized_scalar(index - 1),
                "",
            )
            .when(
                is_token_in(index, f"{_OPENERS}{_CLOSERS},:"),
                F.translate(token, "()", "[]"),
            )
            .when(token.rlike("^[uUrR]?['\"]"), _to_json_string(token))
            .otherwise(_to_json_scalar(token, is_key=is_token_in(index + 1, ":")))
        )

    def update_stack(stack: Column, bracket: Column) -> Column:
        return F.regexp_replace(F.concat(stack, bracket), r"(\(\)|\[]|\{})\z", "")

    unmatched = F.aggregate(
        F.filter(tokens, lambda token: token.isin(*_OPENERS, *_CLOSERS)),
        F.lit(""),
        update_stack,
    )
    return F.when(
        is_token_in(F.lit(0), "[") & (unmatched == ""),
        F.array_join(F.transform(tokens, convert_token), " "),
    )


def _to_json_string(token: Column) -> Column:
    """Strip the prefix from a string literal. In raw strings, escape backslashes and quotes to keep them literal."""
    unprefixed = F.regexp_replace(token, "^[uUrR]", "")
    escaped = F.regexp_replace(unprefixed, r"""(?<!^)[\\'"](?!\z)""", r"\\$0")
    return (
        F.when(F.length(token) == 1, _SENTINEL)
        .when(token.rlike("^[rR]"), escaped)
        .otherwise(unprefixed)
    )


def _to_json_scalar(token: Column, is_key: Column) -> Column:
    """Convert a number or keyword. JSON requires digits around a decimal point, no leading plus, and string keys."""
    normalized = F.regexp_replace(token, r"^\+(?=[\d.])|(?<=\d)_(?=\d)", "")
    normalized = F.regexp_replace(
        F.regexp_replace(normalized, r"(?<!\d)\.(?=\d)", "0."), r"(?<=\d)\.(?!\d)", ".0"
    )
    for json, python in _JSON_TO_PYTHON_KEYWORDS.items():
        normalized = (
            F.when(token == python, json)
            .when(token == json, _SENTINEL)
            .otherwise(normalized)
        )
    return F.when(
        is_key, F.regexp_replace(normalized, _JSON_SCALAR_PATTERN, '"$0"')
    ).otherwise(normalized)


def _convert_python_escapes(text: Column) -> Column:
    # Replace escaped backslashes first, so that every remaining backslash starts an escape sequence.
    pieces = F.split(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), r"(?=\\)")
    return F.when(
        text.contains("\\"), F.array_join(F.transform(pieces, _to_json_escape), "")
    ).otherwise(text)


def _to_json_escape(piece: Column) -> Column:
    """Convert the Python escape sequence at the start of ``piece``, if any, to its JSON equivalent."""
    hex2, hex8, octal, rest = (
        F.regexp_extract(piece, _NUMERIC_ESCAPE_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    code_point = F.when(octal != "", F.conv(octal, 8, 10)).otherwise(
        F.conv(F.concat(hex2, hex8), 16, 10)
    )
    character = let(
        code_point.cast("long"),
        lambda code: F.when(code <= 0xFFFF, F.format_string("\\u%04x", code)).otherwise(
            from_code_point(code)
        ),
    )
    rewritten = F.when(piece.rlike(_NUMERIC_ESCAPE_PATTERN), F.concat(character, rest))
    for escape, replacement in _PYTHON_ONLY_ESCAPES.items():
        rewritten = rewritten.when(
            piece.startswith(escape),
            F.replace(piece, F.lit(escape), F.lit(replacement)),
        )
    return rewritten.when(
        piece.rlike(_LITERAL_BACKSLASH_PATTERN), F.concat(F.lit("\\"), piece)
    ).otherwise(piece)
