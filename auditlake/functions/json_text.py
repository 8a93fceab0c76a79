"""Transform and inspect raw JSON text without a schema.

These functions preserve values: ``1.0`` stays fractional, large numbers keep their full
precision, and nulls and empty containers are retained.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.functions.expressions import any_of, array_sum, let
from auditlake.functions.json_values import get_elements, is_object, get_members

# Characters not allowed in field names: anything but Unicode letters, numbers and underscores.
NON_WORD = r"[^\p{L}\p{N}_]+"

# All repetition below is atomic or possessive: matching takes linear time and constant stack
# space, even on multi-megabyte lines.
_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_UNESCAPED_CHARS = r'(?>[^"\\\x00-\x1f]*)'
_VALID_STRING = (
    rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHARS})*+"'
)
_COLON = r"\s*+:"
_SHORT_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NUMBER = r"-?\d[\d.eE+-]*+"

_NEXT_KEY = rf'\G(?:(?>[^"]+)|{_STRING}(?!{_COLON}))*+({_STRING})'
_NEXT_STRING_MEMBER = (
    rf'\G(?:(?>[^"]+)|{_STRING}(?!{_COLON}\s*+"))*+({_STRING}){_COLON}\s*+({_STRING})'
)
_SPAN_OR_STRING_VALUE = rf'(?:(?>[^"]+)|{_STRING}(?={_COLON}))++|{_STRING}'
_SPAN_OR_NON_WORD_KEY = (
    rf'(?:(?>[^"]+)|"(?>\w*)"|{_STRING}(?!{_COLON}))++|{_STRING}|(?s:.+)'
)
_NEXT_LOSSY_NUMBER = rf'\G((?:(?>[^"\d-]+)|{_STRING}|{_SHORT_INTEGER})*+)({_NUMBER})'
_ASCII_SPAN_OR_CHARACTER = r'(?:(?>[ -\[\]-~]+)|\\["\\bfnrt])++|\\u....|\\/|(?s:.)'
_NEXT_SURROGATE = r"\G((?:(?>[^\\]+)|\\(?!u[dD][89a-fA-F]).)*+)\\"

# Limits of Spark's JSON parser.
_MAX_STRING_LENGTH = 20_000_000
_MAX_NESTING_DEPTH = 1000

_NUMBER_SENTINEL = uuid.uuid4().hex
_BACKSLASH_SENTINEL = uuid.uuid4().hex

# JSON's short escape sequences, keyed by UTF-16 code unit.
_SHORT_ESCAPES = {
    "0008": r"\b",
    "0009": r"\t",
    "000a": r"\n",
    "000c": r"\f",
    "000d": r"\r",
    "0022": r"\"",
    "005c": r"\\",
}


def strip_non_word(name: Column) -> Column:
    """Remove everything but letters, numbers and underscores from a name, preserving case."""
    return F.regexp_replace(name, NON_WORD, "")


def sanitize_keys(text: Column) -> Column:
    """Apply ``strip_non_word`` to every key, at any depth.

    The text is split into tokens that alternate between unchanged spans and keys to sanitize.
    Invalid JSON stays invalid. Any resulting duplicate keys are left for the parser to reject.
    """

    def sanitize_token(token: Column, index: Column) -> Column:
        key = F.when(token.rlike(rf'\A"{_UNESCAPED_CHARS}"\z'), token).otherwise(
            F.try_parse_json(token).cast("string")
        )
        sanitized = F.concat(F.lit('"'), strip_non_word(key), F.lit('"'))
        return F.coalesce(F.when(index % 2 == 1, sanitized), token)

    tokens = F.regexp_extract_all(text, F.lit(_SPAN_OR_NON_WORD_KEY), 0)
    return F.array_join(F.transform(tokens, sanitize_token), "")


def all_keys(text: Column) -> Column:
    """Return every key in valid JSON, unescaped, at any depth and in order of appearance."""
    return _extract_strings(text, _NEXT_KEY, 1)


def extract_string_members(text: Column) -> Column:
    """Return the unescaped ``key`` and ``value`` of each string-valued member in valid JSON."""
    keys, values = (
        _extract_strings(text, _NEXT_STRING_MEMBER, group) for group in (1, 2)
    )
    return F.zip_with(
        keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value"))
    )


def _extract_strings(text: Column, pattern: str, group: int) -> Column:
    literals = F.array_join(F.regexp_extract_all(text, F.lit(pattern), group), ",")
    return F.from_json(F.concat(F.lit("["), literals, F.lit("]")), "array<string>")


def split_on_string_values(record: Column) -> Column:
    """Split a valid JSON object into parts that concatenate back to the original text.

    The parts at odd indices are its string values, unquoted but still escaped.
    """

    def move_quotes_to_neighbors(parts: Column) -> Column:
        def adjust_quotes(part: Column, index: Column) -> Column:
            prefix = F.when(index > 0, '"')
            suffix = F.when(index < F.size(parts) - 1, '"')
            unquoted = F.substring(part, 2, F.length(part) - 2)
            return F.when(index % 2 == 1, unquoted).otherwise(
                F.concat_ws("", prefix, part, suffix)
            )

        return F.transform(parts, adjust_quotes)

    return let(
        F.regexp_extract_all(record, F.lit(_SPAN_OR_STRING_VALUE), 0),
        move_quotes_to_neighbors,
    )


def unescape(escaped: Column) -> Column:
    """Decode the escape sequences in the unquoted contents of a JSON string."""
    parsed = F.try_parse_json(F.concat(F.lit('"'), escaped, F.lit('"'))).cast("string")
    return F.when(escaped.contains("\\"), parsed).otherwise(escaped)


def count_key_characters(text: Column) -> Column:
    """Count the code points in all keys of valid JSON."""
    return F.length(F.array_join(all_keys(text), ""))


def blank_strings(text: Column) -> Column:
    """Replace all keys and strings in valid JSON with ``""``, keeping structure and numbers."""
    return F.regexp_replace(text, _STRING, '""')


def extract_number_literals(text: Column) -> Column:
    """Return the numeric literals in valid JSON, exactly as written."""
    return F.regexp_extract_all(blank_strings(text), F.lit(_NUMBER), 0)


def nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth of objects and arrays, or 0 for a scalar."""
    brackets = F.regexp_replace(text, rf'(?:{_STRING}|(?>[^"\[\]{{}}]+))++', "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["level"] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.struct(
            depth.alias("level"), F.greatest(depth, acc["most"]).alias("most")
        )

    initial = F.struct(F.lit(0).alias("level"), F.lit(0).alias("most"))
    return F.aggregate(
        F.split(brackets, ""), initial, update_depth, lambda acc: acc["most"]
    )


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether JSON with balanced brackets exceeds Spark's string length or depth limit."""
    char_pattern = r'(?:[^"\\]|\\.)'
    blanked = blank_strings(text)
    within_limit_pattern = (
        rf'(?:(?>[^"]+)|"{char_pattern}{{0,{_MAX_STRING_LENGTH}}}+")*+'
    )
    has_long_string = text.rlike(
        rf'\A{within_limit_pattern}"{char_pattern}{{{_MAX_STRING_LENGTH + 1}}}+'
    )
    opening, closing = (
        F.regexp_replace(blanked, pattern, "") for pattern in (r"[^\[{]+", r"[^\]}]+")
    )
    is_balanced = F.length(opening) == F.length(closing)
    return is_balanced & (has_long_string | (nesting_depth(text) > _MAX_NESTING_DEPTH))


def shape_of(text: Column) -> Column:
    """Replace common member values and string array elements with placeholders of the same type.

    The resulting shape has the same paths, types and validity as the record, but many records
    share one shape. A quote after a word character always closes a string, so the patterns need
    not track whether they are inside one.
    """
    after_key = r'":(?<=\w":)\x20?+'
    decimal_pattern = r"-?(?:0|[1-9]\d*+)(\.\d)\d*+"
    number_pattern = f"(?:{_SHORT_INTEGER}|{decimal_pattern})(?=[,}}])"
    before_element = rf"({after_key}\[|\G(?!\A),)\x20?+"
    blanked = F.regexp_replace(text, after_key + _VALID_STRING, '":""')
    blanked = F.regexp_replace(blanked, before_element + _VALID_STRING, '$1""')
    return F.regexp_replace(blanked, after_key + number_pattern, '":0$1')


def _quote_lossy_numbers(text: Column) -> Column:
    """Encode numbers that a parser would round or reformat as sentinel-prefixed strings."""
    return F.regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')


def _restore_numbers(text: Column) -> Column:
    restored = F.regexp_replace(text, f'"{_NUMBER_SENTINEL}([^"]++)"', "$1")
    return F.when(text.contains(_NUMBER_SENTINEL), restored).otherwise(text)


def _parse_array_as_strings(text: Column, key: str) -> Column:
    return F.from_json(text, f"`{key}` array<string>")[key]


def extract_array_objects(text: Column, key: str) -> Column:
    """Return each element of a top-level array as JSON text. All elements must be objects."""
    return F.transform(
        _parse_array_as_strings(_quote_lossy_numbers(text), key), _restore_numbers
    )


def extract_array_elements(text: Column, key: str) -> Column:
    """Return each element of a top-level array in valid JSON as JSON text, regardless of type.

    Return null if ``text`` is not an object with an array under ``key``.
    """

    def parse_elements(protected_text: Column) -> Column:
        # from_json preserves member order but unquotes strings; variants do the opposite.
        parsed = get_elements(F.try_parse_json(protected_text), f"$['{key}']")
        return F.zip_with(
            parsed,
            _parse_array_as_strings(protected_text, key),
            lambda value, as_text: F.when(is_object(value), as_text).otherwise(
                F.to_json(value)
            ),
        )

    return F.transform(
        let(_quote_lossy_numbers(text), parse_elements), _restore_numbers
    )


def transform_members(record: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an object's members, as a map of variants, and serialize back to JSON.

    Keys are sorted in the output, and numeric literals are preserved exactly.
    """
    # The parser would replace an unpaired surrogate with a question mark.
    protected_text = F.regexp_replace(
        record, _NEXT_SURROGATE, f"$1{_BACKSLASH_SENTINEL}"
    )
    members = get_members(F.try_parse_json(_quote_lossy_numbers(protected_text)))
    transformed = let(F.to_json(func(members)), _restore_numbers)
    return F.replace(transformed, F.lit(_BACKSLASH_SENTINEL), F.lit("\\"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, alphabet.upper(), alphabet)


@dataclass(frozen=True)
class NestedFields:
    """Fields nested directly under top-level objects, given as (parent, child) key pairs.

    Non-object parents and same-named fields at deeper levels never match. ``ignore_case``
    makes key comparison case-insensitive for ASCII letters.
    """

    pairs: tuple[tuple[str, str], ...]
    ignore_case: bool = False

    def count_in(self, record: Column) -> Column:
        """Count the matching fields in a record, including those with null values."""

        def count_matches(parent: Column) -> Column:
            names = F.map_keys(get_members(parent["value"]))
            matches = F.filter(names, lambda name: self._matches(parent["key"], name))
            return F.coalesce(F.array_size(matches), F.lit(0))

        parents = F.map_entries(get_members(F.try_parse_json(record)))
        total = array_sum(F.transform(parents, count_matches)).cast("int")
        return F.coalesce(F.when(self._may_occur_in(record), total), F.lit(0))

    def drop_from(self, record: Column) -> Column:
        """Drop the matching fields from a record. A parent left empty is kept as ``{}``.

        Only records that may contain a match are parsed; their keys are sorted in the output.
        """

        def prune(parent: Column, value: Column) -> Column:
            is_parent = self._fold(parent).isin(
                [self._fold(F.lit(key)) for key, _ in self.pairs]
            )
            retained_fields = F.map_filter(
                get_members(value), lambda name, _: ~self._matches(parent, name)
            )
            return F.coalesce(
                F.when(is_parent, F.to_variant_object(retained_fields)), value
            )

        if not self.pairs:
            return record
        pruned = transform_members(
            record, lambda members: F.transform_values(members, prune)
        )
        return F.coalesce(F.when(self._may_occur_in(record), pruned), record)

    def _fold(self, key: Column) -> Column:
        return ascii_lower(key) if self.ignore_case else key

    def _matches(self, parent: Column, child: Column) -> Column:
        parent, child = self._fold(parent), self._fold(child)
        return any_of(
            (parent == self._fold(F.lit(parent_key)))
            & (child == self._fold(F.lit(child_key)))
            for parent_key, child_key in self.pairs
        )

    def _may_occur_in(self, record: Column) -> Column:
        """Check the raw text for possible matches, as a cheap prefilter with no false negatives."""
        if not all(
            key.isascii() and key.isidentifier() for pair in self.pairs for key in pair
        ):
            return F.lit(True)

        def contains_key(key: str) -> Column:
            return (
                record.rlike(f'(?i)"{key}"')
                if self.ignore_case
                else record.contains(f'"{key}"')
            )

        has_escaped_ascii = record.contains(r"\u00") & record.rlike(r"\\u00[3-7]")
        has_key_pair = any_of(
            contains_key(child) & contains_key(parent) for parent, child in self.pairs
        )
        return has_key_pair | has_escaped_ascii


def to_ascii_line(text: Column) -> Column:
    """Format valid JSON as one line of printable ASCII.

    Member order and numeric literals are preserved. One space follows each comma and colon, and
    every character has one canonical form: itself, a short escape or a lowercase ``\\u`` escape.
    """
    compact = F.regexp_replace(text, rf'\G((?:(?>[^"\s]+)|{_STRING})*+)\s++', "$1")
    spaced = F.regexp_replace(compact, rf'\G(?:(?>[^",:]+)|{_STRING})*+[,:]', "$0 ")
    short_escapes = F.create_map(
        *[F.lit(part) for pair in _SHORT_ESCAPES.items() for part in pair]
    )

    def format_code_units(code_units: Column) -> Column:
        return F.coalesce(
            F.try_element_at(short_escapes, code_units),
            F.when(
                code_units.between("0020", "007e"),
                F.decode(F.unhex(code_units), "UTF-16BE"),
            ),
            F.regexp_replace(code_units, "....", r"\\u$0"),
        )

    def normalize_token(token: Column) -> Column:
        return (
            F.when(token == r"\/", "/")
            .when(
                token.startswith(r"\u"),
                format_code_units(F.lower(F.substring(token, 3, 4))),
            )
            .when(F.ascii(token).between(32, 126), token)
            .otherwise(format_code_units(F.lower(F.hex(F.encode(token, "UTF-16BE")))))
        )

    tokens = F.regexp_extract_all(spaced, F.lit(_ASCII_SPAN_OR_CHARACTER), 0)
    return F.array_join(F.transform(tokens, normalize_token), "")
