"""Pure-Python reference implementation of the cleaning and flattening rules, used in tests."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal
from urllib.parse import unquote_plus

from tests.support.compare import table_rows

INVALID = object()
SCALAR_KINDS = ("string", "boolean", "long", "double")


class JsonNumber:
    """A JSON number that preserves its source text. Its repr encodes type and value for comparison."""

    def __init__(self, text: str) -> None:
        self.text = text
        is_long = re.fullmatch(r"-?\d+", text) and -(2**63) <= int(text) < 2**63
        self.kind = "long" if is_long else "double"

    def __repr__(self) -> str:
        return f"{self.kind}:{Decimal(self.text) + 0 if self.kind == 'long' else self.text}"


class KeyCollisionError(Exception):
    pass


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def parse(text: str | None) -> object:
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def canonical_json(value: object) -> str:
    """Serialize a value to JSON with normalized whitespace, escapes and key order."""
    return json.dumps(value, sort_keys=True, default=repr)


def split_lines(body: str | None) -> list[str]:
    return body.removesuffix("\n").split("\n") if body else []


def kind(value: object) -> str:
    if isinstance(value, JsonNumber):
        return value.kind
    return {
        dict: "struct",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }[type(value)]


def at(value: object, *keys: str | int, of_kind: str = "string") -> object:
    """Return the value at the given key path, or None if it is missing or not of type ``of_kind``."""
    for key in keys:
        has_key = (
            key in value
            if isinstance(value, dict)
            else isinstance(value, list) and key in range(len(value))
        )
        if not has_key:
            return None
        value = value[key]
    return value if value is not INVALID and kind(value) == of_kind else None


def nodes(value: object, segments: tuple = ()) -> Iterator[tuple[tuple, object]]:
    """Yield the path segments (keys and indexes) and value of every nested node, depth-first."""
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for segment, child in children:
        yield (*segments, segment), child
        yield from nodes(child, (*segments, segment))


def collect_keys(value: object) -> list[str]:
    return [
        segments[-1] for segments, _ in nodes(value) if isinstance(segments[-1], str)
    ]


def in_array(segments: tuple) -> bool:
    return any(isinstance(segment, int) for segment in segments)


def path(segments: tuple) -> str:
    return "".join(
        "[]" if isinstance(segment, int) else f".{segment}" for segment in segments
    )[1:]


def location(segments: tuple) -> str:
    return "".join(
        f"[{segment}]" if isinstance(segment, int) else f".{segment}"
        for segment in segments
    )[1:]


def n_values(value: object) -> int:
    """Count the non-null scalars outside arrays, including ``value`` itself if it is one."""
    values = [
        value,
        *(child for segments, child in nodes(value) if not in_array(segments)),
    ]
    return sum(kind(child) in SCALAR_KINDS for child in values)


def cell(value: object) -> tuple[str | None, float | None]:
    """Convert a value to a (text, double) pair, with None where a form does not apply."""
    formatters = {
        "string": lambda: value,
        "boolean": lambda: json.dumps(value),
        "long": lambda: str(int(value.text)),
    }
    return (
        formatters.get(kind(value), lambda: None)(),
        float(value.text) if kind(value) == "double" else None,
    )


def kinds_by_path(records: Iterable[dict]) -> dict[str, set[str]]:
    kinds = defaultdict(set)
    for record in records:
        for segments, value in nodes(record):
            kinds[path(segments)] |= {kind(value)} - {"null"}
    return kinds


def root_cells(records: list[dict]) -> Iterator[tuple[str, object]]:
    """Yield the column name and value of every non-null cell in the flattened root table."""
    kinds = kinds_by_path(records)
    for record in records:
        column_paths = {(): ()}
        for segments, value in nodes(record):
            if not in_array(segments) and value is not None:
                type_suffix = (kind(value),) if len(kinds[path(segments)]) > 1 else ()
                column_paths[segments] = (
                    *column_paths[segments[:-1]],
                    segments[-1],
                    *type_suffix,
                )
                if kind(value) != "struct":
                    yield ".".join(column_paths[segments]), value


def clean_key(key: str) -> str:
    return "".join(c for c in key if c == "_" or unicodedata.category(c)[0] in "LN")


def sanitize_keys(value: object) -> object:
    if isinstance(value, list):
        return [sanitize_keys(element) for element in value]
    if not isinstance(value, dict):
        return value
    cleaned = {clean_key(key): sanitize_keys(child) for key, child in value.items()}
    if len(cleaned) < len(value):
        raise KeyCollisionError
    return cleaned


def drop_fields(
    record: dict, fields_to_drop: Iterable[tuple[str, str]], normalize_key=str
) -> dict:
    def filter_fields(parent: str, fields: dict) -> dict:
        return {
            key: value
            for key, value in fields.items()
            if (normalize_key(parent), normalize_key(key)) not in fields_to_drop
        }

    return {
        key: filter_fields(key, value) if isinstance(value, dict) else value
        for key, value in record.items()
    }


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


DROPPED_FIELDS = (("responseelements", "version"), ("requestparameters", "maxitems"))


def validate_log_file(body: str | None) -> tuple[str, int | None, list[dict]]:
    """Return a log file's status, first invalid line number and cleaned records."""
    if body is None:
        return "unreadable", None, []
    records = []
    for line_no, line in enumerate(split_lines(body)):
        if (envelope := parse(line)) is INVALID:
            return "malformed_json", line_no, []
        try:
            elements = at(sanitize_keys(envelope), "Records", of_kind="array")
        except KeyCollisionError:
            return "duplicate_key", line_no, []
        if elements is None or not all(
            isinstance(element, dict) for element in elements
        ):
            return "bad_envelope", line_no, []
        records += [drop_fields(element, DROPPED_FIELDS) for element in elements]
    return "ok", None, records


def gunzip(content: bytes) -> str | None:
    try:
        return gzip.decompress(content).decode()
    except (OSError, EOFError, zlib.error, ValueError):
        return None


def is_log(key: str | None) -> bool:
    return bool(re.match("AuditLogs/[0-9]{12}/Trail/", key or ""))


def flat_key(key: str) -> str:
    return "flatfiles/" + key.replace("/", "")


def parse_notification_key(payload: str) -> str | None:
    encoded = at(parse(payload), "Records", 0, "s3", "object", "key")
    return None if encoded is None else unquote_plus(encoded)


def flat_records(data_dir: str) -> list[tuple[dict, dict]]:
    """Return a (row, record) pair for each flat line that parses as a JSON object."""
    parsed = [(row, parse(row["line"])) for row in table_rows(data_dir, "flat_lines")]
    return [(row, record) for row, record in parsed if isinstance(record, dict)]


def accepted_records(data_dir: str) -> Iterator[tuple[dict, int, dict]]:
    """Yield (file row, record index, cleaned record) for each record in the valid log files."""
    for file in table_rows(data_dir, "log_files"):
        if is_log(file["object_key"]):
            for record_no, record in enumerate(validate_log_file(file["body"])[2]):
                yield file, record_no, record


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def infer_type(values: list) -> str:
    """Infer the merged type of the values, e.g. ``choice<long,struct<a:null>>``."""
    alternatives = []
    for name, group in sorted(
        group_by_key((kind(v), v) for v in values if v is not None).items()
    ):
        if name == "array":
            name = f"array<{infer_type([element for array in group for element in array])}>"
        elif name == "struct":
            fields = sorted(
                group_by_key(
                    field for value in group for field in value.items()
                ).items()
            )
            name = f"struct<{','.join(f'{key}:{infer_type(field_values)}' for key, field_values in fields)}>"
        alternatives.append(name)
    text = ",".join(alternatives) or "null"
    return f"choice<{text}>" if len(alternatives) > 1 else text


def total(values: list) -> float | None:
    """Sum numbers, string lengths or booleans (true counts as 1). Return None for arrays."""

    def to_number(value: object) -> float:
        if isinstance(value, JsonNumber):
            return int(value.text) if value.kind == "long" else float(value.text)
        return len(value) if isinstance(value, str) else value

    return None if isinstance(values[0], list) else float(sum(map(to_number, values)))


def pseudonymize_records(
    records: list[dict], key_names: list[str], secret: str
) -> list[tuple[int, dict]]:
    """Return a (replacement count, pseudonymized record) pair for each record."""
    sensitive_keys = set(map(ascii_lower, key_names))
    replaced = []
    sensitive_values = {
        value
        for segments, value in nodes(records)
        if ascii_lower(str(segments[-1])) in sensitive_keys
        and isinstance(value, str)
        and value
    }

    def hash_if_sensitive(text: str) -> str:
        if text not in sensitive_values:
            return text
        replaced.append(text)
        return hashlib.sha256((secret + text).encode()).hexdigest()

    def pseudonymize(value: object) -> object:
        if isinstance(value, dict):
            return {key: pseudonymize(child) for key, child in value.items()}
        if isinstance(value, str):
            token_pattern = "(?s).+" if value in sensitive_values else '[^ /"]+'
            return re.sub(
                token_pattern, lambda match: hash_if_sensitive(match[0]), value
            )
        return list(map(pseudonymize, value)) if isinstance(value, list) else value

    results = []
    for record in map(pseudonymize, records):
        results.append((len(replaced), record))
        replaced.clear()
    return results
