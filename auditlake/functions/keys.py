"""Filter log object keys, decode keys from event notifications and derive output paths."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output prefix for cleaned log files.
FLAT_PREFIX = "flatfiles/"

# Matches the partition prefix of a flat file path, capturing the day and the shard.
FLAT_PARTITION_PATTERN = r"\Aday=([0-9]{4}-[0-9]{2}-[0-9]{2})/shard=([0-9]+)"

_SHARDS_PER_DAY = 16
_UNDATED_RANGES = 64
# Matches a date in a key, as folders (2024/04/01/) or as a timestamp prefix (20240401T0930Z).
_KEY_DATE_PATTERN = "(?<![0-9])((?:19|20)[0-9]{2})/?([0-9]{2})/?([0-9]{2})[/T]"
_FLAT_SUFFIX = ".gz"
_FILE_SUFFIX_PATTERN = r"(?:@([0-9]+))?\.gz\z"
_MAX_NAME_LENGTH = 230
_NAME_CONTINUATION_MARKER = "+/+"


@dataclass(frozen=True)
class LogKeys:
    """Filter for log files, matching keys that start with ``prefix`` followed by ``pattern``.

    Only the literal ``prefix`` is ever listed. The defaults match the log service's delivery path
    for any account. With ``since``, listing skips folders for earlier dates, so its cost does not
    grow with history; late-arriving files there are only picked up by a run without ``since``.
    """

    prefix: str = "AuditLogs/"
    pattern: str = "([0-9]{12})/Trail/"
    since: date | None = None

    @property
    def regex(self) -> str:
        return rf"\A{re.escape(self.prefix)}(?:{self.pattern})"

    def match(self, key: Column) -> Column:
        """Check whether ``key`` is a log file key. The prefix filter supports Parquet pushdown."""
        return key.startswith(self.prefix) & key.rlike(self.regex)


def decode_key(encoded: Column) -> Column:
    """Decode one level of URL form encoding in a key.

    ``+`` becomes a space, escaped bytes are decoded as UTF-8 with U+FFFD for invalid ones, and
    a ``%`` that does not start an escape sequence is left unchanged.
    """
    percents_escaped = F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode recommends one U+FFFD for each byte of an encoded surrogate; Java emits just one.
    return F.url_decode(F.regexp_replace(percents_escaped, "(?i)%ED(?=%[AB])", "%FF"))


def flat_key(object_key: Column) -> Column:
    """Return an object's flat file key: ``FLAT_PREFIX`` plus the object key without slashes.

    Different object keys can collide, such as ``a/bc`` and ``ab/c``.
    """
    return F.concat(F.lit(FLAT_PREFIX), F.replace(object_key, F.lit("/"), F.lit("")))


def extract_key_date(key: Column) -> Column:
    """Return the first date in a key, or null if there is none."""
    date_match = F.regexp_extract(key, _KEY_DATE_PATTERN, 0)
    return F.regexp_replace(date_match, _KEY_DATE_PATTERN, "$1-$2-$3").try_cast("date")


def key_range(key: Column) -> Column:
    """Return a label grouping keys that arrive together: their date, or else a hash bucket."""
    hash_bucket = F.concat(F.lit("hash-"), F.crc32(key) % _UNDATED_RANGES)
    return F.coalesce(extract_key_date(key).cast("string"), hash_bucket)


def get_parent_folder(key: Column) -> Column:
    """Return the parent folder of a key, or ``.`` if the key has no slash."""
    return F.when(key.contains("/"), F.regexp_replace(key, r"/[^/]*\z", "")).otherwise(
        "."
    )


def flat_file_path(key: Column, first_line: Column | None = None) -> Column:
    """Return the flat file path for ``key``: ``day=<day>/shard=<number>/<flat_file_name>``.

    This layout keeps folders from growing with history and allows partition pruning by day. The
    path depends only on the key, so a rerun overwrites the file.
    """
    day = F.coalesce(extract_key_date(key).cast("string"), F.lit("unknown"))
    partition_dir = F.format_string(
        "day=%s/shard=%d/", day, F.crc32(key) % _SHARDS_PER_DAY
    )
    return F.concat(partition_dir, flat_file_name(key, first_line))


def flat_file_name(key: Column, first_line: Column | None = None) -> Column:
    """Return a collision-free file name for ``key`` that no Spark reader skips.

    The key is percent-encoded, including slashes, and given the compression codec's extension.
    A name too long for a file system continues in a subfolder. For a file chunk that starts at
    a nonzero line offset, ``first_line`` is included in the name.
    """
    encoded = F.url_encode(key)
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A_", "%5F"),
        (r"\A\.", "%2E"),
    ):
        encoded = F.regexp_replace(encoded, pattern, replacement)
    name = F.regexp_replace(
        encoded, f".{{{_MAX_NAME_LENGTH}}}", f"$0{_NAME_CONTINUATION_MARKER}"
    )
    if first_line is not None:
        name = F.concat_ws("@", name, F.nullif(first_line, F.lit(0)))
    return F.concat(name, F.lit(_FLAT_SUFFIX))


def parse_key_from_uri(uri: Column) -> Column:
    """Parse the object key from a flat file's URI; the inverse of ``flat_file_name``."""
    return percent_decode(parse_key_from_path(uri))


def parse_key_from_path(path: Column) -> Column:
    """Parse the object key from a flat file's path, which unlike a URI is not double-encoded."""
    name = F.substring_index(
        F.replace(path, F.lit(_NAME_CONTINUATION_MARKER), F.lit("")), "/", -1
    )
    return percent_decode(F.regexp_replace(name, _FILE_SUFFIX_PATTERN, ""))


def parse_first_line_number(uri: Column) -> Column:
    """Parse the starting line number from the URI of a flat file or chunk, defaulting to 0."""
    return F.coalesce(
        F.regexp_extract(uri, _FILE_SUFFIX_PATTERN, 1).try_cast("int"), F.lit(0)
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, treating ``+`` as a literal plus sign."""
    return decode_key(F.replace(text, F.lit("+"), F.lit("%2B")))
