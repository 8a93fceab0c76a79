"""List, fetch, decompress and store whole objects from inside Spark tasks.

Spark's file readers skip names that start with ``_`` or ``.``, fail on names with a colon and
infer the codec from the suffix. Log buckets run into all three, so objects are accessed through
Arrow file systems instead. This module only handles bytes; parsing is left to Spark expressions.
"""

from __future__ import annotations

import errno
import gzip
import hashlib
import json
import math
import re
import sys
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache, reduce
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlake.sources.filesystem import qualify_path
from auditlake.workspace import checkpointed, run_concurrently, materialize_with_metric

_BYTES_PER_BATCH = 2 << 20
_REQUESTS_PER_TASK = 4
_FOLDERS_PER_TRAVERSAL = 256
_KEYS_PER_BATCH = 10_000
_BYTES_PER_TASK = 32 << 20
_REQUEST_COST_BYTES = 4 << 10
_GZIP_LEVEL = 6
_CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ATOMIC_PUT_STORES = ("s3", "gcs")
_PATH_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)
# Matches a year, month or day folder, as in <region>/2024/04/01/.
_DATE_FOLDER_PATTERN = re.compile(r"(?<![^/])(?:19|20)[0-9]{2}/(?:[0-9]{2}/){0,2}")

_LISTING_SCHEMA = (
    "object_key string, size bigint, delivered_at timestamp_ntz, folder string"
)


def list_objects(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    skip_hidden: bool = False,
    keys_per_descent: int = 10_000,
    within: Sequence[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Eagerly and recursively list the objects under ``root`` whose key starts with ``prefix``.

    Columns: ``object_key``, ``size`` and ``delivered_at``, the modification time. Each traversal
    is bounded and defers its remaining folders to the next pass, so a huge subtree is distributed
    across the cluster while a small bucket takes a single pass. ``skip_hidden`` skips files and
    folders whose names start with ``_`` or a dot, as Spark's readers do. ``within`` restricts the
    listing to the given subfolders of ``root``. ``since`` prunes date folders for an earlier year,
    month or day, such as ``2024/03/``.
    """
    store = ObjectStore(qualify_path(spark, root))
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    hidden_prefixes = ("_", ".") if skip_hidden else ()

    def traverse(start_folder: str) -> Iterator[dict]:
        folders = deque([start_folder])
        n_visited = 0
        n_keys = 0
        while (
            folders and n_visited < _FOLDERS_PER_TRAVERSAL and n_keys < keys_per_descent
        ):
            n_visited += 1
            for key, info in store.entries(folders.popleft()):
                n_keys += 1
                if not key.startswith(prefix) or info.base_name.startswith(
                    hidden_prefixes
                ):
                    continue
                if info.is_file:
                    yield {
                        "object_key": key,
                        "size": info.size,
                        "delivered_at": info.mtime,
                    }
                elif info.type == fs.FileType.Directory and not _ends_before(
                    f"{key}/", since
                ):
                    folders.append(f"{key}/")
        yield from ({"folder": folder} for folder in folders)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_folders = (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        for rows in batched(
            chain.from_iterable(map(traverse, start_folders)), _KEYS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    parallelism = spark.sparkContext.defaultParallelism
    start_folders = (
        [prefix[: prefix.rfind("/") + 1]]
        if within is None
        else [f"{folder}/" for folder in within]
    )
    folder_col = F.get(
        F.lit(start_folders).cast("array<string>"), F.col("id").cast("int")
    ).alias("folder")
    pending = spark.range(
        len(start_folders), numPartitions=min(len(start_folders), parallelism) or 1
    ).select(folder_col)
    listings, n_pending = [], 1
    while n_pending:
        entries = pending.mapInArrow(list_folders, _LISTING_SCHEMA)
        entries, n_pending = materialize_with_metric(
            checkpointed, entries, F.count("folder")
        )
        listings.append(entries.where(F.col("folder").isNull()).drop("folder"))
        pending = entries.select("folder").dropna().repartition(parallelism)
    return reduce(DataFrame.union, listings)


def _ends_before(folder: str, day: date | None) -> bool:
    date_match = day and _DATE_FOLDER_PATTERN.search(folder)
    return (
        bool(date_match)
        and date_match[0] < f"{day.year:04d}/{day:%m/%d}/"[: len(date_match[0])]
    )


def list_bucket_objects(
    spark: SparkSession,
    buckets: str,
    names: Sequence[str],
    prefix: str = "",
    since: date | None = None,
) -> DataFrame:
    """Run ``list_objects`` on each named bucket and add a ``bucket`` column.

    ``buckets`` is a URI template such as ``s3a://{bucket}``.
    """
    resolve_root = _bucket_root_resolver(spark, buckets)

    def list_bucket(name: str) -> DataFrame:
        objects = list_objects(spark, resolve_root(name), prefix, since=since)
        return objects.withColumn("bucket", F.lit(name))

    empty_df = (
        spark.createDataFrame([], f"bucket string, {_LISTING_SCHEMA}")
        .drop("folder")
        .limit(0)
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, list_bucket, sorted(set(names))),
        empty_df,
    )


def list_folder_keys(root: Column, folder: Column) -> Column:
    """List the keys of the objects directly in ``folder`` under a fully qualified ``root``.

    Unlike ``list_objects``, this is a column expression, so Spark applies filters before listing.
    """

    def list_keys(roots: pa.Array, folders: pa.Array) -> pa.Array:
        get_store = cache(ObjectStore)
        keys = [
            [key for key, info in get_store(root).entries(f"{folder}/") if info.is_file]
            for root, folder in zip(roots.to_pylist(), folders.to_pylist())
        ]
        return pa.array(keys, pa.list_(pa.string()))

    return F.arrow_udf(list_keys, "array<string>")(root, folder)


def read_object_text(root: Column, key: Column) -> Column:
    """Return the ``body`` from ``fetch_texts`` as a column expression; see ``list_folder_keys``."""
    return _read_with_udf(root, key, lambda store, key: decompress_text(store.get(key)))


def read_file_text(root: Column, key: Column) -> Column:
    """Read a file's text as Spark does: infer the codec from the suffix and fail if corrupt."""

    def read_text(store: ObjectStore, key: str) -> str:
        try:
            with pa.input_stream(
                store.open(key), _CODECS.get(key.rpartition(".")[2])
            ) as stream:
                return stream.read().decode("utf-8-sig", "replace")
        except OSError as error:
            raise OSError(f"Cannot read the file {key}.") from error

    return _read_with_udf(root, key, read_text)


def _read_with_udf(
    root: Column, key: Column, read_text: Callable[[ObjectStore, str], str | None]
) -> Column:
    def fetch_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_store = cache(ObjectStore)

        def fetch(root: str, key: str) -> tuple[str | None]:
            return (read_text(get_store(root), key),)

        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for columns in batches:
                for results in _batch_by_size(_a_few_ahead(pool, fetch, columns)):
                    yield pa.array([text for (text,) in results], pa.string())

    return F.arrow_udf(fetch_batches, "string")(root, key)


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing so that each task downloads roughly the same amount of data."""
    total_cost_bytes = (
        listing.agg(F.sum(F.col("size") + _REQUEST_COST_BYTES)).first()[0] or 0
    )
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(
        max(parallelism, math.ceil(total_cost_bytes / _BYTES_PER_TASK)), "object_key"
    )


def fetch_texts(keys: DataFrame, root: str) -> DataFrame:
    """Download and decompress each ``object_key``, adding ``found`` and ``body``.

    ``body`` is null if the object is missing or corrupt. Any other error fails the task, so
    that Spark retries it.
    """
    store = ObjectStore(qualify_path(keys.sparkSession, root))

    def fetch(key: str) -> tuple[bool, str | None]:
        content = store.get(key)
        return content is not None, decompress_text(content)

    return map_objects(keys, fetch, ["object_key"], "found boolean, body string")


def decompress(objects: DataFrame, report_dir: str | None = None) -> DataFrame:
    """Replace the gzipped ``content`` column with its decompressed text, ``body``.

    ``body`` is null if the data is truncated, fails its checksum or is not valid UTF-8. Multiple
    gzip members are concatenated, and empty input gives an empty string. If ``report_dir`` is set,
    tasks also write a JSON file there with the ``object_key`` of each corrupt object.
    """
    report_store = report_dir and ObjectStore(
        qualify_path(objects.sparkSession, report_dir)
    )

    def decompress_object(key: str, content: bytes | None) -> tuple[str | None]:
        text = decompress_text(content)
        if text is None and report_store:
            report = json.dumps({"object_key": key}).encode()
            report_store.put(f"{hashlib.sha256(report).hexdigest()}.json", report)
        return (text,)

    return map_objects(
        objects, decompress_object, ["object_key", "content"], "body string"
    )


def store_objects(
    objects: DataFrame, root: str, compress: bool = True, truncate_stale: bool = False
) -> DataFrame:
    """Write each non-null ``content`` to its ``path`` and add a ``stored_bytes`` column.

    Writes are lazy and run when the result is computed. Each is atomic and deterministic, so task
    retries and reruns are idempotent. With ``truncate_stale``, a null ``content`` overwrites any
    existing object at its path with empty content.
    """
    store = ObjectStore(qualify_path(objects.sparkSession, root))

    def put(path: str | None, content: bytes | None) -> tuple[int | None]:
        if content is None and truncate_stale and path and store.has(path):
            store.put(path, _maybe_compress(b"", compress))
        if content is None:
            return (None,)
        data = _maybe_compress(content, compress)
        store.put(path, data)
        return (len(data),)

    binary_df = objects.withColumn("content", F.col("content").cast("binary"))
    return map_objects(binary_df, put, ["path", "content"], "stored_bytes bigint")


def fetch_from_buckets(
    objects: DataFrame, buckets: str, path: str = "path"
) -> DataFrame:
    """Like ``fetch_texts``, but read each row's ``path`` from its own ``bucket``.

    ``buckets`` is a URI template such as ``s3a://{bucket}``.
    """
    get_store = bucket_store_factory(objects.sparkSession, buckets)

    def fetch(bucket: str, key: str) -> tuple[bool, str | None]:
        content = get_store(bucket).get(key)
        return content is not None, decompress_text(content)

    return map_objects(objects, fetch, ["bucket", path], "found boolean, body string")


def store_in_buckets(
    objects: DataFrame, buckets: str, compress: bool = True
) -> DataFrame:
    """Like ``store_objects``, but write each row to its ``path`` in its own ``bucket``."""
    get_store = bucket_store_factory(objects.sparkSession, buckets)

    def put(bucket: str, path: str, content: bytes) -> tuple[int]:
        data = _maybe_compress(content, compress)
        get_store(bucket).put(path, data)
        return (len(data),)

    binary_df = objects.withColumn("content", F.col("content").cast("binary"))
    return map_objects(
        binary_df, put, ["bucket", "path", "content"], "stored_bytes bigint"
    )


def _bucket_root_resolver(spark: SparkSession, buckets: str) -> Callable[[str], str]:
    prefix, placeholder, suffix = buckets.partition("{bucket}")
    if not placeholder:
        raise ValueError(
            f"{buckets!r} must hold {{bucket}} in place of a bucket's name."
        )
    prefix = (
        prefix if ":" in prefix else qualify_path(spark, f"{prefix}~").removesuffix("~")
    )

    def resolve_root(bucket: str) -> str:
        # Bucket names come from untrusted messages, so escape them to prevent path traversal.
        return (
            prefix
            + (quote(bucket, safe="") if bucket.strip(".") else f"%00{bucket}")
            + suffix
        )

    return resolve_root


def bucket_store_factory(
    spark: SparkSession, buckets: str
) -> Callable[[str], ObjectStore]:
    """Return a function, for use in tasks, that maps a bucket name to a cached ``ObjectStore``."""
    resolve_root = _bucket_root_resolver(spark, buckets)
    stores = {}

    def get_store(bucket: str) -> ObjectStore:
        if bucket not in stores:
            stores[bucket] = ObjectStore(resolve_root(bucket))
        return stores[bucket]

    return get_store


def _maybe_compress(content: bytes, compress: bool) -> bytes:
    return gzip.compress(content, _GZIP_LEVEL, mtime=0) if compress else content


def decompress_text(content: bytes | None) -> str | None:
    """Decompress gzip data to text. Return None if it is missing, corrupt or not valid UTF-8."""
    if content is None:
        return None
    try:
        return gzip.decompress(content).decode("utf-8")
    except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
        return None


def map_objects(
    df: DataFrame, work: Callable[..., tuple], input_cols: list[str], output_ddl: str
) -> DataFrame:
    """Apply ``work`` to each row, append its results as columns and drop ``content``.

    Output rows are batched by byte size.
    """
    passthrough_fields = [field for field in df.schema if field.name != "content"]
    passthrough_cols = [field.name for field in passthrough_fields]
    result_schema = StructType.fromDDL(output_ddl)
    result_arrow_schema = to_arrow_schema(result_schema)

    def append_results(rows: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        for field, values in zip(result_arrow_schema, zip(*results)):
            rows = rows.append_column(field, pa.array(values, field.type))
        return rows

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                rows, columns = batch.select(passthrough_cols), [
                    batch[name] for name in input_cols
                ]
                for results in _batch_by_size(_a_few_ahead(pool, work, columns)):
                    yield append_results(rows[: len(results)], results)
                    rows = rows[len(results) :]

    return df.mapInArrow(
        process_partition, StructType(passthrough_fields + result_schema.fields)
    )


def _batch_by_size(results: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, n_bytes = [], 0
    for result in results:
        batch.append(result)
        n_bytes += sum(len(value) for value in result if isinstance(value, str))
        if n_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _a_few_ahead(
    pool: ThreadPoolExecutor, work: Callable, columns: Sequence[pa.Array]
) -> Iterator:
    """Yield each row's result in order, prefetching at most one result per pool thread."""
    futures: deque = deque()
    for args in zip(*(column.to_pylist() for column in columns)):
        futures.append(pool.submit(work, *args))
        if len(futures) == _REQUESTS_PER_TASK:
            yield futures.popleft().result()
    yield from (future.result() for future in futures)


class ObjectStore:
    """Key-based access to the objects under a root URI."""

    def __init__(self, uri: str) -> None:
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._filesystem = fs.LocalFileSystem()
            root = "/" + location.lstrip("/")
        else:
            arrow_uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            )
            self._filesystem, root = fs.FileSystem.from_uri(arrow_uri)
        self._root = root.rstrip("/") + "/"
        self._is_local = scheme == "file"

    def _path(self, key: str) -> str | None:
        """Resolve ``key`` to a path under the root, or return None if it is invalid.

        Keys come from untrusted messages, so they are validated to prevent path traversal.
        """
        key = _as_local_path(key) if self._is_local else key
        is_valid = "\0" not in key and not {"", ".", ".."} & set(key.split("/"))
        return self._root + key if is_valid else None

    def has(self, key: str) -> bool:
        path = self._path(key)
        return path is not None and self._filesystem.get_file_info(path).is_file

    def entries(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the direct children of ``folder``, which must end in a slash or be "" (root)."""
        if (child_path := self._path(f"{folder}name")) is None:
            return
        selector = fs.FileSelector(
            child_path.removesuffix("/name"), allow_not_found=True
        )
        for info in self._filesystem.get_file_info(selector):
            path = info.path.removeprefix(self._root)
            yield _as_key(path) if self._is_local else path, info

    def open(self, key: str) -> pa.NativeFile:
        """Open an existing object for random-access reads."""
        return self._filesystem.open_input_file(self._path(key))

    def get(self, key: str) -> bytes | None:
        if (path := self._path(key)) is None:
            return None
        try:
            with self._filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except OSError as error:
            if (
                error.errno in _PATH_NOT_FOUND_ERRNOS
                or not self._filesystem.get_file_info(path).is_file
            ):
                return None
            raise

    def put(self, key: str, data: bytes) -> None:
        path = write_path = self._path(key)
        if path is None:
            raise ValueError(f"Cannot store an object under the key {key!r}.")
        if self._filesystem.type_name not in _ATOMIC_PUT_STORES:
            folder = path.rpartition("/")[0]
            self._filesystem.create_dir(folder)
            write_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with self._filesystem.open_output_stream(
            write_path, compression=None
        ) as stream:
            stream.write(data)
        if write_path != path:
            self._filesystem.move(write_path, path)


def _as_local_path(key: str) -> str:
    """Escape empty key segments, as in ``a//b``, because local folder names cannot be empty."""
    return re.sub(r"(?<![^/])(?:%00)*(?![^/])", r"\g<0>%00", key)


def _as_key(path: str) -> str:
    return re.sub(r"(?<![^/])((?:%00)*)%00(?![^/])", r"\1", path)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
