"""Tests for pseudonymizing flat files. All names, key IDs and the secret are synthetic."""

import gzip
import hashlib

import pytest

from auditlake.cli import main
from tests.support.buckets import put, put_flat_file


def hidden(text):
    return hashlib.sha256(f"s3cret{text}".encode()).hexdigest()


def read_gzip_lines(path):
    return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]


def test_pseudonymize_command_reads_secret_from_file(spark, tmp_path):
    put_flat_file(tmp_path / "lake" / "flatfiles", "f", {"user": "ann"})
    (secret_path := tmp_path / "secret").write_text("s3cret\n")
    main(
        [
            "pseudonymize",
            str(tmp_path / "lake"),
            str(tmp_path / "copy"),
            str(secret_path),
            "user",
        ]
    )
    assert read_gzip_lines(tmp_path / "copy" / "f.gz") == [
        f'{{"user": "{hidden("ann")}"}}'
    ]
