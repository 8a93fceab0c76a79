"""Fuzz tests for the JSON text functions on thousands of inputs, most deliberately corrupted."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from auditlake.functions import json_text
from auditlake.functions.json_values import is_json, parse_strict
from tests.support import made_up, plain

KEYS = made_up.CLEAN_KEYS + made_up.DIRTY_KEYS + [":", '\\":', "a\\\\", ",", "}", "1.5"]
CORRUPTION_TOKENS = [
    *'"\\:,{}[] \t\r0-.eEx',
    "\x01",
    "\u2028",
    '":"',
    "null",
    "\\u00",
    "//",
]


def has_valid_keys_and_strings(text):
    """Return False for JSON with duplicate keys or lone surrogates, whose meaning is undefined."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise KeyError
        return dict(pairs)

    try:
        json.dumps(
            json.loads(text, object_pairs_hook=reject_duplicate_keys),
            ensure_ascii=False,
        ).encode()
    except (KeyError, UnicodeEncodeError):
        return False
    except ValueError:
        pass
    return True


@pytest.fixture(scope="module")
def texts(spark):
    rng, generated = Random(5), set()
    while len(generated) < 12_000:
        text = made_up.random_json_value(rng, KEYS, depth=4)
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *CORRUPTION_TOKENS])
                + text[pos + rng.randint(0, 1) :]
            )
        generated.add(text)
    rows = [(text,) for text in sorted(generated) if has_valid_keys_and_strings(text)]
    return spark.createDataFrame(rows, "text string")


def evaluate_json_functions(texts, *functions, only_valid=False):
    df = texts.filter(is_json(F.col("text"))) if only_valid else texts
    df = df.checkpoint().select(
        "text", *(function(F.col("text")) for function in functions)
    )
    return [(text, plain.parse(text), *values) for text, *values in df.collect()]


def paths_and_kinds(value):
    return [
        (steps, plain.kind(child))
        for steps, child in [((), value), *plain.nodes(value)]
    ]


def test_both_parsers_accept_exactly_standard_json(texts):
    results = evaluate_json_functions(
        texts, is_json, lambda text: parse_strict(text).isNotNull()
    )
    assert (
        0.2
        < sum(value is not plain.INVALID for _, value, *_ in results) / len(results)
        < 0.8
    )
    for text, value, is_valid, is_parsed in results:
        assert is_valid == is_parsed == (value is not plain.INVALID), text


def test_sanitize_keys_preserves_values_and_validity_and_is_idempotent(texts):
    def sanitize_twice(text):
        return json_text.sanitize_keys(json_text.sanitize_keys(text))

    for text, value, sanitized, sanitized_twice in evaluate_json_functions(
        texts, json_text.sanitize_keys, sanitize_twice
    ):
        if value is plain.INVALID:
            assert plain.parse(sanitized) is plain.INVALID, text
            continue
        assert sanitized == sanitized_twice, text
        try:
            expected = plain.canonical_json(plain.sanitize_keys(value))
        except plain.KeyCollisionError:
            assert not has_valid_keys_and_strings(sanitized), text
        else:
            assert plain.canonical_json(plain.parse(sanitized)) == expected, text


def test_shape_preserves_validity_paths_and_types(texts):
    for text, value, shape in evaluate_json_functions(texts, json_text.shape_of):
        if value is plain.INVALID:
            assert plain.parse(shape) is plain.INVALID, text
        else:
            assert paths_and_kinds(plain.parse(shape)) == paths_and_kinds(value), text


def test_escaped_strings_and_id_lists_do_not_create_new_shapes(spark):
    records = [
        {"policy": json.dumps({"id": n}), "ids": [f"i-{n}", f"é{n}"]} for n in range(5)
    ]
    lines_df = spark.createDataFrame(
        [(json.dumps(record),) for record in records], "line string"
    )
    assert lines_df.select(json_text.shape_of(F.col("line"))).distinct().count() == 1


def test_keys_depth_and_ascii_serialization_of_valid_json(texts):
    functions = json_text.all_keys, json_text.nesting_depth, json_text.to_ascii_line
    for text, value, keys, depth, line in evaluate_json_functions(
        texts, *functions, only_valid=True
    ):
        assert keys == plain.collect_keys(value), text
        assert depth == max(
            len(steps) + (kind in ("struct", "array"))
            for steps, kind in paths_and_kinds(value)
        )
        assert line.isascii() and line.isprintable(), text
        assert plain.canonical_json(plain.parse(line)) == plain.canonical_json(
            value
        ), text


def test_extract_array_elements_preserves_values(texts):
    def wrap_and_extract(text):
        envelope = F.concat(F.lit('{"Records":['), text, F.lit(","), text, F.lit("]}"))
        return json_text.extract_array_elements(envelope, "Records")

    for text, value, elements in evaluate_json_functions(
        texts, wrap_and_extract, only_valid=True
    ):
        actual = [plain.canonical_json(plain.parse(element)) for element in elements]
        assert actual == [plain.canonical_json(value)] * 2, text
