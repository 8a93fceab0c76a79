"""Generate small synthetic audit tables. All names, keys, addresses and malformed text are fake.

Values are drawn from narrow ranges so that ties, nulls, duplicates and boundary cases are common.
The data is skewed: one principal accounts for a third of all events.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us")
RESOURCE_TYPE = pa.struct(
    [("arn", pa.string()), ("type", pa.string()), ("account_id", pa.string())]
)
COLUMN_TYPES = {
    "event_time": TIMESTAMP_TYPE,
    "delivered_at": TIMESTAMP_TYPE,
    "written_at": TIMESTAMP_TYPE,
    "received_at": TIMESTAMP_TYPE,
    "created_at": TIMESTAMP_TYPE,
    "disabled_at": TIMESTAMP_TYPE,
    "labelled_at": TIMESTAMP_TYPE,
    "read_only": pa.bool_(),
    "mfa": pa.bool_(),
    "suspicious": pa.bool_(),
    "resources": pa.list_(RESOURCE_TYPE),
    "bytes_out": pa.int64(),
    "notice_id": pa.int64(),
    "label_id": pa.int64(),
    "line_no": pa.int32(),
    "content": pa.binary(),
}

ACCOUNTS = ["000011110000", "000011110001", "000099990000"]
PRINCIPALS = [
    "user/ann",
    "user/Ann",
    "user/bo",
    "user/zoë",
    "user/😀",
    "user/ｚ",
    "role/a",
    "role/b",
    "",
]
ADDRESSES = [
    *(
        "10.1.2.3",
        "10.1.9.9",
        "10.200.0.1",
        "192.0.2.255",
        "255.255.255.255",
        "0.0.0.0",
    ),
    *("010.1.2.3", "10.1.2.256", "10.1.2.3\n", "2001:db8::1", "host.example", "", None),
]
# The first timestamp is just before the daylight saving time gap in some time zones.
PEAK_TIMES = [
    datetime(2024, 3, day, hour, 55)
    for day, hour in ((10, 1), (1, 0), (24, 23), (30, 9))
]

# Values and keys as JSON text.
NUMBERS = """
    1 -0 1.0 1.50 1e-07 2E+3 9223372036854775807 -9223372036854775808 9223372036854775808
    123456789012345678901234567890123456789012345 0.1234567890123456789
""".split()
STRINGS = [
    *('"1"', '""', '"true"', '" x "', r'"{\"a-b\": [1.0]}"', '":"', r'"a\":"'),
    *(
        r'"donn\u00E9es"',
        '"données 203.0.113.77"',
        '"203x0.113.77"',
        r'"\ud83d\ude42\/\b\u007f"',
    ),
    *('"line\u2028🙂\\n\\\\"', r'"shared-\u0061rtifacts"', '"null"'),
]
SCALARS = [*NUMBERS, "true", "false", "null", *STRINGS]
CLEAN_KEYS = "a,A,b,long,struct,val,,é,m²,𝐀,_row_key,batch_id,version".split(",")
DIRTY_KEYS = [
    *("x-y", "k:v", " p ", r"q\"\\", "e\u0301t"),
    *(r"\u00e9\u0301z", "🙂o", r"\ud83d\ude42p", "c.d"),
]

VALID_LINE = '{"Records":[{"eventID":"good"}]}'
INVALID_BODIES = [
    VALID_LINE + "\n{bad",
    VALID_LINE + "\n\n" + VALID_LINE,
    VALID_LINE + VALID_LINE,
    VALID_LINE + " x",
    VALID_LINE + "]",
    '{\n "Records": []\n}',
    "\n",
    "\ufeff" + VALID_LINE,
    '{"Records":[{"a":NaN}]}',
    '{"Records":[{"a":01}]}',
    "{'Records':[]}",
    '{"Records":[{"a\tb":1}]}',
    '{"Records":[{"a\\qb":1}]}',
    ' "unterminated',
    '{"Records":[{"a-b":1,"ab":2}]}\n{bad',
    '{"Records":[],"Re-cords":[]}',
    '{"Records":[{"l":[{"-":1,"+":2}]}]}',
    '{"x":1}',
    '{"records":[]}',
    '{"Records":null}',
    '{"Records":{}}',
    '{"Records":"[]"}',
    '{"Records":[{"eventID":"kept"},3,1.50,"{}",null,[1.0,{"a":"b"}],true]}',
    '{"Records":[null]}',
    "[]",
    "null",
    '-12\n1e3\n"a-b"\n99999999999999999999\ntrue',
]
VALID_EDGE_CASE_BODIES = [
    "",
    '{"Records":[]}\n',
    '{"Re-cords":[{"a":1}],"other":{"Records":3}}',
    f" {VALID_LINE}\r\n{VALID_LINE} \r\n",
    '{ "Records" : [ { "x-y" : [ 1 , { } ] , "b" : { "c d" : 1.0 } } ] }',
    '{"Records":[{"responseelements":{"\\u0076ersion":1,"n":1e400}}]}',
    '{"Records":[{"deep":' + '{"d-":[' * 12 + "1" + "]}" * 12 + "}]}",
]
EDGE_CASE_FILE_NAMES = [
    "_hidden.json.gz",
    ".dot",
    "a b+c:100%.gz",
    "x%2Fy.gz",
    "été.gz",
    "a/bc",
    "ab/c",
    "*[1]",
    "n" * 120 + "/" + "é" * 60,
]


def write_tables(folder: Path, seed: int) -> None:
    rng = Random(seed)
    events = audit_events(rng)
    files = log_files(rng)
    tables = {
        "audit_events": events,
        "log_files": files,
        "flat_lines": flat_lines(rng, events, files),
        "gzip_objects": gzip_objects(files),
        "object_notices": object_notices(rng, files),
        "digest_files": digest_files(rng, files),
        "access_keys": access_keys(rng),
        "triage_labels": triage_labels(rng, events),
        "accounts": [
            {"account_id": ACCOUNTS[0], "account_name": "one", "environment": "prod"},
            {"account_id": ACCOUNTS[1], "account_name": "two", "environment": None},
        ],
        "ip_ranges": [
            {
                "cidr": cidr,
                "network_name": f"net {cidr}",
                "category": rng.choice(["vpn", None]),
            }
            for cidr in (
                *(
                    "10.0.0.0/8",
                    "10.1.0.0/16",
                    "10.1.77.1/16",
                    "10.1.2.3/32",
                    "128.0.0.0/1",
                ),
                *(
                    "10.1.2.0/33",
                    "10.1.2.0/024",
                    "10.01.2.0/24",
                    "10.1.2.0",
                    "::/0",
                    "0.0.0.0/0",
                ),
            )
        ],
    }
    tables["audit_events"] = events + generate_user_setup_events(rng)
    for name, rows in tables.items():
        write_table(folder, name, rows)


def generate_user_setup_events(rng: Random) -> list[dict]:
    """Generate user, policy and access key setup events in random order, often with tied times."""
    actions = ("CreateUser", "AttachUserPolicy", "CreateAccessKey")
    return [
        _random_event(rng, f"setup{index:x}") | {"event_name": rng.choice(actions)}
        for index in range(300)
    ]


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(column, COLUMN_TYPES.get(column, pa.string())) for column in rows[0]]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def audit_events(rng: Random, count: int = 2400) -> list[dict]:
    rows = {}
    for index in range(count):
        event = _random_event(rng, f"{rng.getrandbits(24):06x}{index:x}")
        rows[event["event_id"], event["delivered_at"]] = event
        if rng.random() < 0.1:
            redelivered = rng.choice([event, _random_event(rng, event["event_id"])])
            redelivered = redelivered | {
                "delivered_at": event["delivered_at"]
                + timedelta(days=rng.randint(1, 20))
            }
            rows[redelivered["event_id"], redelivered["delivered_at"]] = redelivered
    rows_with_duplicates = [
        *rows.values(),
        *rng.sample(list(rows.values()), count // 20),
    ]
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_event(rng: Random, event_id: str) -> dict:
    choice = rng.choice
    offset = choice([0, 60, 300, 600, 1800, 3600]) * rng.randint(0, 3) + choice(
        [0, 0, 0, 1, -1, 0.5]
    )
    jitter = (
        timedelta(hours=rng.randint(0, 600)) if rng.random() < 0.15 else timedelta()
    )
    event_time = choice(PEAK_TIMES) + timedelta(seconds=offset) + jitter
    lag = choice([-2.5, 0, 90, 3600, 3600.5, 3601, 86400 * 12])
    event_name = choice(
        [
            *["ConsoleLogin", "AssumeRole"] * 3,
            *("StopLogging", "StartLogging", "RunInstances", "TerminateInstances"),
            *("AuthorizeIngress", "PutBucketPolicy", "GetObject", "getobject"),
        ]
    )
    resource_type = {
        "Sto": "Trail",
        "Sta": "Trail",
        "Run": "Instance",
        "Ter": "Instance",
    }.get(event_name[:3], "Key")
    resources = [
        {
            "arn": choice(
                [
                    f"arn:{rng.randint(0, 150 if resource_type == 'Instance' else 4)}",
                    None,
                ]
            ),
            "type": choice([resource_type, resource_type, "Object", None]),
            "account_id": None,
        }
        for _ in range(rng.randint(0, 3))
    ]
    temp_key_id = f"TK{rng.randint(0, 150)}"
    return {
        "event_id": event_id,
        "event_time": event_time,
        "delivered_at": event_time + timedelta(seconds=lag),
        "account_id": choice(ACCOUNTS),
        "region": choice(["north-1", "North-1", "a/b=c %", "007"]),
        "event_source": choice(["iam", "storage", "keys", ""]),
        "event_name": event_name,
        "read_only": choice([True, False, None]),
        "identity_type": choice(["User", "Role", "Root", "Service", None]),
        "principal": (
            "role/scanner" if rng.random() < 1 / 3 else choice([*PRINCIPALS, None])
        ),
        "caller_account_id": choice([*ACCOUNTS, None]),
        "access_key_id": choice(
            [temp_key_id, temp_key_id, "LK1", f"LK{rng.randint(2, 400)}", None]
        ),
        "mfa": choice([True, False, None]),
        "source_ip": choice([*ADDRESSES, f"10.9.9.{rng.randint(0, 9)}"]),
        "user_agent": choice(
            ["\\N", "\\", "a\\tb\\\\n", ' "x",y\t', "\r\n", "\x00é🙂", "", None]
        ),
        "error_code": choice(
            [None, None, None, "AccessDenied", "AccessDenied", "Throttling", ""]
        ),
        "error_message": choice(
            [f"Retry in {rng.randint(1, 9)} ms", "No", " ", "", None]
        ),
        "request_parameters": _random_request(rng, event_name),
        "response_elements": choice(
            [
                *[
                    json.dumps(
                        {"credentials": {"accessKeyId": f"TK{rng.randint(0, 120)}"}}
                    )
                ]
                * 4,
                *(
                    '{"credentials":{"accessKeyId":7}}',
                    '{"credentials":{"accessKeyId":"TK1"}',
                    "[]",
                    None,
                ),
            ]
        ),
        "resources": choice(
            [resources, resources, [*resources, None, *resources], None]
        ),
        "bytes_out": choice([rng.randint(0, 10**12), None]),
    }


def _random_request(rng: Random, event_name: str) -> str | None:
    choice = rng.choice
    if event_name == "AuthorizeIngress":
        ranges = [
            {"cidrIp": "0.0.0.0/0"},
            {"cidrIp": "::/0"},
            {"cidrIp": "10.0.0.0/8"},
            "::/0",
            None,
        ]
        ports = [22, "0443", -1, 123456, 1.5, "", " 1", True, None]
        rule = {
            "ipProtocol": choice(["tcp", -1]),
            "fromPort": choice(ports),
            "toPort": choice(ports),
            "ipRanges": {"items": choice([rng.sample(ranges, 2), ranges[0]])},
        }
        request = {
            "groupId": choice(["g", 1]),
            "ipPermissions": {"items": choice([[None, rule, rule], rule])},
        }
    elif event_name == "PutBucketPolicy":
        statement = {
            "Effect": choice(["Allow", "Deny"]),
            "Principal": choice(["*", ["*"], {"a": "*"}]),
        }
        policy = {
            "Statement": choice([[statement, "x", None, statement, {}], statement, []])
        }
        policy_value = choice(
            [policy, json.dumps(policy), json.dumps(policy)[:-1], [policy], None]
        )
        request = {
            "bucketName": choice([f"b{rng.randint(0, 40)}", 3]),
            "policy": policy_value,
        }
    else:
        request = {"roleArn": choice([*PRINCIPALS, f"role/{rng.randint(0, 30)}", 5])}
    return choice([*[json.dumps(request)] * 8, json.dumps(request)[:-1], None])


def access_keys(rng: Random) -> list[dict]:
    timestamps = [datetime(2024, 1, 1), datetime(2024, 3, 18), *PEAK_TIMES]
    return [
        {
            "access_key_id": f"LK{index}",
            "principal": rng.choice(PRINCIPALS),
            "created_at": rng.choice(timestamps),
            "disabled_at": rng.choice([None, None, rng.choice(timestamps)]),
        }
        for index in range(1, 120)
    ]


def triage_labels(rng: Random, events: list[dict]) -> list[dict]:
    """Generate labels from the source IP, with a small fraction flipped or set to null."""
    labels = []
    for index, event in enumerate(rng.choices(events, k=900)):
        suspicious = (event["source_ip"] or "").startswith("10.1.") != (
            rng.random() < 0.02
        )
        labels.append(
            {
                "label_id": index,
                "event_id": event["event_id"] if index else "unknown event",
                "labelled_at": rng.choice(PEAK_TIMES),
                "suspicious": rng.choice([*[suspicious] * 9, None]),
            }
        )
    return labels


def random_json_value(rng: Random, keys: list[str], depth: int) -> str:
    """Generate a random JSON value, built as text to preserve unusual number formatting."""
    type_sample = rng.random()
    if depth == 0 or type_sample < 0.5:
        return rng.choice(SCALARS)
    if type_sample < 0.7:
        elements = [
            random_json_value(rng, keys, depth - 1) for _ in range(rng.randint(0, 3))
        ]
        return f"[{','.join(elements)}]"
    return _format_json_object(
        rng,
        {
            key: random_json_value(rng, keys, depth - 1)
            for key in rng.sample(keys, rng.randint(0, 2))
        },
    )


def _format_json_object(rng: Random, fields: dict[str, str]) -> str:
    colon = rng.choice([":", ":", ": ", " : "])
    return (
        "{" + ",".join(f'"{key}"{colon}{value}' for key, value in fields.items()) + "}"
    )


def _random_record(
    rng: Random, keys: list[str], sep: str, event_ids: list[str], day: int
) -> str:
    choice = rng.choice
    timestamps = ["2024-04-01T09:30:00Z"] * 6 + [
        *(
            "2024-03-10T02:30:00Z",
            "2024-04-31T09:30:00Z",
            "2024-04-01T24:00:00Z",
            "0000-01-01T00:00:00Z",
        ),
        *("2024-04-01T09:30:60Z", "2024-04-01T09:30:00.5Z", "2024-04-01T09:30:00Z\\n"),
    ]
    resource = choice(
        [
            '{"ARN":"x","type":"Key","labels":["l",1,"l"]}',
            '{"ARN":1,"type":2,"labels":"l"}',
            "{}",
        ]
    )
    session = _format_json_object(
        rng, {f"mfa{sep}used": choice(["true", "false", '"true"', "1"])}
    )
    tags = {f"tag{rng.randint(0, 30)}": choice(['"v"', "null"]) for _ in range(2)}
    fields = {
        "eventID": choice(
            [*(f'"{choice(event_ids)}"' for _ in range(6)), '""', "7", "null"]
        ),
        "eventTime": choice([*[f'"{choice(timestamps)}"'] * 9, "5"]),
        "eventName": choice([*['"Get"', '"Put"'] * 3, '""', "[]"]),
        "eventSource": choice(['"iam"', '"IAM"', "1"]),
        "errorCode": choice(['"AccessDenied"', "null"]),
        "userIdentity": f'{{"user{sep}name":{choice(SCALARS)},"session":{session}}}',
        choice(["responseelements", "responseElements"]): choice(
            [
                '{"version":null}',
                '{"n":12.0,"version":{"version":1},"VERSION":2}',
                '"version"',
                '["version"]',
                "null",
            ]
        ),
        choice(
            ["requestparameters", "requestParameters", f"request{sep}parameters"]
        ): choice(
            [
                f'{{"max{sep}items":5,"k":1e-07}}',
                '{"maxitems":1,"maxItems":"2"}',
                '{"a":{"maxitems":1}}',
            ]
        ),
        "apiVersion": ['"2019"', "20", choice(['"x"', "1.0", "21"])][day],
        "edgeDetails": ['{"site":"s","long":1}', choice(['"e"', '{"site":2}']), "3"][
            day
        ],
        "resources": choice([f"[{resource},null,3,{resource}]", "[]", resource]),
        "legacyRoute": choice(["true", "false", '"true"']),
        "tlsDetails": '{"tlsVersion":"1.3"}' if day else "null",
        "tags": _format_json_object(rng, tags),
        "alwaysNull": "null",
        "alwaysEmpty": '{"object":{},"array":[]}',
    }
    fields = {key: value for key, value in fields.items() if rng.random() < 0.85}
    fields |= {
        key: random_json_value(rng, keys[-3:] + keys[:3], 3)
        for key in rng.sample(keys, 1)
    }
    return _format_json_object(rng, fields)


def log_files(rng: Random) -> list[dict]:
    def make_envelope(day: int) -> str:
        count = rng.randint(1, 4)
        records = (
            _random_record(rng, CLEAN_KEYS + DIRTY_KEYS, "-", ["e1", "e2"], day)
            for _ in range(count)
        )
        return '{"Records":[' + ",".join(records) + "]}"

    def make_row(key: str, body: str | None, day: int) -> dict:
        offset = timedelta(days=day, minutes=rng.choice([0, 30, 60, 120, 180]))
        return {
            "object_key": key,
            "delivered_at": datetime(2024, 4, 8) + offset,
            "body": body,
        }

    prefixes = [
        f"AuditLogs/{account}/Trail/{region}/"
        for account in ACCOUNTS[:2]
        for region in "ab"
    ]
    non_log_keys = [
        "AuditLogs/000011110000/Trail-Insight/a/x",
        "AuditLogs/1/Trail/a/x",
        f"x/{prefixes[0]}x",
    ]
    keys = [
        *(prefixes[0] + name for name in EDGE_CASE_FILE_NAMES),
        *non_log_keys,
        "AuditLogs/000011110002/Trail/x",
    ]
    keys += [f"{rng.choice(prefixes)}{index}.json.gz" for index in range(12)]
    files = [
        make_row(
            key,
            "\n".join(make_envelope(index % 3) for _ in range(rng.randint(1, 2))),
            index % 3,
        )
        for index, key in enumerate(keys)
    ]
    bodies = [*INVALID_BODIES, *VALID_EDGE_CASE_BODIES, None]
    return files + [
        make_row(f"{rng.choice(prefixes)}odd{n}", body, n % 3)
        for n, body in enumerate(bodies)
    ]


def flat_lines(rng: Random, events: list[dict], files: list[dict]) -> list[dict]:
    event_ids = [event["event_id"] for event in events[:40]] + [
        f"new{n}" for n in range(60)
    ]
    edge_cases = [
        "",
        "[]",
        '"x"',
        '{"a":1',
        '{"a":1}{"a":2}',
        "[" * 300,
        '{"a":"b"c":"d"}',
        "{}",
    ]
    rows = []
    for index, file in enumerate(files[:5] + files[7:16]):
        day = index % 3
        lines = [
            _random_record(rng, CLEAN_KEYS, "", event_ids, day)
            for _ in range(12 if index else 70)
        ]
        lines.insert(rng.randint(0, len(lines)), edge_cases[index % len(edge_cases)])
        rows += [
            {
                "flat_key": "flatfiles/" + file["object_key"].replace("/", ""),
                "line_no": line_no,
                "written_at": datetime(2024, 4, 1 + 2 * day, index % 2),
                "line": line,
            }
            for line_no, line in enumerate([*lines, lines[0]])
        ]
    return rows


def gzip_objects(files: list[dict]) -> list[dict]:
    valid_gz = gzip.compress((VALID_LINE + "\n").encode())
    multibyte_body = '{"Records":[{"é":1}]}'.encode()
    contents = [
        *(
            gzip.compress(file["body"].encode())
            for file in files
            if file["body"] is not None
        ),
        *(
            valid_gz[:-5],
            valid_gz[:-8] + bytes(4) + valid_gz[-4:],
            valid_gz + valid_gz,
            valid_gz + b"junk",
            b"",
        ),
        *(VALID_LINE.encode(), gzip.compress(b'{"Records":[{"a":"\xff"}]}')),
        gzip.compress(multibyte_body[:15]) + gzip.compress(multibyte_body[15:]),
    ]
    keys = [file["object_key"] for file in files]
    keys += [f"AuditLogs/{ACCOUNTS[0]}/Trail/damaged/{n}" for n in range(len(contents))]
    return [
        {"object_key": key, "delivered_at": datetime(2024, 2, 23), "content": content}
        for key, content in zip(keys, contents)
    ]


def object_notices(rng: Random, files: list[dict]) -> list[dict]:
    prefix = f"AuditLogs/{ACCOUNTS[0]}/Trail/"
    keys = [
        quote_plus(file["object_key"], safe=rng.choice(["", "/"])) for file in files[2:]
    ]
    keys += rng.sample(keys, 20)
    keys += [
        prefix + name
        for name in (
            *(
                "50%25%zz%",
                "%2b+%252F",
                "%+1%-1%4",
                "%ff%C3%A9%E2%82é",
                "%ED%A0%80%F0%9F%99",
                "%C0%AF%F4%90%80%80",
            ),
            *("a/a", "a", "a/../a/a/bc", "a//x", "a/a/bc/x", "%00", "n" * 300),
        )
    ]
    payloads = [
        json.dumps(
            {
                "Records": [
                    {"s3": {"bucket": {"name": "logs"}, "object": {"key": key}}},
                    {},
                ]
            }
        )
        for key in keys
    ]
    payloads += [
        '{"Event":"Test"}',
        payloads[0][:-1],
        payloads[0] + "x",
        '{"Records":[{"s3":{"object":{"key":1}}}]}',
        "",
    ]
    notifications = [
        {
            "notice_id": index,
            "received_at": datetime(2024, 4, rng.randint(1, 14)),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]
    return notifications + rng.sample(notifications, 10)


def digest_files(rng: Random, files: list[dict]) -> list[dict]:
    def make_checksum(text: str | None, mismatch_rate: float) -> str:
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        return (
            "0" * 64
            if rng.random() < mismatch_rate
            else rng.choice([digest, digest.upper()])
        )

    digests = []
    for index in range(90):
        file_entries = [
            {
                "object": file["object_key"],
                "hashValue": make_checksum(file["body"], 0.2),
            }
            for file in rng.sample(files, rng.randint(0, 1))
        ]
        body = {
            "logFiles": [
                *file_entries,
                *file_entries,
                {"object": "gone", "hashValue": rng.choice(["x", 1])},
                None,
            ]
        }
        if index % 45:
            previous = digests[-1] if index < 70 else rng.choice(digests)
            body["previousDigestObject"] = {50: "lost", 80: 7}.get(
                index, previous["digest_key"]
            )
            body["previousDigestHashValue"] = make_checksum(
                previous["body"], 0.1 if index > 45 else 0
            )
        text = {60: json.dumps(body)[:-1], 75: "[]"}.get(index, json.dumps(body))
        digests.append(
            {
                "digest_key": f"d{index}",
                "delivered_at": datetime(2024, 4, 8),
                "body": text,
            }
        )
    return digests
