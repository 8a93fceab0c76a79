"""Tests for profiling wide flat tables. All records are synthetic."""

import re

from auditlake.plans.flat_table import FlatTable
from auditlake.plans.profiles import profile_fields
from tests.support.buckets import make_keyed_lines
from tests.support.compare import collect_rows


def test_wide_table_profile_uses_hash_aggregation(spark, tmp_path, name, capsys):
    table = FlatTable(spark, str(tmp_path))
    keys = [f"k{n}" for n in range(150)]
    table.append(
        make_keyed_lines(spark, *({key: 2, "eventName": "Get"} for key in keys)), "1"
    )
    table.append(
        make_keyed_lines(spark, {"k0": 3, "k1": 4.5}, {"k0": 1, "eventName": "Put"}),
        "2",
    )
    table.publish(name)
    profile_df = profile_fields(table, name)

    profile_df.explain()
    assert re.findall(r"(\w+)Aggregate", capsys.readouterr().out)[-1] == "Hash"
    assert sorted(collect_rows(profile_df)) == sorted(
        [
            ("eventName", "string", 151, "1", 2, 453.0),
            ("k0", "long", 3, "1", 2, 6.0),
            ("k1", "double", 1, "2", 0, 4.5),
            *((key, "long", 1, "1", 1, 2.0) for key in keys[1:]),
        ]
    )
