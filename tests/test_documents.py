"""JSON parsing matches Python's strict parser. The malformed lines are synthetic."""

import json
import math
import random

from hearthline.operators.documents import with_validated_json_fields, with_json_fields
from hearthline.schemas import DOUBLE, LONG, STRING, build_struct
from hearthline.sources.frames import create_local_dataframe
from tests.support import collect_dicts, get_physical_plan

FIELDS = build_struct(n=LONG, x=DOUBLE, s=STRING)

LINES = [
    '{"n": 1, "x": 2.5, "s": "\\u00e9\\n", "other": {"n": [2, null]}}',
    '{"n": "1", "x": "2.5", "s": 3}',
    '{"s": {"s": "inner", "s": 1}, "n": 1.0, "x": 7}',
    '{"n": 1, "n": 2, "x": 1e999, "s": ""}',
    '{"n": [1, {"x": 2}], "x": true, "s": null}',
    '{"n": 99999999999999999999, "x": "NaN", "__checksum__": "own"}',
    " {}\t",
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"__checksum__": 1}] more',
    '{"n": 1,}',
    '{"x": NaN}',
    "{'n': 1}",
    '{"s": "raw\ttab"}',
    '{"s": "\\q"}',
    '[{"n": 1}]',
    "null",
    "",
]


def _parse_expected_record(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        document = None
    n, x, s = (
        document.get(key) if isinstance(document, dict) else None
        for key in FIELDS.names
    )
    return {
        "line": line,
        "is_record": isinstance(document, dict),
        "n": n if type(n) is int and abs(n) < 2**63 else None,
        "x": x if type(x) in (int, float) and math.isfinite(x) else None,
        "s": s if type(s) is str else None,
    }


def _generate_mutated_lines(count):
    rng = random.Random(3)
    for _ in range(count):
        line = rng.choice(LINES[:6])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line))
            inserted = rng.choice(['"', *"{}[],:0e. ", ""])
            line = line[:pos] + inserted + line[pos + rng.randint(0, 2) :]
        yield line


def test_records_and_fields_match_strict_parser(spark):
    lines = create_local_dataframe(
        spark, zip([*LINES, *_generate_mutated_lines(20_000)]), "line string"
    )
    parsed = collect_dicts(with_validated_json_fields(lines, "line", FIELDS))
    assert [row for row in parsed if row != _parse_expected_record(row["line"])] == []


def test_valid_documents_parse_without_validation(spark):
    valid = [
        line
        for line in [*LINES, *_generate_mutated_lines(20_000)]
        if _parse_expected_record(line)["is_record"]
    ]
    parsed = collect_dicts(
        with_json_fields(
            create_local_dataframe(spark, zip(valid), "line string"), "line", FIELDS
        )
    )
    assert [
        row
        for row in parsed
        if {**row, "is_record": True} != _parse_expected_record(row["line"])
    ] == []


def test_filtering_on_fields_does_not_reparse_json(spark, tiny_dir):
    lines = spark.read.parquet(f"{tiny_dir}/backup_lines.parquet")
    validated = with_validated_json_fields(lines, "line", FIELDS)
    parse_count = get_physical_plan(validated).count("from_json")
    assert (
        get_physical_plan(validated.where("is_record AND n > 0")).count("from_json")
        == parse_count
    )
