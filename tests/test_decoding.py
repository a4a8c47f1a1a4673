"""Test strict decoding against Python's JSON parser, using synthetic, deliberately corrupted payloads."""

import json
import random
import re
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import (
    START,
    time_at,
    make_fetch,
    make_df,
    lexicon,
    make_message,
    make_post_json,
    make_archive_row,
)
from threadtone.operators.items import parse_items
from threadtone.operators.messages import encode_posts, parse_messages
from threadtone.operators.serving import serve_batch_predict
from threadtone.schemas import POST_FIELDS

JSON_VALUES = r"""
    null true 0 -0 12 1.0 1e3 1E400 007 +1 NaN -Infinity 'a' nul nullnull
    9223372036854775807 9223372036854775808 -9223372036854775808 253402300799 253402300800 -1
    "" "12" "null" "null'" "'" "a\"b\\" "\u0022\ud83d\uDE00" "\ud83d" "\ude00a" "\\ud83d" "\x" "\'"
    [] [null] ["a",] ["a","null"] ["a",1] [["a"]] "[\"a\"]" {} {"a":1,"a":2} {null:1}
    "2025-02-28T23:59:59" "2025-02-29T00:00:00Z" "2024-02-29T00:00:00.5+05:30" "2025-01-01T24:00:00"
    "2025-01-01T00:00:60" "2025-01-01T00:00:00.1234567" "2025-01-01T00:00:00-00:30" "2025-01-01"
    "2025-01-01T00:00:00+23:59" "2025-01-01T00:00:00+24:00" "2025-01-01T00:00:00Z\n"
""".split() + ['"a\tb"', '"2025-01-01 00:00:00"']
WRAPPER_TEMPLATES = (
    "%s",
    " \n%s\r\t",
    "%s x",
    "%s,",
    "%s]",
    "%s,{}",
    "%s{}",
    "[%s]",
    "\ufeff%s",
    "%s\0",
    "\f%s",
    "%s//",
)
INJECTION_TEMPLATES = (
    '%s,{"closing":true}',
    '%s,{"closing":true}]}',
    '%s],"parts":[{}',
    '%s,{"a":"',
    '{"a":[%s',
    '{"a":["%s',
)

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)


def generate_json_variants(valid_json: str, field_names: list[str]) -> list[str]:
    """Return variants of ``valid_json`` with fields overridden or omitted, and the text wrapped, truncated or corrupted."""
    parsed = json.loads(valid_json)
    variants = [
        f'{valid_json[:-1]}, "{name}": {value} }}'
        for name in (*field_names, "other")
        for value in JSON_VALUES
    ]
    variants += [
        f'{{"{name}": {value}, {valid_json[1:]}'
        for name in field_names[:2]
        for value in JSON_VALUES
    ]
    variants += [
        json.dumps({key: parsed[key] for key in parsed if key != name})
        for name in field_names
    ]
    variants += [
        valid_json.replace(f'"{name}"', f'"{name.upper()}"') for name in field_names
    ]
    variants += [
        template % valid_json for template in WRAPPER_TEMPLATES + INJECTION_TEMPLATES
    ] + ["", " ", *JSON_VALUES]
    variants += [valid_json[:end] for end in range(len(valid_json))]
    rng = random.Random(1)
    for _ in range(1500):
        index = rng.randrange(len(valid_json))
        variants.append(
            valid_json[:index]
            + rng.choice(['"', "\\", *"{}[],: 0.", "null", ""])
            + valid_json[index + 1 :]
        )
    return variants


def parse_strict_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    def validate_utf8(pairs):
        json.dumps(pairs, ensure_ascii=False).encode()
        return dict(pairs)

    try:
        value = json.loads(
            text, parse_constant=reject_constant, object_pairs_hook=validate_utf8
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def string(value):
    return value if isinstance(value, str) else None


def instant(value):
    try:
        parsed = (
            datetime.fromisoformat(value)
            if string(value) and TIMESTAMP_PATTERN.fullmatch(value)
            else None
        )
    except ValueError:
        return None
    return parsed and parsed.replace(tzinfo=parsed.tzinfo or UTC)


def expected_post(text: str) -> dict:
    fields = parse_strict_object(text)
    if fields is None:
        return {"reason": "malformed"}
    parsers = dict(
        zip(POST_FIELDS, [integer, *[string] * 4, integer, integer, instant, instant])
    )
    for name, parse in parsers.items():
        if fields.get(name) is None and name not in ("text", "url"):
            return {"reason": f"missing:{name}"}
        if fields.get(name) is not None and parse(fields[name]) is None:
            return {"reason": f"invalid:{name}"}
    return {"reason": None} | {
        name: parse(fields.get(name)) for name, parse in parsers.items()
    }


def expected_item_reason(text: str) -> str | None:
    fields = parse_strict_object(text)
    if fields is None:
        return "not_found" if text.strip() == "null" else "malformed"
    for name in ("id", "time"):
        if fields.get(name) is None:
            return f"missing:{name}"
    for name in ("id", "time", "title", "text", "url", "by", "score", "descendants"):
        if name not in fields or (fields[name] is None and name in ("text", "url")):
            continue
        value = (string if name in ("title", "text", "url", "by") else integer)(
            fields[name]
        )
        if value is None or (name == "time" and not 0 <= value <= 253402300799):
            return f"invalid:{name}"
    return None


def test_parse_messages_matches_strict_reference_parser(spark):
    payloads = generate_json_variants(
        make_post_json(5, title='a "null", b\\', text="caf\u00e9"), list(POST_FIELDS)
    )
    records = [
        make_message(offset, 5) | {"msg_value": payload.encode()}
        for offset, payload in enumerate(payloads)
    ]
    rows = collect_dicts(parse_messages(make_df(spark, "post_messages", records)))
    assert len(rows) == len(payloads)
    for row in rows:
        expected = expected_post(payloads[row["msg_offset"]])
        assert {name: row[name] for name in expected} == expected, payloads[
            row["msg_offset"]
        ]


def test_invalid_utf8_is_rejected_as_malformed(spark):
    corrupted = [
        make_post_json(1).encode().replace(b"good", invalid)
        for invalid in (b"\xff", b"\xc0\x80", b"\xed\xa0\x80")
    ]
    values = [None, make_post_json(1).encode("utf-16"), *corrupted]
    messages_df = make_df(
        spark,
        "post_messages",
        [make_message(0, 1) | {"msg_value": value} for value in values],
    )
    assert collect_sorted_tuples(parse_messages(messages_df), "reason") == [
        ("malformed",)
    ] * len(values)


def test_large_text_with_escapes_is_not_truncated(spark):
    text = 'say "so"\n\\' * 200_000
    message = make_message(0, 1, text=text)
    truncated_message = message | {
        "msg_offset": 1,
        "msg_value": message["msg_value"][:-500],
    }
    parsed_df = parse_messages(
        make_df(spark, "post_messages", [message, truncated_message])
    )
    assert collect_sorted_tuples(parsed_df, "reason", "text") == [
        (None, text),
        ("malformed", None),
    ]


def test_parse_items_reports_first_validation_error(spark):
    field_names = ["id", "time", "title", "text", "url", "by", "score", "descendants"]
    bodies = generate_json_variants(
        make_fetch(1, 5, by="ann", kids=[1, None, {"a": "b"}], url=None)["body"],
        field_names,
    )
    fetches_df = make_df(
        spark,
        "item_fetches",
        [make_fetch(n, 5) | {"body": body} for n, body in enumerate(bodies)],
    )
    reasons = dict(collect_sorted_tuples(parse_items(fetches_df), "body", "reason"))
    assert reasons == {body: expected_item_reason(body) for body in bodies}


def test_batch_predict_accepts_only_string_arrays(spark):
    bodies = generate_json_variants(
        json.dumps({"texts": ['a "b"', "", "\U0001f600", "null"]}), ["texts"]
    )
    calls = [
        (n, START, "POST", "/api/v1/batch_predict", body)
        for n, body in enumerate(bodies)
    ]
    for row in collect_dicts(
        serve_batch_predict(make_df(spark, "api_calls", calls), lexicon(spark))
    ):
        texts = (parse_strict_object(bodies[row["call_id"]]) or {}).get("texts")
        is_valid = isinstance(texts, list) and all(
            isinstance(text, str) for text in texts
        )
        response_texts = (
            None
            if row["results"] is None
            else [result["text"] for result in row["results"]]
        )
        assert (row["status_code"], response_texts) == (
            (200, texts) if is_valid else (422, None)
        ), bodies[row["call_id"]]


def test_encoding_round_trips(spark):
    times = [
        time_at(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
        datetime(9999, 12, 30, tzinfo=UTC),
    ]
    texts = [None, "", '"\\\n\0\u2028\U0001f600']
    rows = [
        make_archive_row(n, id=-(2**63) + n, text=texts[n], created_at=times[n])
        for n in range(3)
    ]
    posts_df = make_df(spark, "post_archive", rows)
    encoded_df = encode_posts(posts_df)

    assert collect_sorted_tuples(
        parse_messages(encoded_df), *POST_FIELDS
    ) == collect_sorted_tuples(posts_df, *POST_FIELDS)
    for key, value in collect_sorted_tuples(
        encoded_df.select(col("msg_key").cast("string"), "msg_value")
    ):
        fields = json.loads(value)
        assert tuple(fields) == POST_FIELDS
        assert key == str(fields["id"]) and fields["created_at"].endswith("Z")
