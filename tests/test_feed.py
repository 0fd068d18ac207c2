"""Tests for feed response parsing. All response bodies, including malformed ones, are synthetic."""

import json
import random
import time
from datetime import date
from decimal import Decimal

from tests.awkward import damaged
from tests.builders import REPORT_DATE, make_dataframe, utc_timestamp, reply
from tests.comparing import to_sorted_tuples
from tranchebook.sources import feed

EXPECTED_REJECT_REASONS = {
    '{"positions": []}': None,
    ' {"page": -1.5e3, "positions": [{"wal": "tbd"}, 7]}\r\n': None,
    '{"positions": null, "positions": []}': None,
    '{"p\\u006fsitions": [{"a": 1, "a": 2}]}': None,
    None: "bad_json",
    "": "bad_json",
    "  ": "bad_json",
    "<html>Try again</html>": "bad_json",
    '{"positions": [{"wal": 1}, {"wal"': "bad_json",
    '{"positions": []} trailing': "bad_json",
    '{"positions": []}{"positions": []}': "bad_json",
    '{"positions": []}}': "bad_json",
    '{"positions": []},"end":null}': "bad_json",
    '{"positions": []},"x":{}': "bad_json",
    '{"positions": []': "bad_json",
    "{'positions': []}": "bad_json",
    '{"positions": [NaN]}': "bad_json",
    '{"positions": [01]}': "bad_json",
    '{"positions": [1.]}': "bad_json",
    '{"positions": [1,]}': "bad_json",
    '{"positions": [], 12: 3}': "bad_json",
    '{"positions": ["raw\ttab"]}': "bad_json",
    '"never closed': "bad_json",
    '{"positions": []}"': "bad_json",
    "null": "missing_key",
    "3": "missing_key",
    '"{\\"positions\\": []}"': "missing_key",
    '[{"positions": []}]': "missing_key",
    '{"Positions": []}': "missing_key",
    '{"positions": null}': "missing_key",
    '{"positions": "[]"}': "missing_key",
    '{"positions": {}}': "missing_key",
    '{"positions": [], "positions": 1}': "missing_key",
    '{"error": {"positions": []}}': "missing_key",
    '{"basisTransactions": []}': "missing_key",
}


def _parse_responses(spark, *responses: dict):
    return feed.parse_responses(
        make_dataframe(spark, "feed_responses", list(responses))
    )


def test_assigns_expected_reject_reasons(spark):
    parsed_df = _parse_responses(
        spark,
        *[
            reply(response_id, body)
            for response_id, body in enumerate(EXPECTED_REJECT_REASONS)
        ],
    )
    reasons = [
        reason
        for _, reason in to_sorted_tuples(parsed_df.select("response_id", "reason"))
    ]
    assert (
        dict(zip(EXPECTED_REJECT_REASONS, reasons, strict=True))
        == EXPECTED_REJECT_REASONS
    )


def test_matches_strict_json_parser_on_fuzzed_bodies(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_strict(body: str) -> tuple[str | None, list]:
        try:
            value = json.loads(
                body, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return "bad_json", []
        positions = value.get("positions") if isinstance(value, dict) else None
        return (None, positions) if isinstance(positions, list) else ("missing_key", [])

    valid_body = (
        '{"page":10,"positions":[{"sp":"A\\"1\\\\","n":[true]}, null,{"sp":-1.50e+2}]}'
    )
    rng = random.Random(1)
    bodies = [
        damaged(rng, valid_body, '{}[]":,\\ \t\x0c0-1.e=u') for _ in range(20_000)
    ]
    expected = [parse_strict(body) for body in bodies]
    parsed_df = _parse_responses(spark, *map(reply, range(len(bodies)), bodies))
    reasons = [
        reason
        for _, reason in to_sorted_tuples(parsed_df.select("response_id", "reason"))
    ]
    assert dict(zip(bodies, reasons)) == dict(
        zip(bodies, [reason for reason, _ in expected])
    )
    assert to_sorted_tuples(
        feed.position_records(parsed_df).select("response_id", "record_pos", "sp")
    ) == [
        (
            response_id,
            record_pos,
            record["sp"] if isinstance(record.get("sp"), str) else None,
        )
        for response_id, (_, positions) in enumerate(expected)
        for record_pos, record in enumerate(positions, start=1)
        if isinstance(record, dict)
    ]


def test_rejects_failed_requests_even_with_valid_body(spark):
    body = '{"positions": [{}]}'
    statuses = enumerate([None, 400, 399])
    parsed_df = _parse_responses(
        spark,
        *[reply(response_id, body, http_status=code) for response_id, code in statuses],
    )
    assert to_sorted_tuples(
        feed.rejected_replies(parsed_df).select("response_id", "reason", "payload")
    ) == [
        (0, "request_failed", body),
        (1, "request_failed", body),
    ]
    assert to_sorted_tuples(feed.position_records(parsed_df).select("response_id")) == [
        (2,)
    ]


def test_skips_non_objects_and_preserves_record_pos(spark):
    body = (
        '{"positions": [null, {}, 3, "{\\"sp\\": \\"A\\"}", [{}], {"sp": "B"}, true]}'
    )
    records_df = feed.position_records(_parse_responses(spark, reply(1, body)))
    assert to_sorted_tuples(records_df.select("record_pos", "as_of_date", "sp")) == [
        (2, REPORT_DATE, None),
        (6, REPORT_DATE, "B"),
    ]


def test_string_columns_preserve_text_and_numeric_literals(spark):
    cases = {
        '" 12 \\"a\\": 3\\\\"': ' 12 "a": 3\\',
        '"=\\u00e9\\ud83d\\ude00\\n$1"': "=é\U0001f600\n$1",
        '""': "",
        "20240131.0": "20240131.0",
        "1.50E+2": "1.50E+2",
        "-0": "-0",
        "true": None,
        '["A"]': None,
        '{"sp": "A"}': None,
    }
    bodies = [
        f'{{"positions": [{{"sp": "old", "sp": {value}, "SP": "x"}}]}}'
        for value in cases
    ]
    records_df = feed.position_records(
        _parse_responses(spark, *map(reply, range(len(bodies)), bodies))
    )
    assert to_sorted_tuples(records_df.select("response_id", "sp")) == list(
        enumerate(cases.values())
    )


def test_invalid_value_nulls_only_its_own_column(spark):
    body = """{"basisTransactions": [
        {"txnNum": 9007199254740993, "isSettled": true, "quantity": 1234567890123456.78905,
         "tradePrice": " 1e2 ", "tradeDate": "2026-01-29T00:00:00",
         "lastUpdateDateTime": "2026-01-29T14:09:02Z"},
        {"txnNum": "8", "isSettled": "true", "quantity": "tbd", "tradePrice": "NaN",
         "tradeDate": "0000-00-00", "lastUpdateDateTime": "2026-01-29"},
        {"txnNum": 9, "isSettled": 1, "quantity": 1e30, "tradePrice": [1], "tradeDate": 20260129,
         "lastUpdateDateTime": "2026-02-30T14:09:02Z"}]}"""
    records_df = feed.transaction_records(
        _parse_responses(spark, reply(1, body, feed.TRANSACTIONS))
    )
    actual_df = records_df.select(
        "txn_num",
        "is_settled",
        "quantity",
        "trade_price",
        "trade_date",
        "last_update_date_time",
    )
    amount = Decimal("1234567890123456.7891")
    assert to_sorted_tuples(actual_df) == [
        (8, None, None, None, None, None),
        (9, None, None, None, None, None),
        (
            9007199254740993,
            True,
            amount,
            100.0,
            date(2026, 1, 29),
            utc_timestamp(29, 14, 9, 2),
        ),
    ]


def test_large_responses_and_long_values_are_not_truncated(spark):
    name = 'a\\"' * 100_000
    body = (
        '{"positions": [' + '{"wal": 1.5},' * 20_000 + f'{{"issuerName": "{name}"}}]}}'
    )
    records_df = feed.position_records(_parse_responses(spark, reply(1, body)))
    summary_df = records_df.selectExpr(
        "count(*)", "sum(wal)", "max(length(issuer_name))"
    )
    assert to_sorted_tuples(summary_df) == [(20_001, 30_000.0, 200_000)]


def test_profile_fields_counts_duplicate_key_once_using_last_value(spark):
    body = """{"positions": [
        {"a": 1, "a": null, "A": {"nested": 1}}, {"a": null, "a": "null", "": null}, {}, null]}"""
    profile_df = feed.profile_fields(
        _parse_responses(spark, reply(1, body), reply(2, '{"positions": [{"z": 1}'))
    )
    assert to_sorted_tuples(profile_df.drop("endpoint", "request_date")) == [
        ("", 1, 1, 3),
        ("A", 1, 0, 3),
        ("a", 2, 1, 3),
    ]


def test_reads_responses_from_files(spark, tmp_path):
    (tmp_path / "page1.json").write_text(
        '{"positions": [\n{"securityId": "037833100"}\n]}'
    )
    (tmp_path / "page2.json").write_text('{"positions": [')
    parsed_df = feed.parse_responses(
        feed.read_response_files(spark, str(tmp_path), "positions", REPORT_DATE)
    )
    assert to_sorted_tuples(feed.position_records(parsed_df).select("security_id")) == [
        ("037833100",)
    ]
    assert to_sorted_tuples(feed.rejected_replies(parsed_df).select("reason")) == [
        ("bad_json",)
    ]


def test_rejects_large_malformed_body_in_linear_time(spark):
    double_encoded = json.dumps(json.dumps({"positions": [{"sp": "AAA"}] * 60_000}))
    bodies = [double_encoded[:-3], "{" + "1" * 1_000_000 + ": 2}"]
    responses_df = make_dataframe(
        spark, "feed_responses", [reply(n, body) for n, body in enumerate(bodies)]
    )
    start_time = time.monotonic()
    assert (
        to_sorted_tuples(feed.parse_responses(responses_df).select("reason"))
        == [("bad_json",)] * 2
    )
    assert time.monotonic() - start_time < 60
