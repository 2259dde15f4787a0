"""Tests for parsing messages and log lines into records. Malformed inputs are synthetic."""

from datetime import date

from scorewire.operators.rows import to_keyed_json
from scorewire.plans.logs.risk_lines import log_risk
from scorewire.plans.topics.decoding import parse_envelope, parse_risk
from scorewire.records.changes import parse_profiles
from scorewire.records.risk import risk_records
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from tests.compare import assert_rows
from tests.inputs import (
    Archive,
    b64,
    compact,
    make_envelope,
    make_profile_message,
    risk,
)

NULL_RECORD = (None, None, None)


def test_risk_fields_are_read_as_strings_and_fail_independently(spark, tmp_path):
    day = date(2024, 3, 4)
    expected = {
        risk("ann", -3.0): ("ann", "-3.0", day),
        risk(" Ann ", "4.50"): (" Ann ", "4.50", day),
        '{"customer":"a\\u0040b","score":4.50}': ("a@b", "4.5", None),
        '{"customer":7,"score":1e1,"riskDate":17}': ("7", "10.0", None),
        '{"Customer":"ann","score":true,"old":{"score":1}}': (None, "true", None),
        '{"score":{"a":[1]}} with timestamp: 5': (None, '{"a":[1]}', None),
        b'{"customer":"a\xffb"}': ("a�b", None, None),
        risk("ann", 1.0)[:-1]: NULL_RECORD,
        f"[{risk('ann', 1.0)}]": NULL_RECORD,
        "": NULL_RECORD,
        None: NULL_RECORD,
    }
    archive = Archive()
    for value in expected:
        archive.risk(value)
    expected_rows = [
        (0, offset, *fields) for offset, fields in enumerate(expected.values())
    ]
    assert_rows(parse_risk(spark, archive.write(tmp_path)), expected_rows)
    assert_rows(
        spark.sql("SELECT customer, score, riskDate FROM risk_records"),
        expected.values(),
    )


def test_malformed_messages_can_be_dropped(spark, tmp_path):
    archive = (
        Archive().risk("{}").risk("{").risk(None).reading("ann", 1.0).write(tmp_path)
    )
    records_df = risk_records(RISK_TOPIC.read(spark, archive), drop_malformed=True)
    assert_rows(records_df.select("msg_offset", "customer"), [(0, None), (3, "ann")])


def test_envelope_field_type_mismatch_does_not_affect_other_fields(spark, tmp_path):
    archive = (
        Archive()
        .change(make_envelope("x", key="K", ch=False, incr=True, expiredValue=3600))
        .change(make_envelope(key="K", incr="yes", ch=True))
        .change(compact(zSetEntries={"element": "eA=="}, key="Sw=="))
        .change(make_envelope("x", key="K", incr="yes")[:-1])
    )
    parsed_df = parse_envelope(spark, archive.write(tmp_path))
    assert_rows(
        parsed_df.select("key", "expiredValue", "ch", "incr", "zSetEntries"),
        [
            ("Sw==", "3600", "false", True, [("eA==", "0.0")]),
            ("Sw==", None, "true", None, []),
            ("Sw==", None, None, None, None),
            (None, None, None, None, None),
        ],
    )
    assert spark.table("change_envelopes").count() == 4


def test_profile_is_parsed_from_first_entry_and_requires_email_and_birthday(
    spark, tmp_path
):
    ann, bob = (compact(email=name, birthDay="1950-01-02") for name in ("ann", "bob"))
    archive = (
        Archive()
        .change(make_envelope(ann, bob, key="Anything"))
        .change(make_profile_message("", ""))
        .change(make_envelope('{"email":"eve","birth\\u0044ay":"03/14/1950"}'))
        .change(make_envelope(compact(startTime=1), bob))
        .change(make_profile_message("bob", None))
        .change(make_envelope(bob[:-1]))
        .change(make_envelope(bob).replace(b64(bob), "!" + b64(bob)))
        .change(make_envelope())
    )
    profiles_df = parse_profiles(CHANGE_TOPIC.read(spark, archive.write(tmp_path)))
    assert_rows(
        profiles_df.select("email", "birthYear"),
        [("ann", "1950"), ("", ""), ("eve", "03/14/1950")],
    )


def test_risk_log_line_is_parsed_from_first_brace(spark, tmp_path):
    prefix = "INFO: Risk for customer: somebody "
    lines = [
        f"10:00 {prefix}{risk('ann', 4.5)} with timestamp: 1",
        prefix + '{"old":{"score":1},"customer":"bob"}',
        prefix + "no JSON",
        f"{{req=1}} {prefix}{risk('ann', 4.5)}",
        prefix.lower() + risk("ann", 4.5),
    ]
    assert_rows(
        log_risk(spark, Archive().log_file(9, lines).write(tmp_path)),
        [
            (9, 1, "ann", "4.5", date(2024, 3, 4)),
            (9, 2, "bob", None, None),
            (9, 3, *NULL_RECORD),
            (9, 4, *NULL_RECORD),
        ],
    )


def test_published_json_is_compact_preserves_unicode_and_omits_nulls(spark):
    df = spark.createDataFrame([("zoë", None, '19"50')], "a string, b string, c string")
    assert_rows(to_keyed_json(df, "a"), [("zoë", '{"a":"zoë","c":"19\\"50"}')])
