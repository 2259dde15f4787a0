"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output for tests.

A job's query is the `.sql` file with the job's name, next to its module. The queries favor
simplicity over scalability and share no code with the jobs. They read the archive's tables by
name, along with the CTEs in `DECODED_CTES`.
"""

from collections.abc import Callable
from importlib import resources

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_MAX_JSON_DEPTH = 6

# Patterns over hex-encoded bytes that match a complete UTF-8 character or a truncated sequence.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_TRUNCATED_SEQUENCE = (
    f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?"
)


def _decode_utf8_sql(blob_expr: str) -> str:
    return f"""CASE WHEN try(decode({blob_expr})) IS NOT NULL THEN try(decode({blob_expr}))
        ELSE decode(unhex(array_to_string(list_transform(
            regexp_extract_all(hex({blob_expr}), '{_UTF8_CHARACTER}|{_UTF8_TRUNCATED_SEQUENCE}|..'),
            lambda unit: if(regexp_full_match(unit, '{_UTF8_CHARACTER}'), unit, 'EFBFBD')), ''))) END"""


def _decode_base64_sql(text_expr: str) -> str:
    stripped = rf"regexp_replace({text_expr}, '\s', '', 'g')"
    base64_char = "[A-Za-z0-9+/]"
    base64_pattern = (
        f"({base64_char}{{4}})*({base64_char}{{2}}(==)?|{base64_char}{{3}}=?)?"
    )
    return f"""CASE WHEN regexp_full_match({stripped}, '{base64_pattern}')
        THEN try(from_base64({stripped} || repeat('=', (4 - length({stripped}) % 4) % 4))) END"""


def _parse_json_object_sql(text_expr: str) -> str:
    nested_pattern = ""
    for _ in range(_MAX_JSON_DEPTH):
        nested_pattern = rf'|\{{(?:[^{{}}"]|{_JSON_STRING_PATTERN}{nested_pattern})*\}}'
    return rf"try_cast(regexp_extract({text_expr}, '(?s)^[ \t\r\n]*({nested_pattern[1:]})', 1) AS JSON)"


def _parse_number_sql(text_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_expr}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast({text_expr} AS DOUBLE)) THEN try_cast({text_expr} AS DOUBLE) END"""


_RISK_FIELDS_SQL = rf"""
    (body ->> 'customer') AS customer,
    (body ->> 'score') AS score,
    {_parse_number_sql("(body ->> 'score')")} AS score_value,
    CASE WHEN regexp_matches((body ->> 'riskDate'), '^\d{{4}}-\d\d-\d\d($|T| )')
        THEN try_cast((body ->> 'riskDate')[:10] AS DATE) END AS "riskDate",
    CASE WHEN regexp_full_match((body ->> 'riskDate'),
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast((body ->> 'riskDate') AS TIMESTAMPTZ)))
        END AS risk_time"""

_MESSAGE_FIELDS_SQL = f"""msg_partition, msg_offset, msg_value,
    make_timestamp(epoch_us(msg_ts)) AS msg_ts, {_decode_utf8_sql("msg_value")} AS msg_text"""

_FROM_FIRST_OBJECT_SQL = r"""regexp_extract(line_text, '(?s)[{]\s*".*')"""

DECODED_CTES = rf"""
risk_messages AS (
    SELECT *, {_parse_json_object_sql("msg_text")} AS body
    FROM (SELECT {_MESSAGE_FIELDS_SQL}, {_decode_utf8_sql("msg_key")} AS key_text FROM risk_topic)
), risk_records AS (
    SELECT *, {_RISK_FIELDS_SQL} FROM risk_messages
), readings AS (
    SELECT msg_partition, msg_offset, msg_ts, customer, risk_time, score_value AS score
    FROM risk_records
    WHERE customer <> '' AND score_value IS NOT NULL AND risk_time IS NOT NULL
), on_time_readings AS (
    SELECT * FROM readings
    WHERE msg_ts BETWEEN risk_time - INTERVAL 5 MINUTE AND risk_time + INTERVAL 24 HOUR
), log_records AS (
    SELECT *, contains(line_text, 'INFO: Risk for customer: ') AS is_marked, {_RISK_FIELDS_SQL}
    FROM (
        SELECT *, {_parse_json_object_sql("regexp_extract(line_text, '(?s)[{].*')")} AS body FROM app_log
    )
), log_objects AS (
    SELECT *, {_RISK_FIELDS_SQL} FROM (SELECT *, {_parse_json_object_sql(_FROM_FIRST_OBJECT_SQL)} AS body FROM app_log)
), scorings AS (
    SELECT customer, risk_time, score, bool_or(is_message) AS in_topic,
        bool_or(NOT is_message) AS in_log, min(seen) AS first_seen
    FROM (
        SELECT customer, risk_time, score, true AS is_message, msg_ts AS seen FROM readings
        UNION ALL
        SELECT customer, risk_time, score_value, false, make_timestamp(epoch_us(landed_at))
        FROM log_records
        WHERE is_marked AND customer <> '' AND score_value IS NOT NULL AND risk_time IS NOT NULL
    )
    GROUP BY ALL
), change_messages AS (
    SELECT *, {_parse_json_object_sql("msg_text")} AS body FROM (SELECT {_MESSAGE_FIELDS_SQL} FROM change_topic)
), envelope_fields AS (
    SELECT *,
        (body ->> 'key') AS key, (body ->> 'value') AS value,
        (body ->> 'expiredType') AS "expiredType", (body ->> 'expiredValue') AS "expiredValue",
        (body ->> 'existType') AS "existType", (body ->> 'ch') AS ch,
        CASE WHEN json_type(body, 'incr') = 'BOOLEAN' THEN (body ->> 'incr') = 'true' END AS incr,
        CASE WHEN json_type(body, 'zSetEntries') = 'ARRAY' THEN list_transform(
            json_extract(body, '$.zSetEntries[*]'),
            lambda entry: {{'element': (entry ->> 'element'), 'score': (entry ->> 'score')}}
        ) END AS "zSetEntries"
    FROM change_messages
), envelopes AS (
    SELECT *, {_parse_json_object_sql("payload")} AS payload_body
    FROM (
        SELECT *, {_decode_utf8_sql("key_bytes")} AS store_key, {_decode_utf8_sql("value_bytes")} AS value_text,
            {_decode_utf8_sql("payload_bytes")} AS payload
        FROM (
            SELECT *, {_decode_base64_sql("key")} AS key_bytes, {_decode_base64_sql("value")} AS value_bytes,
                {_decode_base64_sql('"zSetEntries"[1].element')} AS payload_bytes
            FROM envelope_fields
        )
    )
), entries AS (
    SELECT *, {_parse_json_object_sql("element_text")} AS element_body, {_parse_number_sql("entry.score")} AS score_value
    FROM (
        SELECT *, {_decode_utf8_sql("element_bytes")} AS element_text
        FROM (
            SELECT *, {_decode_base64_sql("entry.element")} AS element_bytes
            FROM (
                SELECT msg_partition, msg_offset, msg_ts, store_key, "existType", incr,
                    unnest("zSetEntries") AS entry,
                    (generate_subscripts("zSetEntries", 1) - 1)::INTEGER AS entry_no
                FROM envelopes
            )
        )
    )
), profiles AS (
    SELECT *, split_part("birthDay", '-', 1) AS "birthYear"
    FROM (
        SELECT msg_partition, msg_offset, msg_ts, (payload_body ->> 'email') AS email,
            (payload_body ->> 'birthDay') AS "birthDay", (payload_body ->> 'phone') AS phone
        FROM envelopes
    )
    WHERE email IS NOT NULL AND "birthDay" IS NOT NULL
), last_profiles AS (
    SELECT *,
        CASE WHEN regexp_full_match("birthYear", '\d{{4}}') THEN try_cast("birthYear" AS INTEGER)
            END AS birth_year
    FROM profiles
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
), cohort_readings AS (
    SELECT readings.*, birth_year FROM readings LEFT JOIN last_profiles ON customer = email
), pairs AS (
    SELECT customer, score, email, "birthYear",
        risk_records.msg_ts AS risk_ts, profiles.msg_ts AS profile_ts, score_value,
        json_merge_patch('{{}}', json_object(
            'customer', customer, 'score', score, 'email', email, 'birthYear', "birthYear"
        ))::VARCHAR AS pair_json
    FROM risk_records JOIN profiles ON customer = email
), exported AS (
    SELECT email, birth_day, split_part(birth_day, '-', 1) AS "birthYear"
    FROM customer_export
    WHERE email IS NOT NULL AND birth_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY exported_at DESC, birth_day DESC) = 1
), text_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no,
        rtrim(unnest(lines), chr(13) || chr(10)) AS value
    FROM (
        SELECT file_id, regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
        FROM text_files
    )
)"""


def get_reference_sql(job: Callable) -> str | None:
    """Return the full reference query for a job's default parameters, or None if it has none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    return (
        f"WITH {DECODED_CTES}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
    )
