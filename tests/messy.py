"""Generate a small archive of dirty test data. All records, including corrupt ones, are synthetic.

The data is skewed, with one customer accounting for a third of the rows, and contains many
duplicate messages. Timestamps are coarse-grained so that ties and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from scorewire import settings
from tests.inputs import (
    Archive,
    MessageValue,
    time_at,
    b64,
    compact,
    make_envelope,
    risk,
)

# Lower the thresholds so that a few hundred rows exercise the code paths meant for billions.
LARGE_SCALE_SETTINGS = {
    settings.LARGE_GROUP_ROWS.key: 20,
    settings.BROADCAST_BYTES.key: 0,
    settings.INLINE_TERMS.key: 2,
    settings.SMALL_PART_BYTES.key: 0,
    settings.REPLAY_BYTES_PER_CORE.key: 4_500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_HOT_CUSTOMER = "kiosk@test.example"
_EMAILS = [f"user{i}@test.example" for i in range(25)]
_EDGE_CASE_EMAILS = [
    "",
    " user1@test.example",
    "USER2@test.example",
    "zoë@test.example",
    'a"b\\c',
    "😀",
]
_BIRTH_DAYS = ["1950-01-02", "1950-06-07", "1961-03-04", "1948-12-31", "1955"]
_EDGE_CASE_BIRTH_DAYS = [
    "",
    "03/14/1950",
    "14-03-1950",
    " 1950-01-02",
    "1950-02-30",
    "2070-01-01",
    1950,
]
_SCORES = [-7.5, -5.0, -4.99, -2.0, -1.25, -0.0, 0.0, 0.5, 3, 5.0]
_EDGE_CASE_SCORES = [
    "4.50",
    "NaN",
    "4,5",
    "",
    "1e999",
    " 1",
    "01",
    True,
    None,
    250.0,
    [1],
]
_EDGE_CASE_TIMES = [
    "2024-03-05",
    "2024-03-05 10:00:00",
    "2024-02-30T00:00:00.000Z",
    "soon",
    17,
    None,
]
_STEPS = [
    [500],
    [480, 520, 480],
    [0, 999_999_999],
    [510, 510, 490, 700],
    [],
    [1, "2"],
    [10**9],
]
_LAGS = [
    timedelta(0),
    timedelta(seconds=2),
    timedelta(minutes=-5),
    timedelta(minutes=-5, microseconds=-1),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=9),
]
_MALFORMED_VALUES = [
    None,
    "",
    " ",
    "<probe/>",
    "[1]",
    "null",
    "{}",
    '{"customer":"a",',
    b"\xff\xfe{",
]
_PLAIN_LINES = [
    "",
    "\ufeffINFO: started",
    "INFO: Session opened {id=7}",
    "FINE: nothing, not even SEVERE: trouble",
    "SEVERE: Scoring failed",
    "\tat app.Scorer.weigh(line 86)",
    "\tat app.Sets.put(line 12)",
    "Caused by: app.LinkLost: 100% [gone]",
    "Caused by: ",
    "WARNING: Risk for customer: nobody",
    "INFO: Risk for customer: none",
]
_LINE_PREFIXES = ["INFO: Risk for customer: x "] * 4 + [
    "{req=1} INFO: Risk for customer: x ",
    "info: risk for customer: x ",
    "FINE: Sent ",
    "",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.12 else common_values)

    def email(self) -> str:
        return (
            _HOT_CUSTOMER
            if self.random() < 1 / 3
            else self.mostly(_EMAILS, _EDGE_CASE_EMAILS)
        )

    def time(self) -> datetime:
        # Day 6 falls on a US daylight saving time transition.
        day = self.choice([0, 3, 5, 6, 7, 14, 21, 28, 29, 41, 42, 45, 56])
        return time_at(
            days=day,
            minutes=10 * self.randrange(15),
            microseconds=self.mostly([0], [1, -1]),
        )

    def risk(self, time: datetime) -> str:
        local_time = time.astimezone(timezone(timedelta(hours=-9, minutes=-30)))
        event_time = self.mostly(
            [time], [local_time, local_time, time.replace(year=1968), *_EDGE_CASE_TIMES]
        )
        # Keep scores low for a whole day at a time to produce streaks.
        score = self.mostly(_SCORES[:5] if time.day % 2 else _SCORES, _EDGE_CASE_SCORES)
        payload = risk(self.email(), score, event_time)
        return self.mostly(
            [payload],
            [json.dumps(json.loads(payload)), f" {payload} and more", payload[:-9]],
        )

    def element(self) -> str | bytes:
        email = self.email()
        stop_ms = int(self.time().timestamp() * 1000)
        birth_day = self.mostly(_BIRTH_DAYS, _EDGE_CASE_BIRTH_DAYS)
        phone = self.mostly([None, "", f"+0{email}"], [f"+0{self.randrange(12)}"])
        profile = compact(
            email=email.replace("user7", "User7"), birthDay=birth_day, phone=phone
        )
        activity = compact(
            startTime=stop_ms - 9000,
            stopTime=self.mostly([stop_ms], [-1, "x", 10**14]),
            customer=email,
            stepMillis=_STEPS[len(profile) % len(_STEPS)],
        )
        escaped_profile = profile.replace("birthDay", "birth\\u0044ay")
        edge_cases = [compact(email=email), profile[:-1], escaped_profile, b"\xff", ""]
        return self.mostly([profile, profile, activity, email], edge_cases)

    def change(self) -> MessageValue:
        draw = self.random()
        if draw < 0.05:
            return self.choice(_MALFORMED_VALUES)
        if draw < 0.2:
            return compact(
                key=self.mostly([b64(f"Cache:{self.randrange(25)}")], ["!", None]),
                value=self.mostly([b64(str(self.random()))], ["a", "", None]),
                expiredType=self.choice(["NONE", "SECOND", "MS", None]),
                expiredValue=self.choice(
                    [600, 600_000, 10**9, 10**10, -1, "600", None]
                ),
            )
        payload = make_envelope(
            *(self.element() for _ in range(self.mostly([1], [0, 3]))),
            key=self.choice(["Customer", "Visits:a:b", ""]),
            score=self.mostly([1.0, 2.5, -4], ["x", "3", None]),
            existType=self.choice(["NONE", "NX", "XX", None]),
            incr=self.mostly([True, False], ["true", None, 1]),
        )
        corrupted_payloads = (
            payload.replace('"element":"', f'"element":"{prefix}')
            for prefix in ("!", "\\r\\n")
        )
        non_array_payload = payload.replace(
            '"zSetEntries":', '"zSetEntries":7,"other":'
        )
        return self.mostly(
            [payload],
            [
                payload.replace("=", ""),
                payload[:-2],
                non_array_payload,
                *corrupted_payloads,
            ],
        )

    def line(self, risk_payloads: list[str]) -> str:
        if self.random() < 0.6:
            return self.choice(_PLAIN_LINES)
        millis = self.mostly([int(self.time().timestamp() * 1000)], ["none", 10**14, 0])
        suffix = self.choice(["", f" with timestamp: {millis}"])
        payload = self.mostly(risk_payloads, [self.risk(self.time())])
        return self.choice(_LINE_PREFIXES) + payload + suffix


def generate_messy_archive(seed: int) -> Archive:
    rng = _RandomDataGenerator(seed)
    archive = Archive()
    risk_payloads = []

    def generate_partition_offset(index: int) -> dict[str, int]:
        partition = rng.mostly([0], [1, 5])
        return {"partition": partition, "offset": index + partition * 2**32}

    for i in range(700):
        time = rng.time()
        risk_payloads.append(rng.risk(time))
        value = rng.mostly(
            [risk_payloads[-1]],
            [rng.choice(risk_payloads), rng.choice(_MALFORMED_VALUES)],
        )
        key = rng.mostly([rng.email()], [None, b"\xff", _HOT_CUSTOMER.upper()])
        archive.risk(
            value,
            time + rng.mostly(_LAGS[:1], _LAGS),
            key=key,
            **generate_partition_offset(i),
        )
    for i in range(700, 800):
        archive.risk(
            risk(_HOT_CUSTOMER, 1.5, time_at(days=7)),
            time_at(days=7),
            **generate_partition_offset(i),
        )
    for i in range(400):
        archive.change(rng.change(), rng.time(), **generate_partition_offset(i))

    for file_id, n_lines in enumerate([200, 1, 40, 40, 80, 80]):
        lines = [rng.line(risk_payloads) for _ in range(n_lines)]
        for copy_index in range(3 if n_lines == 40 else 1):
            archive.log_file(
                file_id + 100 * copy_index, lines, f"app-{file_id % 2}", rng.time()
            )
    for _ in range(50):
        birth_day = rng.mostly(_BIRTH_DAYS, [None, *map(str, _EDGE_CASE_BIRTH_DAYS)])
        exported_at = time_at(days=rng.choice([-9, -2]))
        archive.exported(
            rng.mostly([rng.email()], [None, "gone"]), birth_day, exported_at
        )
    fragments = [
        "a",
        "b",
        "A",
        "\u0430",
        " ",
        "\n",
        "\r",
        "\r\n",
        "\u2028",
        "\x0b",
        "\x85",
    ]
    archive.text_files(*("".join(rng.choices(fragments, k=i % 9)) for i in range(60)))
    terms = [
        "a",
        "",
        None,
        "SEVERE: ",
        "SEVERE: ",
        ".*",
        "%",
        "[gone]",
        "\\",
        "ë",
        "😀",
        _HOT_CUSTOMER,
    ]
    return archive.search_terms(*terms, "occurs nowhere")
