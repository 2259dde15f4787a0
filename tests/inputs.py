"""Builders for test messages, logs and archives. All test data is synthetic."""

import base64
import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scorewire.sources.topics import TopicFolder

START_TIME = datetime(2024, 3, 4, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_COLUMNS = {
    "msg_offset": pa.int64(),
    "msg_partition": pa.int64(),
    "topic": pa.string(),
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
    "msg_ts": _TIMESTAMP_TYPE,
    "ts_type": pa.int32(),
}
_TABLE_COLUMNS = {
    "risk_topic": _MESSAGE_COLUMNS,
    "change_topic": _MESSAGE_COLUMNS,
    "app_log": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "server_name": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
    },
    "text_files": {"file_id": pa.int64(), "file_text": pa.string()},
    "customer_export": {
        "email": pa.string(),
        "birth_day": pa.string(),
        "exported_at": _TIMESTAMP_TYPE,
    },
    "search_terms": {"term_id": pa.int64(), "term": pa.string()},
}

MessageValue = str | bytes | None


def time_at(**delta: float) -> datetime:
    """Return `START_TIME`, which is a Monday, plus the given time delta."""
    return START_TIME + timedelta(**delta)


def as_bytes(value: MessageValue) -> bytes | None:
    return value.encode() if isinstance(value, str) else value


def b64(value: str | bytes) -> str:
    return base64.b64encode(as_bytes(value)).decode()


def compact(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def risk(customer, score, time=START_TIME) -> str:
    """Build risk JSON in the application's format. A non-datetime `time` is used unchanged."""
    if isinstance(time, datetime):
        precision = "microseconds" if time.microsecond % 1000 else "milliseconds"
        time = time.isoformat(timespec=precision).replace("+00:00", "Z")
    return compact(customer=customer, score=score, riskDate=time)


def make_envelope(
    *elements: str | bytes, key: str = "Customer", score=0.0, **fields
) -> str:
    """Build a change envelope that writes the elements to a sorted set."""
    entries = [{"element": b64(element), "score": score} for element in elements]
    return compact(key=b64(key), **fields, zSetEntries=entries)


def make_profile_message(email, birth_day, **extra_fields) -> str:
    """Build a change message that saves a customer profile."""
    return make_envelope(compact(email=email, birthDay=birth_day, **extra_fields))


def _write_parquet(table: str, rows: list[tuple], file: Path) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(_TABLE_COLUMNS[table], row)) for row in rows]
    temp_file = file.with_name(f".{file.name}")
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(_TABLE_COLUMNS[table])), temp_file
    )
    temp_file.rename(file)


class Archive:
    """Builder that collects rows and writes them as an archive. Offsets increase in call order."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {table: [] for table in _TABLE_COLUMNS}

    def _message(
        self,
        table: str,
        value: MessageValue,
        arrival_time: datetime,
        partition: int = 0,
        offset: int | None = None,
        key: MessageValue = None,
    ) -> "Archive":
        offset = len(self.rows[table]) if offset is None else offset
        message = (
            offset,
            partition,
            table,
            as_bytes(key),
            as_bytes(value),
            arrival_time,
            1,
        )
        self.rows[table].append(message)
        return self

    def risk(
        self, value: MessageValue, arrival_time: datetime = START_TIME, **position
    ) -> "Archive":
        return self._message("risk_topic", value, arrival_time, **position)

    def reading(
        self, customer: str, score: float, time: datetime = START_TIME
    ) -> "Archive":
        """Add a risk reading whose arrival time equals its event time."""
        return self.risk(risk(customer, score, time), time)

    def change(
        self, value: MessageValue, arrival_time: datetime = START_TIME, **position
    ) -> "Archive":
        return self._message("change_topic", value, arrival_time, **position)

    def log_file(
        self,
        file_id: int,
        lines: Iterable[str],
        server: str = "app-1",
        landed: datetime = START_TIME,
    ) -> "Archive":
        numbered_lines = enumerate(lines, start=1)
        self.rows["app_log"] += [
            (file_id, line_no, line, server, landed) for line_no, line in numbered_lines
        ]
        return self

    def exported(
        self, email: str | None, birth_day: str | None, time=START_TIME
    ) -> "Archive":
        self.rows["customer_export"].append((email, birth_day, time))
        return self

    def text_files(self, *texts: str) -> "Archive":
        self.rows["text_files"] = list(enumerate(texts))
        return self

    def search_terms(self, *terms: str | None) -> "Archive":
        self.rows["search_terms"] = list(enumerate(terms))
        return self

    def write(self, folder: Path, files: int = 1) -> str:
        """Write each table's rows round-robin across files, so files are not clustered by time."""
        for table, rows in self.rows.items():
            for i in range(files):
                _write_parquet(
                    table,
                    rows[i::files],
                    folder / f"{table}.parquet" / f"part-{i}.parquet",
                )
        return str(folder)


class LiveTopic:
    """A file-backed topic that tests can publish messages to between job runs."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.source = TopicFolder(str(folder))
        self._delivered = 0

    def deliver(self, *messages: tuple[MessageValue, datetime]) -> None:
        """Publish (value, arrival time) messages as a single file."""
        archive = Archive()
        for value, arrival_time in messages:
            archive.risk(value, arrival_time, offset=self._delivered)
            self._delivered += 1
        file = Path(self.source.path) / f"{uuid.uuid4().hex}.parquet"
        _write_parquet("risk_topic", archive.rows["risk_topic"], file)


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it."""
    commits = [
        file for file in (checkpoint / "commits").glob("*") if file.name.isdigit()
    ]
    if commits:
        last_commit = max(commits, key=lambda file: int(file.name))
        for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            file.unlink(missing_ok=True)
