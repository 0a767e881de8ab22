"""Test archive jobs against a pure-Python reference. The corrupt archives are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import math
import re
import tarfile
from collections import Counter

import pytest

from roadpulse.plans.features.training import archives_to_training_set
from roadpulse.plans.ingest.downloads import archive_audit, ingest_archives
from roadpulse.plans.live.feeds import stream_ingest_archives
from roadpulse.sources import archives
from roadpulse.sources.stages import COMPLETION_MARKER
from roadpulse.sources.tables import Inputs
from tests.awkward import BOM
from tests.support import (
    assert_same_rows,
    parse_datetime,
    run_reference_query,
    collect_sorted_rows,
    read_table_rows,
    make_tar_gz,
    write_files,
)

LINE = "2020/03/09 07:00,01F0100S,01F0150S,31,90,10\n"
INTACT_ARCHIVE = make_tar_gz(
    [("20200309/a.csv", LINE), ("20200309/b.csv", LINE + "oops\n")]
)


def parse_line(line):
    fields = line.split(",")
    patterns = (r"(-?[0-9]+)?", r"(-?[0-9]+(\.[0-9]+)?)?", r"(-?[0-9]+)?")
    if len(fields) != 6 or not all(map(re.fullmatch, patterns, fields[3:])):
        return None
    converters = (str, str, str, int, float, int)
    values = [
        convert(field) if field else None for convert, field in zip(converters, fields)
    ]
    vehicle_type, speed, volume = (value or 0 for value in values[3:])
    in_range = (
        -(2**31) <= vehicle_type < 2**31
        and math.isfinite(speed)
        and -(2**63) <= volume < 2**63
    )
    return tuple(values) if in_range else None


def reference_read_archives(data_dir):
    """Return the expected readings and audit rows for all archives in ``data_dir``."""
    readings, audit_rows = [], []
    for archive in read_table_rows(data_dir, "daily_archives"):
        path = archive["file_path"]
        try:
            day = dt.datetime.strptime(path[-15:], "%Y%m%d.tar.gz").date()
        except ValueError:
            audit_rows.append((path, None, "bad_name", None, None, None, None))
            continue
        try:
            tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(archive["payload"])))
        except (OSError, EOFError, tarfile.TarError):
            audit_rows.append((path, day, "unreadable", None, None, None, None))
            continue
        files = [member for member in tar if member.isfile()]
        csv_files = [
            file
            for file in files
            if re.search(rf"(^|/){day:%Y%m%d}/.*\.csv$", file.name)
        ]
        texts = [
            tar.extractfile(member).read().decode("utf-8-sig") for member in csv_files
        ]
        lines = [
            parse_line(line)
            for text in texts
            for line in re.split(r"\r?\n", text)
            if line
        ]
        readings += [(path, day, *line) for line in lines if line]
        n_malformed = lines.count(None)
        audit_rows.append(
            (
                path,
                day,
                "ok",
                len(csv_files),
                len(files) - len(csv_files),
                len(lines) - n_malformed,
                n_malformed,
            )
        )
    return readings, audit_rows


def make_archive_rows(payloads):
    return [
        (
            f"downloads/{name}/20200309.tar.gz",
            None,
            parse_datetime("2020-03-10"),
            payload,
        )
        for name, payload in payloads.items()
    ]


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_ingest_and_audit_match_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    readings, audit_rows = reference_read_archives(data_dir)
    assert Counter(map(tuple, ingest_archives(spark, data_dir).collect())) == Counter(
        readings
    )
    assert collect_sorted_rows(archive_audit(spark, data_dir)) == sorted(audit_rows)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_streaming_ingests_archives_exactly_once(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    readings, _ = reference_read_archives(data_dir)
    daily_readings = [
        [row for row in readings if row[1] == day]
        for day in {row[1] for row in readings}
    ]
    assert collect_sorted_rows(stream_ingest_archives(spark, data_dir)) == sorted(
        (
            rows[0][1],
            len({row[0] for row in rows}),
            len(rows),
            sum(row[-1] or 0 for row in rows),
        )
        for rows in daily_readings
    )


def test_truncated_or_corrupt_archives_are_marked_unreadable(spark, make_data):
    def make_header(member_type, size):
        member = tarfile.TarInfo("notes.txt")
        member.type, member.size = member_type, size
        return member.tobuf(tarfile.GNU_FORMAT)

    tar = gzip.decompress(INTACT_ARCHIVE)
    corrupt_archives = {
        "cut-in-checksum": INTACT_ARCHIVE[:-6],
        "wrong-checksum": INTACT_ARCHIVE[:-8] + bytes(4) + INTACT_ARCHIVE[-4:],
        "cut-in-member": gzip.compress(tar[:1540]),
        "cut-in-header": gzip.compress(tar[:1100]),
        "garbled-header": gzip.compress(tar[:1024] + b"x" * 512 + tar[1536:]),
        "negative-size": gzip.compress(tar[:1024] + make_header(tarfile.REGTYPE, -512)),
        "endless-name": gzip.compress(make_header(tarfile.GNUTYPE_LONGNAME, 2**70)),
        "not-gzipped": tar,
        "not-a-tar": gzip.compress(b"hello"),
    }
    data_dir = make_data(
        daily_archives=make_archive_rows(corrupt_archives | {"whole": INTACT_ARCHIVE})
    )
    audit_rows = collect_sorted_rows(
        archive_audit(spark, data_dir), "file_path", "status"
    )
    statuses = {path.split("/")[1]: status for path, status in audit_rows}
    assert statuses == dict.fromkeys(corrupt_archives, "unreadable") | {"whole": "ok"}


def test_large_archives_are_processed_in_chunks(spark, make_data, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_BYTES", 50)
    monkeypatch.setattr(archives, "BUFFER_BYTES", 200)
    text = (BOM + LINE.replace("\n", "\r\n")) * 9
    payload = make_tar_gz([("20200309/a.csv", LINE), ("20200309/b.csv", text)])
    data_dir = make_data(
        daily_archives=make_archive_rows({"whole": payload, "cut": payload[:-3]})
    )
    assert collect_sorted_rows(ingest_archives(spark, data_dir)) == sorted(
        reference_read_archives(data_dir)[0]
    )


def test_directory_ingest_partitions_by_month_and_is_idempotent(spark, tmp_path):
    write_files(
        tmp_path / "my downloads",
        {
            "d1/20200309.tar.gz": INTACT_ARCHIVE,
            "d2/20200309.tar.gz": INTACT_ARCHIVE[:40],
            "d1/notes.txt": "hello",
        },
    )
    inputs = Inputs(paths={"daily_archives": str(tmp_path / "my downloads")})
    for _ in range(2):
        readings_df = ingest_archives(spark, inputs, str(tmp_path / "out"))
        assert (
            collect_sorted_rows(readings_df, "file_path")
            == [("my downloads/d1/20200309.tar.gz",)] * 2
        )
    landing_dir = tmp_path / "out" / "landed"
    assert (landing_dir / "outcome=accepted" / "year=2020" / "month=3").is_dir()
    quarantine_df = archives.select_quarantined_items(
        spark.read.parquet(str(landing_dir))
    )
    assert collect_sorted_rows(quarantine_df.drop("archive_date")) == [
        ("my downloads/d1/20200309.tar.gz", "bad_line", "20200309/b.csv", "oops"),
        ("my downloads/d2/20200309.tar.gz", "unreadable", None, None),
    ]


def test_zero_byte_archive_in_directory_is_marked_unreadable(spark, tmp_path):
    write_files(
        tmp_path / "a b+c%20é",
        {"d1/20200309.tar.gz": INTACT_ARCHIVE, "d 2/20200309.tar.gz": b""},
    )
    inputs = Inputs(paths={"daily_archives": str(tmp_path / "a b+c%20é")})
    assert collect_sorted_rows(archive_audit(spark, inputs), "file_path", "status") == [
        ("a b+c%20é/d 2/20200309.tar.gz", "unreadable"),
        ("a b+c%20é/d1/20200309.tar.gz", "ok"),
    ]


def test_pipeline_reruns_only_incomplete_and_downstream_stages(
    spark, medium_data, make_data, tmp_path
):
    lookup_names = ("station_aliases", "day_calendar", "climb_segments")
    readings = [row[2:] for row in reference_read_archives(medium_data)[0]]
    lookup_tables = {name: read_table_rows(medium_data, name) for name in lookup_names}
    reference_dir = make_data(readings=readings, **lookup_tables)
    expected = run_reference_query("training_set", reference_dir)
    assert_same_rows(
        archives_to_training_set(spark, medium_data, str(tmp_path)), expected
    )

    landing_marker = (tmp_path / "landed" / COMPLETION_MARKER).read_text()
    training_set_marker = (tmp_path / "training_set" / COMPLETION_MARKER).read_text()
    (tmp_path / "features" / COMPLETION_MARKER).unlink()
    write_files(tmp_path, {"features/part-99.parquet": "half a file"})
    assert_same_rows(
        archives_to_training_set(spark, medium_data, str(tmp_path)), expected
    )
    assert (tmp_path / "landed" / COMPLETION_MARKER).read_text() == landing_marker
    assert (
        tmp_path / "training_set" / COMPLETION_MARKER
    ).read_text() != training_set_marker
    row_counts = json.loads((tmp_path / "report.json").read_text())["rows"]
    assert (row_counts["readings"], row_counts["training_set"]) == (
        len(readings),
        expected.num_rows,
    )
