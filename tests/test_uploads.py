"""Test CSV upload ingestion against Python's csv reader. The malformed files are synthetic."""

import csv
import io
import random
from datetime import date

import pyarrow.parquet
import pytest

from screenreach.plans import intake, what_if
from screenreach.sources.tables import read_table
from tests.examples import (
    EDGE_CASE_TEXT,
    MISSING_VALUES,
    EXAMPLE_RECORDS,
    EXAMPLE_REASONS,
)
from tests.support import (
    FIELDS,
    to_multiset,
    connect_duckdb,
    create_raw_df,
    run_reference_sql,
    write_tables,
)

REQUIRED_HEADERS = {
    "exams": [
        ["ID"],
        ["年齡"],
        ["現住行政區", "現住地行政區"],
        ["篩檢日期"],
        ["篩檢結果"],
    ],
    "socio": [["ID"], ["EDUCATION"], ["ECONMIC"]],
    "calls": [["ID"], ["area"], ["invite_items"], ["trace_time"], ["state"]],
    "invitees": [["ID"], ["未篩含首篩名單"]],
}

READERS = {
    "exams": intake.read_exam_files,
    "socio": intake.read_socio_files,
    "calls": intake.read_call_files,
}


def generate_random_file(rng: random.Random) -> tuple[str, str]:
    kind = rng.choice(list(REQUIRED_HEADERS))
    header = [
        name
        for aliases in REQUIRED_HEADERS[kind]
        for name in rng.sample(aliases, rng.randint(1, len(aliases)))
    ]
    header += rng.sample(["ID", "", "memo", 'odd, "name"'], rng.randrange(3))
    rng.shuffle(header)
    header = header[: -1 if rng.random() < 0.1 else None]
    field_counts = [len(header)] * 20 + [0, 1, len(header) - 1, len(header) + 1]
    records = [
        rng.choices([*EDGE_CASE_TEXT, "V"], k=rng.choice(field_counts))
        for _ in range(rng.randrange(6))
    ]

    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [header, *records]
    )
    body = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return kind, rng.choice(["", chr(0xFEFF)]) + rng.choice(["", line_ending]) + body


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    rng = random.Random(3)
    files = [generate_random_file(rng) for _ in range(600)]
    files += [
        (None, "ID\n"),
        ("Calls", None),
        ("calls", None),
        ("calls", ""),
        ("socio", "\r\n\n"),
    ]
    files += [
        ("socio", "id,EDUCATION ,ECONMIC"),
        ("socio", "ID,EDUCATION,ECONMIC\n \n,\n"),
    ]
    files += [("invitees", 'ID,未篩含首篩名單\n"' + 'long ""text"",\n' * 8_000 + '",V')]
    return write_tables(tmp_path_factory.mktemp("uploads"), uploads=files)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def inspect_reference_files(data_dir: str):
    """Yield each upload's ID, kind, status, missing column count, header and records."""
    for upload in pyarrow.parquet.read_table(f"{data_dir}/uploads.parquet").to_pylist():
        text = (upload["body"] or "").removeprefix(chr(0xFEFF))
        rows = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ]
        header, *records = rows or [None]
        missing_count = None
        if upload["kind"] not in REQUIRED_HEADERS:
            status = "unknown_kind"
        elif header is None:
            status = "empty"
        elif missing_count := sum(
            not set(aliases) & set(header)
            for aliases in REQUIRED_HEADERS[upload["kind"]]
        ):
            status = "missing_columns"
        else:
            status = "too_many_fields" if max(map(len, rows)) > len(header) else "ok"
        yield upload["upload_id"], upload[
            "kind"
        ], status, missing_count, header, records


def parse_valid_records(data_dir: str, target_kind: str):
    """Yield each valid record's upload ID, number, header, padded fields and required values."""
    for upload_id, kind, status, _, header, records in inspect_reference_files(
        data_dir
    ):
        if (kind, status) == (target_kind, "ok"):
            names = [
                next(name for name in aliases if name in header)
                for aliases in REQUIRED_HEADERS[kind]
            ]
            for record_number, record in enumerate(records, 1):
                fields = record + [""] * (len(header) - len(record))
                yield upload_id, record_number, header, fields, [
                    fields[header.index(n)] for n in names
                ]


def test_validation_assigns_first_matching_status(spark, data_dir):
    expected = [
        (upload_id, status, missing_count, len(records) if status == "ok" else None)
        for upload_id, _, status, missing_count, _, records in inspect_reference_files(
            data_dir
        )
    ]
    assert len({status for _, status, _, _ in expected}) == 5
    assert to_multiset(intake.validate_uploads(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("kind", READERS)
def test_records_are_read_by_header_name(spark, data_dir, kind):
    expected = [
        (
            upload_id,
            record_number,
            *[None if value in MISSING_VALUES else value for value in values],
        )
        for upload_id, record_number, _, _, values in parse_valid_records(
            data_dir, kind
        )
    ]
    assert to_multiset(READERS[kind](spark, data_dir)) == to_multiset(expected)


def test_read_invitee_files_preserves_all_cells(spark, data_dir):
    expected = [
        (
            upload_id,
            record_number,
            column_number,
            name,
            cell or None,
            None if person in MISSING_VALUES else person,
            flag == "V",
        )
        for upload_id, record_number, header, fields, (
            person,
            flag,
        ) in parse_valid_records(data_dir, "invitees")
        for column_number, (name, cell) in enumerate(zip(header, fields), 1)
    ]
    assert to_multiset(intake.read_invitee_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_load_uploads_continues_row_seq_and_skips_duplicate_files(
    spark, data_dir, tmp_path
):
    lineage = intake.load_uploads(spark, data_dir, str(tmp_path), "2024-03-31")
    duplicate_ids = {
        row["upload_id"] for row in run_reference_sql("resent_uploads", data_dir)
    }
    expected_lineage = []
    for kind in REQUIRED_HEADERS:
        [(max_seq,)] = (
            connect_duckdb(data_dir).sql(f"SELECT max(row_seq) FROM {kind}").fetchall()
        )
        records = sorted(
            rec
            for rec in parse_valid_records(data_dir, kind)
            if rec[0] not in duplicate_ids
        )
        expected_rows, start_seq = [], (max_seq or 0) + 1
        for row_seq, (upload_id, record_number, header, fields, values) in enumerate(
            records, start_seq
        ):
            fields_by_name = dict(reversed(list(zip(header, fields))))
            cells = [*values, *map(fields_by_name.get, FIELDS[kind][len(values) :])]
            expected_rows.append(
                (row_seq, *[cell or None for cell in cells], date(2024, 3, 31))
            )
            expected_lineage.append((upload_id, record_number, kind, row_seq))
        loaded = read_table(spark, f"{tmp_path}/delivery", kind)
        assert to_multiset(
            loaded.select("row_seq", *FIELDS[kind], "load_date")
        ) == to_multiset(expected_rows)
    assert to_multiset(lineage) == to_multiset(expected_lineage)


def test_load_uploads_preserves_extra_columns_and_skips_loaded_files(spark, tmp_path):
    body = "shift,ID,未篩含首篩名單,phone,spare\nlate,M,V,N/A,"
    tables = EXAMPLE_RECORDS | {
        "uploads": [("invitees", body), ("socio", "ID,EDUCATION,ECONMIC\nM,1,2")]
    }
    for kind, records in tables.items():
        create_raw_df(spark, kind, records).write.parquet(f"{tmp_path}/{kind}.parquet")
    assert intake.load_uploads(spark, str(tmp_path), str(tmp_path)).count() == 2
    invitees = read_table(spark, f"{tmp_path}/delivery", "invitees")
    assert invitees.select("row_seq", "id", "phone", "other_fields").collect() == [
        (13, "M", "N/A", '[{"name":"shift","value":"late"}]')
    ]
    invitees.write.parquet(f"{tmp_path}/invitees.parquet", mode="append")
    assert intake.load_uploads(spark, str(tmp_path)).collect() == [(2, 1, "socio", 4)]


def test_pending_uploads_change_triage_unless_invalid_or_duplicate(spark, tmp_path):
    # Person L needs one more exam to be regular. Person I needs three, and would qualify
    # if these exams were counted twice.
    exam_lines = [
        "L,51,臺南市東區,1120801,0",
        "I,57,臺南市東區,1110801,0",
        "I,58,臺南市東區,1120801,0",
    ]
    exams_csv = "\n".join(["ID,年齡,現住行政區,篩檢日期,篩檢結果", *exam_lines])
    uploads = [
        ("exams", exams_csv),
        ("exams", exams_csv),
        ("calls", "ID,area,invite_items,trace_time,state\nG,,3,112,5\nF,,3,112,9"),
        ("calls", "ID,area,trace_time,state\nJ,北區,112,12"),
        ("invitees", "ID,未篩含首篩名單\nG,\nM,V\nN,"),
    ]
    data_dir = write_tables(tmp_path, **EXAMPLE_RECORDS, uploads=uploads)
    changes = sorted(what_if.pending_upload_changes(spark, data_dir).collect())
    assert changes == [
        (6, "F", "refused", "scored", True),
        (7, "G", "scored", "refused", True),
        # Person I's new exams remove the district's only row from the training set.
        (9, "I", "scored", "unseen_district", True),
        (12, "L", "scored", "regular", True),
        (13, "G", None, "refused", True),
        (14, "M", None, "first_time", True),
        (15, "N", None, "no_history", True),
    ]

    updated_tables = EXAMPLE_RECORDS | {
        "exams": EXAMPLE_RECORDS["exams"] + [line.split(",") for line in exam_lines],
        "calls": EXAMPLE_RECORDS["calls"]
        + [("G", None, "3", "112", "5"), ("F", None, "3", "112", "9")],
    }
    triage_rows = run_reference_sql(
        "triage_invitees", write_tables(tmp_path, **updated_tables)
    )
    reasons = {row["id"]: row["reason"] for row in triage_rows}
    assert reasons == EXAMPLE_REASONS | {row.id: row.new_reason for row in changes[:4]}
