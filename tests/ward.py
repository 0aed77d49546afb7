"""Generate a small test dataset covering edge cases. All patients and malformed text are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us")
EVENT_FIELDS = dict(
    subject_id=pa.int64(),
    itemid=pa.string(),
    charttime=TIMESTAMP_TYPE,
    valuenum=pa.float64(),
    storetime=TIMESTAMP_TYPE,
)
TABLE_SCHEMAS = {
    "chart_events": ("row_id", EVENT_FIELDS),
    "lab_events": ("row_id", EVENT_FIELDS),
    "diagnoses": (
        "row_id",
        {
            "subject_id": pa.int64(),
            "icd9_code": pa.string(),
            "storetime": TIMESTAMP_TYPE,
        },
    ),
    "chart_extract": ("line_id", {"line": pa.string()}),
    "lab_extract": ("line_id", {"line": pa.string()}),
    "diagnosis_extract": ("line_id", {"line": pa.string()}),
    "code_lists": ("line_id", {"list_name": pa.string(), "line": pa.string()}),
    "export_files": (
        "file_id",
        {"kind": pa.string(), "file_path": pa.string(), "csv_text": pa.string()},
    ),
}

# Item ID -> (mean, standard deviation, mean shift for patients developing shock).
CHART_ITEMS = {
    "51": (112, 14, -12),
    "220179": (108, 14, -12),
    "211": (82, 10, 16),
    "618": (17, 3, 4),
    "51300": (9, 3, 3),
    "50971": (4, 1, 0),
    "55": (150, 50, -50),
    "7102": (37, 1, 0),
}
LAB_ITEMS = {
    "50882": (24, 3, -3),
    "51006": (20, 6, 8),
    "50912": (2, 1, 1),
    "51300": (9, 3, 0),
}
COMORBIDITIES = "5712 V580 042 2080 20800 20280 4280 42822 5856 25000 1400 179 99591 99590 4019 E8790 1660".split()
EDGE_CASE_DIAGNOSES = [
    None,
    "",
    " 4280",
    "78552 ",
    "785.52",
    "428.0",
    "v580",
    "V5811",
    "42",
    "1E2",
    "１５０9",
]
EDGE_CASE_ITEMS = [None, "", " 211", "051", "2,11", '2"11', "21\n1", "a\\b"]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -92.0, 1e-7]
EDGE_CASE_LINES = [
    None,
    "",
    "\r",
    " ",
    "\r\r",
    ",,,",
    "-- end of batch --",
    "7,{item}",
    ",{item},2101-01-01 10:00:00,1",
    "7,{item},,1",
    "7,{item},2101-01-01 10:00:00,",
    "7,{item},2101-02-30 10:00:00,1",
    "7,{item},2101-01-01 25:00:00,1",
    "7,{item},2101-01-01T10:00:00,1",
    "7,{item},2101-01-01,x",
    "7,{item},2101-01-01 10:00:00,NaN",
    "7,{item},2101-01-01 10:00:00,1e999",
    "7,{item},2101-01-01 10:00:00,120/80",
    "7,{item},2101-01-01 10:00:00,８８",
    "7,{item},2101-01-01 10:00:00,5d",
    "7,{item},2101-01-01 10:00:00,5\r\r",
    "07,{item},2101-01-01 10:00:00, +1.2E1 ,extra\r",
    '07,{item},2101-01-01 10:00:00,-.5,"left, arm"',
    '7,"{item}",2101-01-01 10:00:00,1',
    "7,unlisted,never,none",
]

# Start of the hour skipped by the daylight saving time transition in New York.
DST_GAP_START = datetime(2101, 3, 13, 2)
LONG_STAY_PATIENT_ID = 7


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to Parquet. The first field of each row is its ID; missing trailing columns are null."""
    id_column, columns = TABLE_SCHEMAS[table]
    schema = pa.schema({id_column: pa.int64(), **columns})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Assign row IDs and write all tables. Omitted tables are written empty; duplicate chart events share an ID."""
    for name in TABLE_SCHEMAS:
        numbered_rows = list(enumerate(tables.get(name, []), start=1))
        id_by_row = (
            {row: row_id for row_id, row in numbered_rows}
            if name == "chart_events"
            else {}
        )
        write_rows(
            folder / f"{name}.parquet",
            name,
            [(id_by_row.get(row, row_id), *row) for row_id, row in numbered_rows],
        )
    return str(folder)


def _generate_events(
    rng: random.Random,
    patient_id: int,
    is_septic: bool,
    items: dict,
    times: Sequence[datetime],
) -> Iterator[tuple]:
    for time in times:
        for item in rng.sample(sorted(items), 3):
            mean, stddev, shift = items[item]
            event = [
                patient_id,
                item,
                time,
                float(int(rng.gauss(mean + is_septic * shift, stddev))),
            ]
            if rng.random() < 0.04:
                field_index = rng.choice([1, 2, 3])
                event[field_index] = rng.choice(
                    [EDGE_CASE_ITEMS, [None], EDGE_CASE_VALUES][field_index - 1]
                )
            store_time = rng.choice(
                [
                    None,
                    time + timedelta(hours=24),
                    time + timedelta(days=90),
                    *[time] * 20,
                ]
            )
            yield from [(*event, store_time)] * rng.choice([2, *[1] * 30])


def _generate_extract_lines(
    rng: random.Random, rows: Sequence[tuple], item: str
) -> list[tuple]:
    lines = [
        ",".join("" if field is None else str(field) for field in row[:-1])
        for row in rows
    ]
    lines = [line + rng.choice(["", "", "\r"]) for line in lines if "\n" not in line]
    return [(line and line.format(item=item),) for line in lines + EDGE_CASE_LINES]


def _generate_csv_exports(
    rng: random.Random, kind: str, field_names: Sequence[str], rows: Sequence[tuple]
) -> Iterator[tuple]:
    records = [
        dict(zip(field_names, row), NOTE=rng.choice(["", 'a "b", c', "ü,"]))
        for row in rows
        if row[1] != "21\n1"
    ]
    for part in range(3):
        buffer = io.StringIO()
        columns = (
            rng.sample([*field_names, "NOTE"], len(field_names) + 1)
            if part
            else field_names
        )
        dialect = "unix" if part == 1 else "excel"
        writer = csv.DictWriter(buffer, columns, extrasaction="ignore", dialect=dialect)
        writer.writeheader()
        writer.writerows(records[part:900:3])
        yield kind, f"{kind}/{part}.csv", buffer.getvalue() + '\n\r\n7\n,7,\n""\n1,2,3,4,5,6,7,8'
    yield kind, f"{kind}/header.csv", "SUBJECT_ID,note,odd.`name"
    yield kind, f"{kind}/empty.csv", ""
    yield kind, f"{kind}/null.csv", None


def write_synthetic_ward(folder: Path, num_patients: int = 320) -> str:
    """Write a dataset where vital signs predict shock and one long-stay patient has about a third of chart events."""
    rng = random.Random(5)
    chart, labs, diagnoses = [], [], []
    for patient_id in range(-2, num_patients):
        is_septic = rng.random() < 0.25
        admit_time = datetime(2102, 5, 1) + timedelta(hours=rng.randrange(6 * 30 * 24))
        if patient_id % 40 in (0, 1):
            admit_time = [DST_GAP_START, datetime(1970, 1, 1)][
                patient_id % 40
            ] - timedelta(hours=6)
        times = [
            admit_time + timedelta(hours=6 * step) for step in range(rng.randrange(12))
        ]
        times += [
            time + timedelta(minutes=rng.choice([0, 15, 30, 31, 30.0001]))
            for time in times[1::2]
        ]
        if patient_id == LONG_STAY_PATIENT_ID:
            times = [
                admit_time + timedelta(minutes=10 * rng.randrange(4000))
                for _ in range(num_patients * 4)
            ]
        chart += _generate_events(
            rng,
            patient_id,
            is_septic or patient_id == LONG_STAY_PATIENT_ID,
            CHART_ITEMS,
            times,
        )
        labs += _generate_events(rng, patient_id, is_septic, LAB_ITEMS, times[::4])
        codes = rng.choices(COMORBIDITIES + EDGE_CASE_DIAGNOSES, k=rng.randrange(5))
        codes += (
            ["99592"]
            if patient_id == LONG_STAY_PATIENT_ID
            else rng.choice([["78552"], ["78552", "99592"], ["99592"]]) * is_septic
        )
        diagnoses += [
            (patient_id, code, rng.choice([None, admit_time + timedelta(days=40)]))
            for code in codes
        ]
    rng.shuffle(chart)

    event_columns = ["SUBJECT_ID", "ITEMID", "CHARTTIME", "VALUENUM"]
    code_list_rows = [("chart", f"{item}\r") for item in CHART_ITEMS] + [
        ("lab", item) for item in LAB_ITEMS
    ]
    return write_tables(
        folder,
        chart_events=chart,
        lab_events=labs,
        diagnoses=diagnoses,
        chart_extract=_generate_extract_lines(rng, chart, "211"),
        lab_extract=_generate_extract_lines(rng, labs, "51006"),
        diagnosis_extract=_generate_extract_lines(rng, diagnoses, "4280"),
        code_lists=code_list_rows
        + [("chart", line) for line in (None, "", "\r", "211", " 211", "it's")]
        + [("other", "55")],
        export_files=[
            *_generate_csv_exports(rng, "chart", event_columns, chart),
            *_generate_csv_exports(rng, "lab", event_columns, labs),
            *_generate_csv_exports(
                rng, "diagnosis", ["SUBJECT_ID", "ICD9_CODE"], diagnoses
            ),
            ("notes", "notes.csv", "SUBJECT_ID,ICD9_CODE\n1,4280"),
        ],
    )
