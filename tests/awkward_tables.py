"""Small tables full of odd rows. All of them, the corrupted file contents too, are made up for the tests."""

import math
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

MODEL_TABLES = ("forest_trees", "boosted_trees", "saved_network")
LARGE_ID = 2**63 - 25
START_TIME = datetime(2024, 2, 28, 23, 0, tzinfo=timezone.utc)

_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "acoustic_samples": {
        "run_id": _LONG,
        "sample_idx": _LONG,
        "acoustic_data": pa.int16(),
        "time_to_failure": _DOUBLE,
    },
    "signal_files": {
        "file_id": _LONG,
        "run_id": _LONG,
        "file_no": _LONG,
        "content": _TEXT,
    },
    "signal_chunks": {
        "run_id": _LONG,
        "first_idx": _LONG,
        "received_at": _INSTANT,
        "acoustic_data": pa.list_(pa.int16()),
        "time_to_failure": pa.list_(_DOUBLE),
    },
    "quake_catalog": {
        "row_id": _LONG,
        "date_text": _TEXT,
        "time_text": _TEXT,
        **dict.fromkeys(["latitude", "longitude", "magnitude", "depth"], _DOUBLE),
        "event_code": _TEXT,
        "reported_at": _INSTANT,
    },
    "catalog_files": {"file_id": _LONG, "file_name": _TEXT, "content": _TEXT},
}

# Each case is (date text, time text, expected parsing rule, expected timestamp).
DATE_CASES = [
    ("01/02/1965", "13:44:18", "primary", "1965-01-02 13:44:18"),
    ("1/2/1965", "3:4:5", "primary", "1965-01-02 03:04:05"),
    ("02/29/1968", "00:00:00", "primary", "1968-02-29"),
    ("12/31/1998", "23:59:60", "primary", "1999-01-01"),
    ("12/31/2261", "23:59:60", "primary", "2262-01-01"),
    ("01/01/1678", "0:0:0", "primary", "1678-01-01"),
    ("09/24/2023", "03:00:00", "primary", "2023-09-24 03:00:00"),
    ("01/02/1965", None, "fallback", "1965-01-02"),
    ("01/02/1965", "", "fallback", "1965-01-02"),
    ("01/02/1965", "24:00:00", "fallback", "1965-01-02"),
    ("01/02/1965", "10:60:00", "fallback", "1965-01-02"),
    ("01/02/1965", "10:00:61", "fallback", "1965-01-02"),
    ("01/02/1965", "10:00", "fallback", "1965-01-02"),
    ("01/02/1965", "10:00:00.5", "fallback", "1965-01-02"),
    ("01/02/1965", "10:00:00 ", "fallback", "1965-01-02"),
    ("01/02/1965", "10:00:00\n", "fallback", "1965-01-02"),
    (" 01/02/1965", "10:00:00", "fallback", "1965-01-02"),
    ("13/02/1965", "10:00:00", "fallback", "1965-02-13"),
    (
        "1975-02-23T02:58:41.000Z",
        "1975-02-23T02:58:41.000Z",
        "fallback",
        "1975-02-23 02:58:41",
    ),
    ("1975-02-23T02:58:41", "noon", "fallback", "1975-02-23 02:58:41"),
    ("1969-12-31T23:59:59.5", None, "fallback", "1969-12-31 23:59:59.500"),
    (
        " 1975-02-23T02:58:41.123456+02:00 ",
        None,
        "fallback",
        "1975-02-23 00:58:41.123456",
    ),
    ("1975-02-23T02:58:41-09:30", None, "fallback", "1975-02-23 12:28:41"),
    ("1975-02-23T02:58:41-00:30", None, "fallback", "1975-02-23 03:28:41"),
    ("1678-01-01T00:00:00+18:00", None, "fallback", "1677-12-31 06:00:00"),
    ("1975-02-23", "10:00:00", "fallback", "1975-02-23"),
    ("19650102", "10:00:00", "fallback", "1965-01-02"),
    ("1965", "10:00:00", "fallback", "1965-01-01"),
    *(
        (text, "10:00:00", "none", None)
        for text in (
            *(
                None,
                "",
                "  ",
                "unknown",
                "10:00:00",
                "Jan 2 1965",
                "01/02/65",
                "001/02/1965",
                "01/02/1965\n",
            ),
            *(
                "02/30/1965",
                "02/29/1967",
                "13/13/1965",
                "00/10/1965",
                "01/02/1600",
                "01/01/2262",
                "\t01/02/1965",
            ),
            *(
                "1975-02",
                "1975-2-3",
                "1975-02-30",
                "19651302",
                "196501",
                "1677",
                "1600-01-01T00:00:00Z",
            ),
            *(
                "1975-02-23T23:59:60Z",
                "1975-02-23T24:00:00",
                "1975-02-30T01:00:00",
                "1975-02-23 02:58:41",
            ),
            *(
                "1975-02-23T02:58:41+18:01",
                "1975-02-23T02:58:41.1234567",
                "1975-02-23T02:58:41.",
                "١/٢/١٩٦٥",
            ),
        )
    ),
]


def write_test_tables(
    output_dir: Path, *, models_from: str, **tables: list[tuple]
) -> str:
    """Write a complete set of tables to a directory; omitted data tables are written empty."""
    for name, columns in _COLUMN_TYPES.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    for name in MODEL_TABLES:
        shutil.copyfile(
            Path(models_from, f"{name}.parquet"), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, *, models_from: str) -> str:
    """Write all tables with their edge-case rows in random order."""
    rng = np.random.default_rng(7)
    tables = {
        "acoustic_samples": _generate_samples(rng),
        "signal_files": _generate_signal_files(rng),
        "signal_chunks": _generate_chunks(rng),
        "quake_catalog": _generate_reports(rng),
        "catalog_files": [
            (LARGE_ID - i, f"bulletin {i}.csv", text)
            for i, text in enumerate(_CATALOG_FILES)
        ],
    }
    shuffled = {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }
    return write_test_tables(output_dir, models_from=models_from, **shuffled)


def generate_noise(rng: np.random.Generator, count: int) -> list[int]:
    """Generate amplitudes that simulate a sensor's background noise."""
    return np.rint(rng.normal(4, rng.uniform(2, 6), count)).astype(int).tolist()


def _label_at(sample_idx: int) -> float:
    return (9_000 - sample_idx % 9_000) / 1_000


def _generate_samples(rng: np.random.Generator) -> list[tuple]:
    def make_run(
        run_id: int, amplitudes: list, start: int = 0, labels: dict | None = None
    ) -> list[tuple]:
        return [
            (run_id, i, value, (labels or {}).get(i, _label_at(i)))
            for i, value in enumerate(amplitudes, start)
        ]

    amplitudes_with_nulls = generate_noise(rng, 6_100)
    amplitudes_with_nulls[1_500] = amplitudes_with_nulls[4_499] = None
    return [
        *make_run(
            3,
            [value for _ in range(101) for value in generate_noise(rng, 1_500)]
            + [1, 2, 3],
        ),
        *make_run(
            -5, [7] * 3_000 + [-32768, 32767] * 750 + [-32768] * 1_500 + [0, 6] * 750
        ),
        *make_run(
            LARGE_ID,
            generate_noise(rng, 7_500),
            labels={1_499: None, 2_999: math.nan, 4_499: math.inf, 5_999: -0.5},
        ),
        *make_run(LARGE_ID - 1, amplitudes_with_nulls),
        *[
            row
            for row in make_run(1, generate_noise(rng, 6_000), start=10)
            if row[1] != 3_700
        ],
        *make_run(0, generate_noise(rng, 1_500), start=1_500 * 2**40),
        *make_run(9, [None, None]),
    ]


def _generate_signal_files(rng: np.random.Generator) -> list[tuple]:
    header = "acoustic_data,time_to_failure"
    swapped_header = "time_to_failure,acoustic_data"

    def make_lines(count: int, template: str = "{0},{1}") -> list[str]:
        return [
            template.format(value, _label_at(i))
            for i, value in enumerate(generate_noise(rng, count))
        ]

    edge_case_lines = [
        " +5 , 1e-1 ",
        "-32768,.5",
        "32767,5.,extra",
        "007,NaN",
        "-0,inf",
        "1,1e999",
        "2,12d",
        "3",
        "4,",
    ]
    bad_amplitudes = [
        "40000,1",
        "4.5,1",
        ",1",
        "NA,1",
        "1e2,1",
        "\t5,1",
        " ",
        "9" * 30 + ",1",
        "+,1",
        "5.0,1",
    ]
    contents = [
        (LARGE_ID, 0, "\n".join([header, *make_lines(1_000)])),
        (
            LARGE_ID,
            2,
            "\r\n".join(
                [
                    swapped_header,
                    *make_lines(900, "{1},{0}"),
                    "",
                    *make_lines(1_200, "{1},{0}"),
                    "",
                ]
            ),
        ),
        (LARGE_ID, 3, header + "\n"),
        (LARGE_ID, 4, "\n".join(["amplitude,time_to_failure", *make_lines(50)])),
        (LARGE_ID, 5, None),
        (LARGE_ID, 6, ""),
        (
            LARGE_ID,
            10,
            "\n".join(["", "", header, *edge_case_lines, *make_lines(3_000), "", ""]),
        ),
        (
            -2,
            -1,
            "\n".join(
                [
                    header,
                    *make_lines(1_499),
                    "8,1e999",
                    *make_lines(3),
                    *bad_amplitudes,
                    *make_lines(3_000),
                ]
            ),
        ),
        (-2, 2**40, "\n".join([swapped_header, "1.5", *make_lines(1_600, ",{0}")])),
        (8, 1, "\n".join([header + ",extra", *make_lines(5)])),
        (8, 2, "\n".join([" " + header, *make_lines(5)])),
    ]
    return [(100 - i, *row) for i, row in enumerate(contents)]


def _generate_chunks(rng: np.random.Generator) -> list[tuple]:
    def make_chunk(run_id: int, first_idx: int, count: int, minutes: float) -> tuple:
        labels = [_label_at(i) for i in range(first_idx, first_idx + count)]
        return (
            run_id,
            first_idx,
            START_TIME + timedelta(minutes=minutes),
            generate_noise(rng, count),
            labels,
        )

    delay_hours = rng.integers(0, 3, 30) * 24 * (rng.random(30) < 0.2)
    rows = [
        make_chunk(1, 400 * i, 400, i // 3 + 60 * int(delay_hours[i]))
        for i in range(30)
        if i != 17
    ]
    rows += [
        make_chunk(LARGE_ID, 0, 100, 0),
        make_chunk(LARGE_ID, 100, 5_900, 2_000),
        make_chunk(LARGE_ID, 6_001, 1, 3_000),
    ]
    rows += [
        make_chunk(LARGE_ID - 1, 1_500 * 2**50 - 1, 1_600, 59.99999),
        make_chunk(-4, 3_000, 1_500, 60),
    ]
    rows += [
        make_chunk(-4, 0, 1_499, 61),
        make_chunk(-4, 4_500, 10, 62),
        make_chunk(-4, 1_499, 1, 63),
        make_chunk(-4, 1_500, 1_500, 63),
    ]
    rows += [
        make_chunk(5, 9_000, 1_500, 70),
        make_chunk(5, 0, 1_500, 70),
        make_chunk(5, 1_500, 1_500, 1_600),
    ]
    chunk_with_nulls = make_chunk(6, 0, 6_000, 5)
    chunk_with_nulls[3][10], chunk_with_nulls[4][2_999], chunk_with_nulls[4][4_499] = (
        None,
        math.nan,
        None,
    )
    malformed = [
        (6, 90_000, START_TIME, None, [1.0]),
        (6, 91_000, START_TIME, [1], None),
        (6, 92_000, START_TIME, [1, 2], [1.0]),
    ]
    malformed += [
        (6, 93_000, START_TIME, [], []),
        (7, 0, START_TIME, None, None),
        (8, 0, START_TIME, [], []),
    ]
    return [
        *rows,
        chunk_with_nulls,
        *malformed,
        *malformed[:3],
        *rows[::4],
        *[rows[31]] * 20,
    ]


def _generate_reports(rng: np.random.Generator) -> list[tuple]:
    def make_measurements() -> list[float]:
        latitude, longitude = rng.normal([-4, -22], [1, 8]).round(2).tolist()
        return [
            latitude,
            longitude,
            5.5 + int(rng.integers(0, 41)) / 10,
            float(rng.integers(-2, 9) * 10),
        ]

    rows = [(date, time, *make_measurements()) for date, time, _, _ in DATE_CASES]
    rows += [
        (f"03/{1 + i % 28}/{1965 + i % 50}", "01:02:03", *make_measurements())
        for i in range(200)
    ]
    for field_idx in range(4):
        for invalid_value in (None, math.nan, math.inf, -math.inf):
            measurements = [
                *make_measurements()[:field_idx],
                invalid_value,
                *make_measurements()[field_idx + 1 :],
            ]
            rows.append(
                (
                    "junk" if invalid_value is None else "05/06/1999",
                    "1:1:1",
                    *measurements,
                )
            )
    rows += [
        ("05/06/1999", None, 90.0, 180.0, 9.5, -0.0),
        ("05/06/1999", None, -0.5, 187.25, 5.5, 0.0),
    ] * 2
    event_codes = [
        None,
        "",
        "q1",
        "Q1",
        "q1 ",
        *[f"code {i}" for i in range(20)],
        *["busy"] * 12,
    ]
    return [
        (
            row_id,
            *row,
            event_codes[rng.integers(len(event_codes))],
            START_TIME + timedelta(hours=rng.integers(4) * 12.5),
        )
        for row_id, row in zip([LARGE_ID, *range(-3, len(rows))], rows)
    ]


_HEADER = "Date,Time,Latitude,Longitude,Magnitude,Depth"
_CATALOG_FILES = [
    f"{_HEADER}\n01/02/1965,13:44:18,19.2,145.6,6.0,131.6\n\n01/02/1965,13:44:18,19.2,145.6,6.0,131.6",
    f"\N{BYTE ORDER MARK}\r\n{_HEADER}\r\n1975-02-23T02:58:41.000Z,, +1.5 ,-2e1,6.,.5\r\n\r\n \r\n1999,x,1,2,3\r\n",
    'Remark,"Depth",Magnitude,"a,b",Longitude,Latitude,Time,Date,Depth\n'
    '"felt, ""strongly""","10",5.5,,1,2,"1:2:3","4/5/1999",99\n'
    ',20,5.6,"",3,4,,4/5/1999\n'
    '"ケルモ",30,"6,1",,3,4,,4/5/1999\n'
    '"never closed,30,6,,3,4,,4/5/1999\n',
    "\n".join(
        [
            _HEADER,
            *(
                f"4/5/1999,1:2:3,1,2,6,{text}"
                for text in "NA nan inf 12d 1e999 0x1 7".split()
            ),
        ]
    ),
    "Date ,Time,latitude,Longitude,Magnitude\n4/5/1999,1:2:3,1,2,6\n",
    _HEADER,
    "\n\n",
    "",
    None,
]
