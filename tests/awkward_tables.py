"""A small synthetic registry covering edge cases that are rare in real data.

All rows are generated for the tests, and the malformed lines are intentional. The data is skewed: one
site, patient, record and score each account for a third of their table. Each table spans several files.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cohortkit.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "decimal(4,1)": pa.decimal128(4, 1),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LAB_SCHEMA = (
    "panel_id bigint, id bigint, drawn_at timestamp, ldl double, hdl double, triglycerides double, glucose double, "
    "creatinine double, crp double, troponin double, bnp double, homocysteine double, bmi float, hba1c decimal(4,1), "
    "platelets bigint, ejection_pct int, dilution int, analyzer string, smoker string, drug_code string, "
    "referrer string, fasting boolean, hemolyzed boolean, note string"
)
FIELDS = {
    table: {
        name: ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(", "))
    }
    for table, schema in {**SCHEMAS, "lab_panels": LAB_SCHEMA}.items()
}
HEADER = ",".join(FIELDS["patients"])
EDGE_CASE_CSV_FIELDS = [
    *"? 1.5 +7 -0 007 1e3 .5 5. . 1e 1e999 NaN Infinity 1d 0x1F ٣ yes tRuE falſe".split(),
    *"2147483648 -2147483648 9223372036854775808 00000000000000000000001".split(),
    *[
        " 1",
        "1 ",
        '""',
        '"12"',
        '"1,5"',
        '"a""b"',
        'a"b',
        '"a',
        ",",
        "1\r",
        "a\nb",
        "\0",
    ],
]
OUT_OF_RANGE = {
    "age": [0, 140],
    "chol": [-1],
    "trestbps": [-5],
    "ca": [4],
    "num": [-1, 9],
    "slope": ["new"],
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's",
    'a "b"',
    "back\\slash",
    "${spark.master}",
    "\xe9",
    "e\u0301",
    "Ａ",
    "\U0001f600",
    "x" * 600,
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
NUM_PATIENTS = 900
FIRST_ID = 10**10


def write_table(folder, name, rows, files=1):
    """Write dict rows as part files in the ``<name>.parquet`` directory. Missing keys become nulls."""
    table = pa.Table.from_pylist(rows, pa.schema(FIELDS[name]))
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    rows_per_file = math.ceil(len(rows) / files)
    first_part = len(list(path.iterdir()))
    for i in range(files):
        # Write then rename so that a running stream never reads a partial file.
        pq.write_table(table.slice(i * rows_per_file, rows_per_file), folder / "draft")
        (folder / "draft").rename(path / f"part-{first_part + i}.parquet")


def write_edge_case_tables(folder):
    for name, builder in BUILDERS.items():
        write_table(folder, name, builder(random.Random(name)), files=3)


def patients(rng):
    return [_generate_examination(rng, FIRST_ID + 3 * i) for i in range(NUM_PATIENTS)]


def admissions(rng):
    records = []
    for record_id in range(500):
        recorded_at = datetime(2025, 2, 20, tzinfo=UTC) + timedelta(
            hours=rng.randrange(0, 1200, 6)
        )
        patient_id = rng.choice(
            [
                7,
                FIRST_ID + rng.randrange(400),
                _maybe_inject_edge_case(rng, 0.1, [None], FIRST_ID + rng.randrange(60)),
            ]
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(weeks=6),
            ]
        )
        record = {
            "record_id": record_id,
            "recorded_at": _maybe_inject_edge_case(rng, 0.1, [None], recorded_at),
            "sent_at": recorded_at + delay,
        }
        record |= _generate_examination(rng, patient_id)
        for name, values in OUT_OF_RANGE.items():
            record[name] = _maybe_inject_edge_case(rng, 0.05, values, record[name])
        records.append(record)
    deliveries = records + rng.sample(records, 100) + [records[1]] * 300
    rng.shuffle(deliveries)
    return deliveries


def upload_lines(rng):
    rows = []
    for file_id, n_lines in enumerate([300, 0, 1, 2, 3, *[12] * 40]):
        lines = [
            rng.choice(
                [HEADER, HEADER, HEADER.upper(), HEADER + " ", "1,2,,,,,,,,,,,,,,"]
            )
        ]
        for i in range(n_lines):
            values = {
                **_generate_examination(rng, rng.choice([i, FIRST_ID + i])),
                "oldpeak": rng.choice([0, 1.5]),
            }
            fields = [
                "" if value is None else rng.choice(["{}", '"{}"']).format(value)
                for value in values.values()
            ]
            if rng.random() < 0.4:
                fields[rng.randrange(16)] = rng.choice(EDGE_CASE_CSV_FIELDS)
            lines.append(
                _maybe_inject_edge_case(
                    rng,
                    0.08,
                    ["", " ", HEADER, "," * 15, "," * 9000, lines[-1]],
                    ",".join(fields),
                )
            )
        first_line = 2 if file_id == 4 else 1
        rows += [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, first_line)
        ]
    rng.shuffle(rows)
    return rows


def screenings(rng):
    rows = []
    for screening_id in range(1500):
        tool = rng.choice(["fine", "fine", "coarse", "Coarse", ""])
        score = (
            rng.choice([0.5, rng.gauss(0, 1), rng.gauss(0, 1)])
            if tool == "fine"
            else rng.choice([0.0, -0.0, 1.0, 2.0])
        )
        rows.append(
            {
                "screening_id": screening_id,
                "id": _random_patient_id(rng),
                "tool": tool,
                "score": _maybe_inject_edge_case(rng, 0.1, MISSING_VALUES, score),
                "grade": rng.choice([0, 1, 2, 3, 4, 9, None]),
            }
        )
    singleton = {
        "screening_id": -1,
        "id": FIRST_ID,
        "tool": "once",
        "score": 1.0,
        "grade": 1,
    }
    return [
        *rows,
        singleton,
        {
            **singleton,
            "screening_id": -2,
            "tool": "never usable",
            "score": math.nan,
            "grade": None,
        },
    ]


def lab_panels(rng):
    return [
        {
            "panel_id": panel_id,
            "id": _random_patient_id(rng),
            "ldl": _maybe_inject_edge_case(
                rng, 0.2, MISSING_VALUES, rng.gauss(130, 30)
            ),
            "hdl": 0.1,
            "triglycerides": 1e6 + rng.random(),
            "glucose": rng.choice([-0.0, 0.0, -1.5, 2.0]),
            "creatinine": rng.random() * 1e-20,
            "crp": rng.choice(MISSING_VALUES[1:]),
            "troponin": _maybe_inject_edge_case(
                rng, 0.1, MISSING_VALUES, rng.lognormvariate(0, 3)
            ),
            "bnp": 5.0 if panel_id == 17 else None,
            "bmi": _maybe_inject_edge_case(rng, 0.1, MISSING_VALUES, rng.gauss(27, 4)),
            "hba1c": Decimal(55 if panel_id % 2 else rng.randrange(40, 90)) / 10,
            "platelets": _maybe_inject_edge_case(
                rng, 0.1, [None], rng.randrange(10**11, 5 * 10**11)
            ),
            "ejection_pct": rng.randrange(30, 80) if panel_id % 2 else None,
            "dilution": _maybe_inject_edge_case(rng, 0.1, [None], 1),
            "analyzer": ["Ａ", "\U0001f600", None][panel_id % 3],
            "smoker": rng.choice([None, None, None, *EDGE_CASE_TEXTS]),
            "referrer": rng.choice(
                ["self", f"ref-{rng.randrange(400)}", f"ref-{rng.randrange(100)}", None]
            ),
            "fasting": panel_id % 2 == 0,
            "hemolyzed": _maybe_inject_edge_case(rng, 0.7, [None], True),
        }
        for panel_id in range(600)
    ]


BUILDERS = {
    builder.__name__: builder
    for builder in [patients, admissions, upload_lines, screenings, lab_panels]
}


def _generate_examination(rng, patient_id):
    """Generate an examination record for one patient.

    Unlike in the standard dataset, ``chol`` is too sparse to keep, ``ca`` is not, and ``cp`` has a long tail.
    """
    severity = rng.choice([0, 0, 0, 1, 1, 2, 4])
    values = {
        "age": rng.randrange(30, 70) + 4 * severity,
        "sex": _maybe_inject_edge_case(
            rng, 0.1, EDGE_CASE_TEXTS, rng.choice(["Female", "Female", "Male"])
        ),
        "dataset": rng.choice(
            [
                "Main, North",
                f"site {rng.randrange(40)}",
                rng.choice([*EDGE_CASE_TEXTS, f"only {patient_id}"]),
            ]
        ),
        "cp": rng.choice(
            [
                "asymptomatic",
                "typical angina" if severity else "non-anginal",
                f"other {rng.randrange(150)}",
            ]
        ),
        "trestbps": rng.choice([0, 120, 120, rng.randrange(90, 2200)]),
        "chol": rng.choice(
            [0, 0, None, rng.randrange(100, 400), rng.randrange(100, 400)]
        ),
        "fbs": False,
        "restecg": rng.choice(["normal", "Normal", "normal "]),
        "thalch": 150,
        "exang": rng.random() < 0.2 + 0.3 * severity,
        "oldpeak": _maybe_inject_edge_case(
            rng, 0.15, [*MISSING_VALUES, 0.0, -0.0], rng.gauss(severity, 1)
        ),
        "slope": rng.choice(["flat", "upsloping", None, None, None]),
        "ca": rng.randrange(min(severity, 3) + 1),
        "thal": rng.choice(["normal", "fixed defect", "réversible defect"]),
        "num": severity,
    }
    return {
        "id": patient_id,
        **{
            name: _maybe_inject_edge_case(rng, 0.04, [None], value)
            for name, value in values.items()
        },
    }


def _random_patient_id(rng):
    known_ids = [FIRST_ID + 3 * rng.randrange(NUM_PATIENTS) for _ in range(2)]
    return _maybe_inject_edge_case(
        rng, 0.05, [None, 5], rng.choice([FIRST_ID, *known_ids])
    )


def _maybe_inject_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default
