"""Small test datasets of edge-case values. All names, addresses and card numbers are synthetic."""

import random
from datetime import datetime

from stowhouse.queries.workspace import DATASET_SCHEMAS, dataset_path
from tests.support import INF, NAN, write_parquet_file

STRING_VALUES = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'say "hi", go',
    "a\r\nb",
    "a\rb",
    "\n",
    "tab\t",
    "back\\",
    "#x",
    "ждёт 🗂",
]
COUNTRIES = [
    None,
    "",
    "A",
    "a",
    "A ",
    "007",
    "7",
    "N/A",
    "x=1%",
    "a+b",
    "São",
    "d'A, B",
    "null",
    "${x}",
    "a:b*?[c]",
]
GENDERS = [None, "", "Female", "female", "MALE", "Male", " Male", "женский"]
SALARIES = [
    *(None, NAN, INF, -INF, 0.0, -0.0, -5.005, 1.005, 2.675, 1e-9),
    *(
        49999.994,
        49999.995,
        50000.0,
        99999.99,
        99999.995,
        100000.0,
        299999.995,
        123456789012.345,
    ),
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        "  ",
        "1",
        " 2 ",
        "+3",
        "-4",
        "007",
        "5.",
        ".5",
        ".",
        "1.5e3",
        "1E-2",
        "1e",
        "1e999",
        "1,5",
        "$1",
    ),
    *("NaN", "Infinity", "12f", "1d", "0x1F", "５２", "1\n", "\t1", "1\xa0"),
    *("9223372036854775807", "9223372036854775808"),
]
FILE_NAMES = [
    *("a.parquet", "A.parquet", "", "_hidden", ".x._COPYING_", "x/y z.parquet"),
    *("50%+=" + "я" * 60, "007", "q*[1]:{2}"),
]
TIMESTAMPS = [
    datetime(2025, 3, 1),
    datetime(2025, 3, 1, 23, 59, 59, 999999),
    datetime(2025, 3, 30, 2, 30),
]
MONTHS = [
    (2022, 12),
    (2022, None),
    (2023, 2),
    (2024, 9),
    (2024, 13),
    (2025, 4),
    (2099, 12),
    (None, 5),
    (None, None),
]
RAW_LINES = [
    *(
        "",
        "  ",
        "id,name,age,city,year,month",
        " id,name,age,city,year,month",
        "# remark",
        "1;a;2;b;2024;1",
        ",,,,,",
    ),
    *(
        "1,a,2,b,2024,1",
        " 1 , a , -2 , b ,02024, 01 ",
        ",,,,1000,12",
        "  , ,  , ,9999,1",
        '1,"a,b",2,c,2024,1',
    ),
    *(
        "+1,a,2,b,2024,1",
        "9223372036854775808,a,2,b,2024,1",
        "1,a,2147483648,b,2024,1",
        "1,a,2.0,b,2024,1",
    ),
    *(
        "1,a,2,b,999,1",
        "1,a,2,b,,1",
        "1,a,2,b,2024,0",
        "1,a,2,b,2024,13",
        "1,a,2,b,2024,1\n",
        "1,a,2,b,2024,1,",
    ),
    *(
        "\t",
        "x,a,y,b,z,w",
        "1,a,2,b,2024,99999999999999999999",
        "-9223372036854775808,a\r,0,,2023,7",
    ),
]


def _with_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 5)


def _random_person(rng):
    return {
        "id": rng.choice([None, -5, 2**63 - 1, *range(60)]),
        "first_name": rng.choice(STRING_VALUES),
        "last_name": rng.choice(STRING_VALUES[:3]),
        "email": rng.choice([None, "", f"p{rng.randrange(2000)}@example.test"]),
        "gender": rng.choice(GENDERS),
        "ip_address": rng.choice([None, "192.0.2.1"]),
        "cc": rng.choice([None, "", f"{rng.randrange(2000):016d}"]),
        "country": rng.choice(COUNTRIES),
        "birthdate": rng.choice([None, "", "1984-03-09", "3/9/1990", "unknown"]),
        "salary": (
            rng.choice(SALARIES)
            if rng.random() < 0.3
            else round(rng.lognormvariate(11, 0.6), 3)
        ),
        "title": rng.choice([None, "", "Clerk", "Senior Clerk"]),
        "comments": rng.choice(STRING_VALUES),
    }


def _random_employee(rng, months):
    year, month = rng.choice(months)
    return {
        "id": rng.choice([None, *range(15)]),
        "name": rng.choice(STRING_VALUES[:4]),
        "age": rng.choice([None, -1, 30, 2**31 - 1]),
        "city": rng.choice(STRING_VALUES[:4]),
        "year": year,
        "month": month,
    }


def _flatten_file_records(records_by_file, row_number_column):
    return [
        {"file_name": name, row_number_column: row_number, **record}
        for name, records in records_by_file.items()
        for row_number, record in enumerate(records, start=1)
    ]


def make_edge_case_datasets(seed=7):
    rng = random.Random(seed)
    people = _with_duplicates(rng, [_random_person(rng) for _ in range(400)]) + [{}]

    records_by_file = {
        name: _with_duplicates(rng, [_random_person(rng) for _ in range(15)])
        for name in FILE_NAMES[:6]
    }
    redelivered_records = records_by_file["a.parquet"]
    records_by_file |= dict(
        zip(
            FILE_NAMES[6:],
            (redelivered_records[::-1], redelivered_records[1:], redelivered_records),
        )
    )
    landing_rows = [
        row | {"file_time": rng.choice(TIMESTAMPS)}
        for row in _flatten_file_records(records_by_file, "row_no")
    ]

    employees = _with_duplicates(
        rng, [_random_employee(rng, MONTHS) for _ in range(150)]
    )
    replica = [
        row | {"name": row["city"], "city": row["name"]} if row["month"] == 9 else row
        for row in employees
        if row["year"] != 2023
    ]
    replica += [row for row in employees if row["year"] == 2025] + [
        _random_employee(rng, [(2026, 1)])
    ]

    lines_by_file = {
        name: [{"line": line} for line in rng.sample(RAW_LINES, 20)]
        for name in FILE_NAMES
    }
    text_rows = [
        _random_person(rng) | {"id": text, "salary": salary}
        for text in NUMERIC_STRINGS
        for salary in (text, "1", None)
    ]
    return {
        "people": people,
        "people_landing": landing_rows,
        "people_text": text_rows,
        "employees": employees,
        "employees_batch": [
            _random_employee(rng, [(2025, 4), (2025, 5), (2022, None), (None, None)])
            for _ in range(30)
        ],
        "employees_replica": replica,
        "employees_raw": _flatten_file_records(lines_by_file, "line_no"),
    }


def write_datasets(folder, datasets):
    """Write every dataset to ``folder`` as Parquet. Those missing from ``datasets`` are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet_file(
            dataset_path(str(folder), name),
            schema,
            datasets.get(name, []),
            row_group_size=100,
        )
    return str(folder)
