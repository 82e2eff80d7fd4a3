"""Small test inputs. All records, names and malformed lines are synthetic."""

import random
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import INPUT_TABLES, REPORT_SCORES, SCORE, Layout, to_ddl
from landfall.sources.inputs import Lookups

NAN = float("nan")
APRIL_1 = 20545.0

_ARROW_TYPES = {
    "double": pa.float64(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    SCORE: pa.decimal128(8, 5),
}


class Stop(Exception):
    """Raised by tests to simulate a crash."""


def make_failing_save_files(
    save_files: Callable, layout: Layout | None = None
) -> Callable:
    """Wrap ``Table.save_files`` to fail before the files are published, for one layout or (by default) all."""

    def save_and_fail(table, df, path):
        save_files(table, df, path)
        if layout in (None, table.layout):
            raise Stop

    return save_and_fail


def to_sas_date(day: date) -> float:
    return float((day - date(1960, 1, 1)).days)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def make_arrival(**overrides) -> dict:
    """Build a valid air arrival on 2016-04-01 with a five-day stay, applying any field overrides."""
    record = {
        "cicid": 1,
        "arrdate": APRIL_1,
        "depdate": APRIL_1 + 5,
        "i94res": 10,
        "i94bir": 30,
        "gender": "F",
    }
    return (
        record
        | {"i94visa": 1, "i94mode": 1, "airline": "AB", "filed_at": utc(2016, 4, 1, 12)}
        | overrides
    )


def make_revision(revision_id: int, **overrides) -> dict:
    return (
        make_arrival(
            revision_id=revision_id, revised_at=utc(2016, 5, 1), withdrawn=False
        )
        | overrides
    )


def make_report_row(
    country: str,
    score: str | None,
    economy: str | None,
    region: str | None = "North",
    **extra_fields,
) -> dict:
    scores = {"happiness_score": score, "economy": economy}
    return {"country": country, "region": region, **extra_fields} | {
        k: v and Decimal(v) for k, v in scores.items()
    }


def make_numbered_lines(
    file_name: str, lines: Iterable[str], **extra_fields
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line, **extra_fields}
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table, rows), to_ddl(INPUT_TABLES[table])
    )


def write_input_files(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each of the given tables in the input directory."""
    for table, rows in tables.items():
        table_dir = input_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(input_dir)


COUNTRY_NAMES = {
    0: "United States",
    10: "Aland",
    11: "Aland  ",
    12: "Borvia",
    13: " Borvia",
    14: "corland",
    15: 'Dun, "Isle" of',
    16: None,
    17: "Elvé",
    18: "Twin",
    19: "Aland\t",
    20: "Unscored Land With A Name Of More Than Fifty Characters",
}
LOOKUP_ROWS = {
    "country_codes": [
        {"id": code, "country": name} for code, name in COUNTRY_NAMES.items()
    ],
    "mode_codes": [
        {"id": 1, "mode": "Air"},
        {"id": 2, "mode": ""},
        {"id": 3, "mode": None},
    ],
    "visa_codes": [
        {"id": 1, "visa": "Work"},
        {"id": 2, "visa": "Rest, mostly"},
        {"id": 3, "visa": "Work"},
    ],
    "happiness": [
        make_report_row("United States", "7.104", "1.5"),
        make_report_row("Aland", "7.10401", "1.5", family=Decimal("1")),
        make_report_row("Borvia ", "7.104", "1.6", region=None, family=Decimal("1")),
        make_report_row("Corland", "3", "0.5"),
        make_report_row(
            'Dun, "Isle" of', None, "0.25", region="South\nEast", health=Decimal("0.5")
        ),
        make_report_row("Elve\u0301", "5", None, region=""),
        make_report_row("Twin", "8", None, region="NA"),
        make_report_row("Twin ", "2", "0.1", region="South"),
    ],
}


def lookups(spark: SparkSession, **overrides: Iterable[Mapping]) -> Lookups:
    return Lookups(
        *(
            make_input_df(spark, table, rows)
            for table, rows in (LOOKUP_ROWS | overrides).items()
        )
    )


def make_edge_case_arrivals(count: int, seed: int = 0) -> list[dict]:
    """Generate arrivals with assorted data quality issues, exact duplicates, duplicate IDs and one hot key."""
    rng = random.Random(seed)

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    records = []
    for _ in range(count):
        arrival_date = sample_value(
            [APRIL_1 + rng.randrange(-130, 50)],
            [None, NAN, -0.5, 3, 20743, 20909, 20910, APRIL_1 + 0.75],
        )
        stay_days = sample_value(
            [0, 1, 2, 3, 5, 8, 40], [None, NAN, -1, -0.25, 0.5, 400, 3000]
        )
        mode = sample_value([1, 1, 1, 2, 3, 9], [None, NAN, 0, 1.5, 4])
        airlines = [
            "AB",
            "AB",
            "CD",
            "NA",
            "ab",
            "AB ",
            "",
            "A,B",
            'A"B',
            "É😀",
            "\uffff",
            "A\nB",
            "A\rB",
        ]
        filed_at = utc(2016, 4, 1, 7) + timedelta(
            days=rng.randrange(-100, 60), microseconds=rng.choice([0, -1, 10**10])
        )
        record = {
            "cicid": sample_value(
                [rng.randrange(count // 2)], [None, NAN, -0.0, 0.5, -3.5, 7.25, 2**53]
            ),
            "arrdate": arrival_date,
            "depdate": (
                None
                if stay_days is None
                else (APRIL_1 if arrival_date is None else arrival_date) + stay_days
            ),
            "i94res": sample_value(
                [10, 10, 10, 12, 15, 18, *COUNTRY_NAMES],
                [None, NAN, -0.5, 10.5, 999, -7],
            ),
            "i94bir": sample_value(
                [rng.randrange(95)], [None, NAN, -3, -0.5, 29.9, 999]
            ),
            "gender": sample_value(
                ["F", "M"], [None, "", " ", "f", "NA", "UNKNOWN", "\t"]
            ),
            "i94visa": sample_value([1, 2, 2, 3], [None, NAN, 0, 2.5, 4]),
            "i94mode": mode,
            "airline": (
                sample_value(airlines, [None])
                if mode == 1
                else sample_value([None], ["", "A Long Ferry Company"])
            ),
            "i94port": sample_value(["P1", "P2"], [None, ""]),
            "admnum": sample_value(
                [rng.randrange(1, 3 * count)], [None, NAN, 0, -0.0, 0.5]
            ),
            "filed_at": sample_value(
                [filed_at], [None, utc(1969, 12, 31, 23, 59, 59, 999_999)]
            ),
        }
        records += [record] * sample_value([1], [2, 3])
    return records + [make_arrival(cicid=5, admnum=5)] * (count // 3)


def make_edge_case_revisions(count: int) -> list[dict]:
    rng = random.Random(1)
    revisions = []
    for revision_id, record in enumerate(make_edge_case_arrivals(count, seed=1)):
        delay = timedelta(
            days=rng.randrange(-100, 150), microseconds=rng.choice([0, 1])
        )
        revised_at = None if revision_id % 17 == 0 else utc(2016, 4, 1, 7) + delay
        withdrawn = rng.choice([False, False, False, None, True])
        revision = record | {
            "revision_id": revision_id,
            "revised_at": revised_at,
            "withdrawn": withdrawn,
        }
        revisions += [revision] * rng.choice([1, 1, 2])
    rng.shuffle(revisions)
    return revisions


def make_edge_case_editions() -> list[dict]:
    return [
        *(
            make_report_row("United States", "7", "1.5", edition=year)
            for year in (2014, 2015)
        ),
        *(
            make_report_row("Aland", "7.5", None, edition=year, happiness_rank=year)
            for year in (2014, 2015, 2017, 2019)
        ),
        *(
            make_report_row("Borvia", score, "1", edition=year)
            for year, score in ((2014, "1"), (2015, "2"), (2017, "1"))
        ),
        *(
            make_report_row(name, score, "2", edition=2015)
            for name, score in (("Twin", "1"), ("Twin ", "9"))
        ),
        make_report_row("Twin", "1", "2", region="north", edition=2017),
        make_report_row("Nowhere", "1", "1", edition=2018),
    ]


GOOD_FACT_LINES = [
    "1,2015-01-05,2015-01-15,10,42,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10,42,M,1,1,AB,10",
    ",,,,,,,,,",
    "9223372036854775807,1582-10-10,9999-12-31,-2147483648,007,F   ,-0,3,,-2147483648",
    '2,2016-02-29,2016-02-28,10,42, ,1,1,"AB"      ,2147483647',
    "3,2015-01-05,2015-01-15,10,42,😀,1,2,😀😀😀😀😀,9",
    "4,2015-01-05,2015-01-15,10,42,M,1,1,,8",
]
BAD_FACT_LINES = [
    "",
    "1,2015-01-05,2015",
    "1,2015-01-05,2015-01-15,10,42,M,1,1,AB,10,",
    '1,2015-01-05,2015-01-15,10,42,M,1,1,"A,B",10',
    "id,arrival_date,departure_date,arrival_country,age,gender,visa_type,mode,airline,duration",
    "9223372036854775808,2015-01-05,2015-01-15,10,42,M,1,1,AB,10",
    "1,2015-02-29,2015-03-15,10,42,M,1,1,AB,10",
    "1,2015-1-5,2015-01-15,10,42,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,2147483648,42,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10,42.0,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10, 42,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10,+42,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10,٤٢,M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10,42, M,1,1,AB,10",
    "1,2015-01-05,2015-01-15,10,42,M,1,1,ABCDE\t,10",
    "1,2015-01-05,2015-01-15,10,42,M,1,1,AB,10\r",
    "x" * 100_000,
]
EXTRACT_HEADERS = [
    "\ufeffDaily extract",
    "cicid|arrdate|depdate|i94res|i94bir|gender|i94visa|i94mode|airline",
]
GOOD_EXTRACT_LINES = [
    "1|20820.0|20823.5|10|50|M|1|1|AB",
    "1|20820.0|20823.5|10|50|M|1|1|AB",
    '.|20820|20820|10|-3|.|1|1| "A,B" ',
    "2|20820|.|10|50|M|1|1|AB",
    "3|20820|20821|10|50|M|1|1.5|AB",
    "||||||||",
]
BAD_EXTRACT_LINES = [
    "",
    EXTRACT_HEADERS[1],
    "1|20820|20823|10|50|M|1|1|AB|",
    "1,20820,20823,10,50,M,1,1,AB",
    "1|20820|20823|10| 50|M|1|1|AB",
    "1|20820|20823|10|5e1|M|1|1|AB",
    "1|20820|20823|10|50.|M|1|1|AB",
    "1|20820|NaN|10|50|M|1|1|AB",
]


def make_report_line(
    country: str = "Aland", rank: str = "1", score: str = "7.5"
) -> str:
    return ",".join([country, "North", rank, score, *["1"] * (len(REPORT_SCORES) - 1)])


def make_edge_case_lookup_lines() -> list[dict]:
    scores = [
        "",
        "-0.000005",
        "1.2345650",
        "999.999994",
        "999.999995",
        "-1000",
        ".5",
        "1.",
        "1e2",
        "0." + "9" * 60,
    ]
    country_lines = [
        "1,Aland",
        "1,Aland",
        ",",
        "2," + "x" * 50 + "  ",
        "3," + "x" * 51,
        "4,A,B",
        "x,Y",
        "5, é\t",
        "",
    ]
    report_lines = [
        *(make_report_line(score=score) for score in scores),
        make_report_line("y" * 31),
        make_report_line(rank="1.0"),
        "A,B",
    ]
    return [
        *make_numbered_lines("country.csv", ["\ufeffid,country", *country_lines]),
        *make_numbered_lines(
            "mode.csv",
            ["1,A header that looks like data", "1,Air" + " " * 30, "2147483648,Sea"],
        ),
        *make_numbered_lines("visa.csv", ["id,visa", '-1,"Work"', "2," + "x" * 21]),
        *make_numbered_lines("happiness.csv", ["header", *report_lines]),
        *make_numbered_lines("other.csv", ["id,label", "1,Not a lookup"]),
    ]


def make_edge_case_outputs() -> dict[str, list[dict]]:
    """Build a result table, export and documents that reconcile in January and have mismatches in other months."""

    def make_record(
        month: int, age: int = 30, duration: int = 5
    ) -> tuple[dict, str, dict]:
        row = {
            "id": 1,
            "age": age,
            "gender": "",
            "visa": 'A "B"',
            "mode": " Air",
            "duration": duration,
        }
        day = date(2014, month, 3)
        return (
            row | {"arrival_date": day, "arrival_country": 10, "country": "C,D"},
            f'1,{day},,10,{age},"","A ""B""", Air,,{duration},"C,D",',
            row
            | {
                "arrival_date": f"{day}T00:00:00",
                "airline": "NA",
                "country": "C,D",
                "region": "NA",
            },
        )

    undated = (
        {},
        "," * 11,
        dict.fromkeys(("gender", "visa", "mode", "airline", "country", "region"), "NA"),
    )
    expected = [
        make_record(1),
        make_record(1),
        undated,
        *[make_record(2)] * 3,
        make_record(3, 30, 5),
        make_record(3, 40, 9),
    ]
    swapped = [make_record(3, 30, 9), make_record(3, 40, 5)]
    lines = [line for _, line, _ in expected[:4] + expected[6:]] + [
        "",
        "no comma",
        '1,2014-04-03,"cut',
    ]
    return {
        "stored_result": [row for row, _, _ in expected],
        "result_lines": make_numbered_lines("part-0.csv", lines),
        "stored_documents": [
            document for _, _, document in expected[:6] + swapped + [make_record(5)]
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table."""
    first_day = date(2017, 1, 2)
    second_day = date(2017, 1, 3)
    return LOOKUP_ROWS | {
        **make_edge_case_outputs(),
        "arrivals": make_edge_case_arrivals(1200),
        "arrival_revisions": make_edge_case_revisions(600),
        "happiness_editions": make_edge_case_editions(),
        "lookup_lines": make_edge_case_lookup_lines(),
        "fact_lines": [
            *make_numbered_lines(
                "a.csv", [*GOOD_FACT_LINES, *BAD_FACT_LINES], delivery="2015-01"
            ),
            *make_numbered_lines("b.csv", GOOD_FACT_LINES, delivery="2015-02"),
            *make_numbered_lines("c.csv", GOOD_FACT_LINES[:2], delivery="2015-02"),
            *make_numbered_lines("d.csv", [GOOD_FACT_LINES[0], ""], delivery="2015-03"),
            *make_numbered_lines("e.csv", [",,,,,,,,,"], delivery="2015-04"),
        ],
        "arrival_lines": [
            *make_numbered_lines(
                "a.txt",
                [*EXTRACT_HEADERS, *GOOD_EXTRACT_LINES, *BAD_EXTRACT_LINES],
                export_date=first_day,
            ),
            *make_numbered_lines("b.txt", EXTRACT_HEADERS, export_date=second_day),
            *make_numbered_lines("c.txt", GOOD_EXTRACT_LINES, export_date=second_day),
        ],
    }
