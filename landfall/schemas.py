"""The declared columns of every input and of every stored table. Nothing is ever inferred."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

Columns = Mapping[str, str]


def text_width(sql_type: str) -> int | None:
    """The n of ``varchar(n)``; None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    return int(match[1]) if match else None


def value_type(sql_type: str) -> str:
    """The type that a DataFrame gives to a column declared as ``sql_type``."""
    return "string" if text_width(sql_type) else sql_type


def ddl(columns: Columns) -> str:
    """The columns as a DataFrame schema."""
    return ", ".join(
        f"`{name}` {value_type(sql_type)}" for name, sql_type in columns.items()
    )


@dataclass(frozen=True)
class Layout:
    """How a table is stored. With ``month_of`` it is divided by the month of that column.

    Readers tell a text file's codec from its name, so layouts that differ only in ``text_codec`` are equal.
    """

    name: str
    columns: Columns
    file_format: str = "parquet"
    month_of: str | None = None
    text_codec: str = field(default="none", compare=False)

    def compressed(self) -> "Layout":
        """This layout with its CSV or JSON files packed by gzip."""
        return replace(self, text_codec="gzip")

    def widened(self) -> "Layout":
        """This layout for rows that are typed already and must all be kept: any text, 64-bit ids."""
        columns = {
            name: "bigint" if name == "id" else value_type(kind)
            for name, kind in self.columns.items()
        }
        return replace(self, columns=columns)

    def bad_lines(self) -> "Layout":
        """Where the lines that could not be loaded into this table are set aside."""
        return Layout(f"{self.name}_bad_lines", {**LINE_COLUMNS, "problem": "string"})


SCORE = "decimal(8,5)"

# The nine fields of a raw arrival record that cleaning uses, in the order of the text extracts.
RAW_COLUMNS = {
    "cicid": "double",
    "arrdate": "double",
    "depdate": "double",
    "i94res": "double",
    "i94bir": "double",
    "gender": "string",
    "i94visa": "double",
    "i94mode": "double",
    "airline": "string",
}

# The figures of the well-being report, in the order of its file.
REPORT_SCORES = (
    "happiness_score",
    "lower_confidence",
    "upper_confidence",
    "economy",
    "family",
    "health",
    "freedom",
    "trust_on_gov",
    "generosity",
    "dystopia",
)

LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line": "string"}

# The star schema, with the types and text widths that a load from delimited files enforces.
FACT = Layout(
    "immigration_fact",
    {
        "id": "bigint",
        "arrival_date": "date",
        "departure_date": "date",
        "arrival_country": "int",
        "age": "int",
        "gender": "varchar(1)",
        "visa_type": "int",
        "mode": "int",
        "airline": "varchar(5)",
        "duration": "int",
    },
)
COUNTRY = Layout("country", {"id": "int", "country": "varchar(50)"})
MODE_DIM = Layout("mode_dim", {"id": "int", "mode": "varchar(20)"})
VISA_DIM = Layout("visa_dim", {"id": "int", "visa": "varchar(20)"})
HAPPINESS = Layout(
    "happiness",
    {
        "country": "varchar(30)",
        "region": "varchar(50)",
        "happiness_rank": "int",
        **dict.fromkeys(REPORT_SCORES, SCORE),
    },
)
HAPPINESS_DIM = Layout(
    "happiness_dim",
    {
        "id": "bigint",
        "country": "string",
        "region": "string",
        "happiness_score": SCORE,
        "economy": SCORE,
    },
)
FACT_COLUMNS = FACT.widened().columns

# What is published from the star schema.
RESULT = Layout(
    "result",
    {
        "id": "bigint",
        "arrival_date": "date",
        "departure_date": "date",
        "arrival_country": "int",
        "age": "int",
        "gender": "string",
        "visa": "string",
        "mode": "string",
        "airline": "string",
        "duration": "int",
        "country": "string",
        "region": "string",
    },
)
STAR_TABLES = (FACT, COUNTRY, HAPPINESS, MODE_DIM, VISA_DIM, HAPPINESS_DIM, RESULT)
RESULT_EXPORT = Layout("result_export", RESULT.columns, "csv")
DOCUMENTS = Layout(
    "documents",
    {
        "id": "bigint",
        "arrival_date": "string",
        "departure_date": "string",
        "age": "int",
        "gender": "string",
        "visa": "string",
        "mode": "string",
        "airline": "string",
        "duration": "int",
        "country": "string",
        "region": "string",
        "happiness_score": "double",
        "economy": "double",
        "is_more_happy": "string",
        "is_better_economy": "string",
        "day": "int",
    },
    "json",
)

# The clean fact as delimited files, and as the table that loads and streams add to.
STAGED_FACT = Layout("staged_fact", FACT_COLUMNS, "csv")
MONTHLY_FACT = Layout("fact_by_month", FACT_COLUMNS, month_of="arrival_date")

# The Parquet tables of an input folder, with the columns that are read from them.
INPUT_TABLES = {
    "arrivals": {
        **RAW_COLUMNS,
        "i94port": "string",
        "admnum": "double",
        "filed_at": "timestamp",
    },
    "arrival_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp",
        "withdrawn": "boolean",
        **RAW_COLUMNS,
    },
    "arrival_lines": {**LINE_COLUMNS, "export_date": "date"},
    "fact_lines": {**LINE_COLUMNS, "delivery": "string"},
    "lookup_lines": LINE_COLUMNS,
    "country_codes": COUNTRY.widened().columns,
    "mode_codes": MODE_DIM.widened().columns,
    "visa_codes": VISA_DIM.widened().columns,
    "happiness": HAPPINESS.widened().columns,
    "happiness_editions": {"edition": "int", **HAPPINESS.widened().columns},
    "stored_result": RESULT.columns,
    "result_lines": LINE_COLUMNS,
    "stored_documents": DOCUMENTS.columns,
}
