"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names the operators use themselves, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id row bytes size count copies rank length offset score predicted label kept fingerprint line target bucket "
    "digest grade severity start base _serial"
).split()

SYLLABLES = "ka lo mi ne ru sa ti vo ze wu pa do fi gé hü".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def make_df_with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            name, pa.array(["unrelated"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    return make_df_with_conflicting_columns(
        spark, pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    )


def make_edge_case_rows():
    """Return rows covering null, empty, blank, very long and identical texts, duplicate rows, and null or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n"),
        (9004, generate_text("long", 30_000)),
        (9005, generate_text("tie", 40), "b"),
        (9006, generate_text("tie", 40), "a"),
        (9007, generate_text("twice", 30), "a"),
        (9007, generate_text("twice", 30), "a"),
        (9008, "a version", "a"),
        (9008, "the greater version", "a"),
        (None, generate_text("no id", 30), "b"),
        (-5, "Ünï cödé 😀 é \x00 ΟΔΟΣ İ <|endoftext|> it's 12"),
    ]


def deduplicate_by_id(rows):
    """Keep the lexicographically greatest text per non-null ID, as ID-keyed operators do, and sort by ID."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )
