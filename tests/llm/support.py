"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ki ko ku ma mi mo na ni no ra ri ro ta ti to".split(),
    "zh": "zhe shch vst brz prz gd ych ów ść dź czk wsz łe ję".split(),
}
# Column names that the operators use internally or return.
CONFLICTING_COLUMNS = """row document fingerprint component_id first node size draw origin weight target copies epoch score
    lang_pred held_out span start end ranges removed signals strength label passages item_id coverage owner repository
    candidates secrets host path rule verdict trust kind message lines parent depth root level count key""".split()


def table(spark, ddl, rows):
    """Create a DataFrame from a DDL schema, padding rows shorter than the schema with nulls."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, rows):
    return table(spark, DOCUMENT_DDL, rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def generate_text(seed, num_words, lang="ka"):
    """Generate random text averaging ten words per sentence and four sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ". ", ".\n"], [36, 3, 1])[0])
    return "".join(parts).rstrip(". \n") + "."


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows, and two texts sharing an ID."""
    return [
        (1, None, "ka", "a"),
        (2, "", "ka", "a"),
        (3, " \t\n", None, None),
        (4, generate_text(4, 150_000), "ka", "b"),
        (5, generate_text(5, 80, "zh"), "zh", None),
        (5, generate_text(5, 80, "zh"), "zh", None),
        (6, generate_text(6, 80), None, "a"),
        (6, generate_text(7, 80), "ka", "b"),
        (None, generate_text(8, 80, "zh"), "zh", "b"),
        (None, None),
    ]


def brute_force_components(nodes, is_linked):
    """Find connected components by comparing all pairs of nodes."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(is_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {frozenset(component) for component in components}
