"""Small test corpora. All words, languages and toxic terms are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "pa", "ki", "su"],
    "bb": ["sch", "ür", "ein", "ach", "ber", "ung", "ne", "öl"],
    "cc": ["жа", "ро", "ни", "ст", "во", "ка", "ль", "те"],
}


def generate_text(seed, n_words=60, lang="aa"):
    """Generate deterministic text that shares no long passage with text from another seed."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12 345 !!! ---",
    "x",
    "Straße İSTANBUL ǅ \u00a0 \u2003 漢字 😀\x00 tail",
    "again " * 300,
    "a b " * 150,
    "y" * 70_000,
    generate_text("long", 30_000),
]
EDGE_CASE_ROWS = [
    *[(1000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    (None, generate_text("no id")),
    (None, generate_text("no id either")),
    (None, None),
    (2000, generate_text("repeated row")),
    (2000, generate_text("repeated row")),
    (2001, generate_text("one id")),
    (2001, generate_text("two texts")),
    (-(2**63), generate_text("least id")),
    (2**63 - 1, generate_text("least id")),
]
# Names that collide with output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = """
    key _key place Fields slot shard row row_no _salt root name digest fingerprint toxic score lang_pred held_out kept
    n_words n_hit hit_spans item_ids n_tokens start licenses terms sentence_ids evidence count a.b `odd`
""".split()


def make_documents_table(rows):
    """Build an Arrow table of documents from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def add_text_columns(table, column_names):
    """Append a string column for each name, using the name as its constant value."""
    for name in column_names:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return table


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(make_documents_table(rows)).repartition(partitions)


def write_corpus(output_dir, rows, benchmark=(), labels=()):
    """Write the documents, benchmark and labels tables as Parquet and return the directory path."""
    tables = {
        "documents": rows if isinstance(rows, pa.Table) else make_documents_table(rows),
        "benchmark": _pairs(benchmark, item_id=pa.int64(), text=pa.string()),
        "labels": _pairs(labels, doc_id=pa.int64(), toxic=pa.int32()),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _pairs(rows, **column_types):
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )


def to_row_multiset(df, *columns):
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
