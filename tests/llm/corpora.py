"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id label doc score count row digest fingerprint first component_id kept stratum cutoffs "
    "n_words n_tokens shard host wrapper content payload vector ids decoded _salt"
).split()

_SYLLABLES = "ka lo mi ren sa tor vu nel pa dis or el".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def prose(seed, words=120):
    """Generate sentences of random pseudowords."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(seed):
    """Generate low-quality text with excess symbols, all caps or repeated words."""
    words = split_words(prose(seed))
    corrupted_variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} {word}" for word in words],
    )
    return " ".join(corrupted_variants[seed % 3])


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "a b c a b c a b",
    "same line\n\nsame line\n \n \nsame line \nsame line",
    "no\xa0break\x1cnor\x85here ÉCOLE école \N{GRINNING FACE} 漢字 <#*$%&|>",
    "nul\x00inside",
    "x" * 5000,
    prose(0, 250_000),
]


def documents(spark, texts, ids=None):
    """Create a documents DataFrame. Every seventh row has a null language, source and length."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            *(("en", "web", len(text or "")) if index % 7 else (None, None, None)),
        )
        for index, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, table_name, query):
    """Run a DuckDB query over one Parquet table and return the rows."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(data_dir) / f"{table_name}.parquet")
        )
        return connection.sql(query).fetchall()
