"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {"en": "th er on an re he in ed", "de": "ch ei ung ß ä keit zu ver"}


def generate_text(seed, n_words, lang="en"):
    """Generate random pseudo-words from a language's syllables, twelve words per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_document(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and long texts, and duplicate rows/ids."""
    duplicate = make_document(903, generate_text(903, 60))
    return [
        make_document(900, None),
        make_document(901, ""),
        make_document(902, " \n\t\r\n"),
        duplicate,
        duplicate,
        make_document(904, generate_text(904, 55)),
        make_document(904, generate_text(905, 55)),
        make_document(None, generate_text(906, 70)),
        make_document(907, generate_text(907, 70), lang=None, source=None),
        make_document(908, "İ \x00 K\xa0x 😀 é \x1c \u2028 <|endoftext|> ~ a~b"),
        make_document(909, generate_text(909, 30_000)),
        make_document(None, None, None, None),
    ]


def create_documents_df(spark, rows, clashing=()):
    """Create a three-partition DataFrame, adding the `clashing` columns to test name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).repartition(
        3
    )
    extra_columns = (
        [*clashing, "_id", "_version", "_row", "odd.name"] if clashing else []
    )
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def read_sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
