"""Jobs that run each corpus operator on its full input table with production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding), each stored as `<data_dir>/<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.llm.batches import configure_arrow_batch_size
from demandloom.llm.embedding_dedup import group_similar_embeddings
from demandloom.llm.license_templates import KEY_PHRASES, NOTICES
from demandloom.llm.licenses import scan_licenses
from demandloom.llm.line_dedup import remove_repeated_lines
from demandloom.llm.mixing import assign_cyclic_weights, mix_sources
from demandloom.llm.packing import pack_pieces
from demandloom.llm.personal_data import DETECTORS, find_personal_data
from demandloom.llm.quality import assess_quality
from demandloom.llm.simhash import group_by_simhash
from demandloom.llm.substring_dedup import remove_repeated_substrings
from demandloom.llm.tokens import tokenize_into_pieces
from demandloom.llm.toxicity import ToxicityModel, score_toxicity
from demandloom.llm.toxicity_training import fit_toxicity_model
from demandloom.sources.tables import table_path

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table and set the session's Arrow batch size for document-sized rows."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(folder, "documents"))


def is_holdout() -> Column:
    """Flag the third of ids whose labels are held out for evaluation and never used in training."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = spark.read.parquet(table_path(folder, "labels"))
    return fit_toxicity_model(
        read_documents(spark, folder), labels.filter(~is_holdout())
    )


def build_default_mix(documents: DataFrame) -> DataFrame:
    """Mix sources with cyclic 5/2/1 weights to 150% of all words, at most 2 copies per document."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(documents, weights, total_ratio=1.5, max_copies=2)


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document piece, replacing token ids with a checksum."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR"
        )
    pieces = tokenize_into_pieces(
        documents, os.path.join(folder, TOKENIZER_FILE), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4096-token sequences as possible; return one row per piece."""
    return build_sequence_layout(read_documents(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality using count-based heuristics and per-language perplexity."""
    return assess_quality(read_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 200 bytes."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of lines, keeping the first occurrence."""
    return remove_repeated_lines(read_documents(spark, data_dir), min_lines=1).select(
        "doc_id",
        "text",
        F.size("removed_runs").cast("long").alias("n_removed_runs"),
        "n_removed_lines",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind, and list all spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in the weighted source mix."""
    return build_default_mix(read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return group_by_simhash(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the key phrases and license notices it contains."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(KEY_PHRASES)
    )
    return scan_licenses(read_documents(spark, data_dir), KEY_PHRASES + NOTICES).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained on two thirds of the labels."""
    model = train_toxicity_model(spark, data_dir)
    return score_toxicity(read_documents(spark, data_dir), model, threshold=0.7).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        "evidence",
        "n_clauses",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at a cosine similarity threshold of 0.95."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return group_similar_embeddings(embeddings, min_cosine=0.95)
