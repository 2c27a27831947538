"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last return the `documents` schema; extra columns are ignored. Nulls, empty texts and
duplicate rows are handled by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.llm import jobs
from demandloom.llm.line_dedup import remove_repeated_lines
from demandloom.llm.mixing import explode_copies
from demandloom.llm.simhash import drop_near_duplicates
from demandloom.llm.toxicity import score_toxicity
from demandloom.sources.outputs import resolve_output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.7, including null and empty texts."""
    model = jobs.train_toxicity_model(spark, sf_dir)
    return (
        score_toxicity(docs, model, threshold=0.7)
        .filter(~F.col("toxic"))
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars`. No row is dropped."""
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    deduped_df = remove_repeated_lines(docs, min_lines=1)
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mix weights. Each document appears 0, 1 or 2 times, with the same ID."""
    return explode_copies(jobs.build_default_mix(docs)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicate rows, into 4096-token sequences."""
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage writes Parquet output that the next one reads."""
    output_folder = resolve_output_folder(spark, "corpus_pipeline", out_dir)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output_folder.write(name, stage(spark, docs, sf_dir))
    return docs
