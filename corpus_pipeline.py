"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table folder. All stages but
the last preserve the document columns, including extra ones. Empty input produces empty output.

Edge cases are handled as documented by each operator. Null and empty texts get the same score, are
never treated as duplicates, and tokenize to a single end token. A null source is treated as a
separate source. The second stage keeps one row per ID. Long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.llm import mixing, near_duplicates, packing, passages, quality
from certkeep.llm.staging import self_cleaning, write_staging_table
from certkeep.sources.tables import get_table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    labels = spark.read.parquet(get_table_path(sf_dir, "labels"))
    return quality.drop_low_quality(docs, quality.train_quality_model(docs, labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, 80% similarity)."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages, recompute ``n_chars`` and drop documents left empty."""
    trimmed = passages.remove_repeats(docs, passages.SHORT_PASSAGE_BYTES)
    return trimmed.withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size.

    Upsampled copies keep their document's ID. Existing ``copy`` or ``shuffle_key`` columns are
    overwritten.
    """
    mixed = mixing.mix_sources(docs, exponent=0.5)
    return mixed.drop(*(set(mixed.columns) - set(docs.columns)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token IDs, into 2,048-token sequences.

    Sequences are returned in random order, and ``copy`` distinguishes copies of the same document.
    """
    return packing.shuffle_sequences(packing.pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


@self_cleaning
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = write_staging_table(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    return _run_stages(spark.read.parquet(get_table_path(sf_dir, "documents")), sf_dir)
