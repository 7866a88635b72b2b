"""Prepare a corpus: filter toxic documents, remove exact and near duplicates, decontaminate, then tokenize.

Each stage consumes the previous stage's output. All stages but the last only filter rows and preserve any extra
columns. Null text is treated as empty, null IDs are valid but sort last in tie-breaks, text is never truncated, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import bpe, decontamination, exact_dedup, jaccard, toxicity
from cohortmill.llm.corpus import read_corpus
from cohortmill.llm.queries import TOKENIZER
from cohortmill.llm.token_ids import token_count, tokenizer_file
from cohortmill.llm.toxicity_training import fit_toxicity, select_training_rows
from cohortmill.session import build_session
from cohortmill.sources.storage import join_path, create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on labelled documents and drop any document it flags. Drops nothing without labels."""
    model = fit_toxicity(
        select_training_rows(docs, read_corpus(spark, sf_dir, "labels"))
    )
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate byte-identical documents, including fully duplicated rows, keeping one row with the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each connected component of near duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the entire item if it is shorter."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), window=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, token_ids, n_tokens`` and digests of the token IDs and decoded text."""
    return bpe.encode_and_decode(docs, tokenizer_file(TOKENIZER)).select(
        "doc_id",
        "token_ids",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encode_decode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet for the next stage, then its scratch files are removed.
    """
    docs = read_corpus(spark, sf_dir)
    staging_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(join_path(staging_dir, name))
        docs = spark.read.parquet(join_path(staging_dir, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder that holds the datasets documents, labels and benchmark",
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
