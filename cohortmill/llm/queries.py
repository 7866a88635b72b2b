"""Queries that run the corpus operators on a directory of datasets. Each returns one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard,
    licenses,
    sharding,
    suffix_dedup,
    token_records,
)
from cohortmill.llm.corpus import read_corpus, stored, to_utf8_bytes
from cohortmill.llm.token_ids import token_count, tokenizer_file
from cohortmill.llm.toxicity import score_toxicity
from cohortmill.llm.toxicity_training import (
    fit_toxicity,
    is_held_out,
    select_training_rows,
)
from cohortmill.sources.storage import join_path, create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHARDS = 8


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.find_near_duplicates(
        read_corpus(spark, data_dir), n=3, threshold=0.9
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest document in each group as kept."""
    return exact_dedup.find_exact_duplicates(
        read_corpus(spark, data_dir), exact_dedup.IGNORE_WHITESPACE
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_corpus(spark, data_dir), tokenizer_file(TOKENIZER)
    ).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match and its byte range, if any, along with all detected licences."""
    best_match = F.get("matches", 0)
    return licenses.scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        best_match["start"].alias("start_byte"),
        best_match["end"].alias("end_byte"),
        F.size("matches").cast("long").alias("n_matches"),
        _to_sorted_csv(F.array_distinct("matches.license")).alias("licenses"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by language and length into eight size-balanced shards, co-locating duplicates if balance allows."""
    size = (F.octet_length(to_utf8_bytes("text")).cast("long") + 1).alias("size")
    checksum = F.crc32(to_utf8_bytes("text")).alias("text_crc32")
    metadata = stored(
        read_corpus(spark, data_dir).select("doc_id", "lang", "n_chars", size, checksum)
    )
    layout = sharding.ShardLayout(
        dimensions=["lang", "n_chars"], size="size", group="text_crc32"
    )
    sharded_df = sharding.assign_slots(
        sharding.fit_tree(metadata, layout, shards=SHARDS).assign(metadata)
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(
        select_training_rows(docs, read_corpus(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and return their offsets, token counts and checksums."""
    store_path = join_path(create_scratch_folder(spark, "tokens"), "store")
    token_records.write_records(
        read_corpus(spark, data_dir),
        store_path,
        tokenizer_file(TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return token_records.read_records(spark, store_path).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 400 bytes and return removal counts and a digest of the remaining text."""
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return suffix_dedup.remove_repeats(
        read_corpus(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    index = decontamination.build_temporary_index(read_corpus(spark, data_dir))
    return decontamination.measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_to_sorted_csv(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def _to_sorted_csv(values: Column) -> Column:
    """Cast the array elements to strings, sort them, and join them with commas."""
    return F.array_join(F.sort_array(values.cast("array<string>")), ",")
