"""Queries that apply the corpus operators to whole tables, given a Spark session and a source directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.frames import select_columns
from rxledger.functions.joins import lookup_join
from rxledger.functions.scratch import materialise, new_scratch_path
from rxledger.llm import html_text, web_archives
from rxledger.llm.byte_pairs import Tokenizer, Vocabulary
from rxledger.llm.decontamination import ContaminationDetector
from rxledger.llm.jaccard import JaccardJoin
from rxledger.llm.language_id import LanguageIdentifier
from rxledger.llm.line_dedup import LineDeduplicator
from rxledger.llm.pivot_search import PivotIndex, quantise
from rxledger.llm.sharding import plan_shards
from rxledger.llm.toxicity import ClassifierChain

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        spark,
        Vocabulary.from_file(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        ),
    )


def fit_toxicity(documents_df: DataFrame, labels_df: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on the ``quality`` and ``toxic`` labels that predicts junk first, then toxicity."""
    return ClassifierChain.fit(
        documents_df,
        select_columns(labels_df, "doc_id", "toxic", junk="1 - quality"),
        ["junk", "toxic"],
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    encoded_df = read_table(spark, source, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("tokens")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(tokens.packed_ids) div 4 AS n_tokens",
        "sha2(tokens.packed_ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def extract_page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, source, "pages").select(
        "page_id", "url", html_text.extract_main_text("html").alias("text")
    )
    return pages_df.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return JaccardJoin().groups(read_table(spark, source, "documents"))


def assign_balanced_shards(
    spark: SparkSession, source: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, by language, source and length."""
    plan_df = plan_shards(
        read_table(spark, source, "documents"),
        ["lang", "source", "n_chars"],
        shards=num_shards,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "checksum AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def best_matching_vectors(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """For every hundredth embedding, find the top ``k`` other embeddings by inner product."""
    vectors_df = read_table(spark, source, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return PivotIndex.build(vectors_df).search(vectors_df.filter("vec_id % 100 = 0"), k)


def deduplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, allowing up to two word edits."""
    return LineDeduplicator().clean(
        read_table(spark, source, "documents").select("doc_id", "text"),
        count_as="lines_removed",
    )


def detect_benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item in any order, or 13 consecutive words from one."""
    return ContaminationDetector().verdicts(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the data and holding out the rest for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents_df = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    identifier = LanguageIdentifier.fit(documents_df.filter("NOT held_out"))
    predictions_df = documents_df.select(
        "doc_id", "held_out", identifier.identify("text").alias("verdict")
    )
    rejected_sql = "verdict.language != verdict.nearest"
    return select_columns(
        predictions_df,
        "doc_id",
        "held_out",
        lang_pred="verdict.nearest",
        score="verdict.score",
        rejected=rejected_sql,
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages, deduplicating large payloads, then read the packages back and summarise each page's record."""
    output_dir = target or new_scratch_path(spark, "archives")
    web_archives.write_packages(read_table(spark, source, "pages"), output_dir)
    records_df = web_archives.read_records(
        web_archives.read_indexes(web_archives.list_packages(spark, output_dir))
    )
    payload_summary_sql = "struct(bigint(page_id) AS page_id, bigint(length(payload)) AS bytes, sha1(payload) AS digest)"
    records_df = materialise(
        select_columns(
            records_df,
            "record_id",
            "record_type",
            "refers_to",
            held=payload_summary_sql,
        )
    )
    responses_df = select_columns(
        records_df.filter("record_type = 'response'"),
        refers_to="record_id",
        original="held",
    ).distinct()
    revisits_df = lookup_join(
        records_df.filter("record_type = 'revisit'"), responses_df, ["refers_to"]
    )
    return select_columns(
        records_df.filter("record_type = 'response'").unionByName(
            revisits_df, allowMissingColumns=True
        ),
        "held.page_id",
        payload_bytes="coalesce(original, held).bytes",
        payload_digest="coalesce(original, held).digest",
        record_type="record_type",
        refers_to="original.page_id",
    )


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and score every document."""
    documents_df = read_table(spark, source, "documents")
    chain = fit_toxicity(documents_df, read_table(spark, source, "labels"))
    scored_df = documents_df.select(
        "doc_id", chain.probabilities("text").alias("chance")
    )
    return select_columns(
        scored_df,
        "doc_id",
        toxic="chance.toxic > 0.5",
        p_toxic="chance.toxic",
        p_junk="chance.junk",
    )
