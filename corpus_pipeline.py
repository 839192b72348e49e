"""Turn raw documents into training token ids: clean, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the input table directory.
Its output is written to shared storage before the next stage starts, so losing an executor
recomputes at most part of one stage. Given a target directory, an interrupted job resumes after
the last completed stage::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source> <target>
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import Warehouse, open_session
from rxledger.llm.decontamination import ContaminationDetector
from rxledger.llm.jaccard import JaccardJoin
from rxledger.llm.line_dedup import LineDeduplicator
from rxledger.llm.queries import fit_toxicity, load_tokenizer, read_table

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are kept.

    The model is trained on the labelled documents in ``sf_dir``, whether or not they are still in ``docs``.
    """
    classifier = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return classifier.keep_below(docs, "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty as a result, and recompute ``n_chars``.

    Texts that were already null or blank are left unchanged.
    """
    cleaned_df = LineDeduplicator().clean(docs, drop_emptied=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and blank texts are all kept."""
    return JaccardJoin().keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing half of a benchmark item, or a long span of it. Null and empty texts are kept."""
    return ContaminationDetector().keep_clean(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting them if present. A null text has no tokens."""
    encoded_df = docs.withColumn("token_ids", load_tokenizer(spark).encode("text"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through, and empty input gives empty output.

    Each stage writes plain Parquet to ``<target>/corpus/<stage>``, or to scratch space if there is no target. A stage
    is skipped if its output was built from the same input files. Use a new target if settings or vocabularies change.
    """
    warehouse = Warehouse(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    version = _fingerprint_inputs(spark, sf_dir)
    for name, stage in STAGES:
        table = warehouse.table("corpus", name)
        if table.state().notes.get("made_from") != version:
            table.replace(stage(spark, docs, sf_dir), made_from=version)
        docs, version = table.read(), table.state().stamp
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of all input files without opening them."""
    paths = [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "source", help=f"folder of the Parquet tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "target",
        help="folder for the result of each stage; an unfinished run there is resumed",
    )
    options = parser.parse_args(argv)
    encoded_df = run(open_session(), options.source, options.target)
    encoded_df.selectExpr(
        "count(*) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
