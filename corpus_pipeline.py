"""From raw documents to token ids: clean, drop near duplicates, cut repeats, drop benchmark leaks, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. Every stage except the last preserves the input schema and updates ``n_chars`` if the text
changes. Edge cases are handled as described in :mod:`tripmart.llm` and each operator: the first stage drops null,
empty and short texts, and the second drops duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import Vocabulary, decode, encode
from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.documents import sanitize_text
from tripmart.llm.jaccard import drop_near_duplicates
from tripmart.llm.quality import clean_documents
from tripmart.llm.suffix_dedup import remove_repeats
from tripmart.llm.tasks import stored, workspace
from tripmart.session import build_session
from tripmart.sources.parquet import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are short, repetitive or mostly low quality."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100 bytes or more. Documents are kept even if they become empty."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, token_ids, n_tokens, round_trip``.

    ``round_trip`` indicates whether the token ids decode back to the document's text.
    """
    vocabulary = Vocabulary.load()
    encoded_df = encode(
        docs.select("doc_id", "text", F.xxhash64(sanitize_text()).alias("checksum")),
        vocabulary,
    )
    decoded_df = decode(encoded_df, vocabulary)
    round_trip = (F.xxhash64("decoded") == F.col("checksum")).alias("round_trip")
    return decoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        round_trip,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
