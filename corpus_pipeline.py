"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and is materialized before
the next starts. All stages but the last preserve their input columns. Empty input yields empty output throughout.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.jaccard import Similarity, drop_near_duplicates
from tripmart.llm.language import fit_language_model, has_letter, identify_languages
from tripmart.llm.mixing import explode_copies, keyword_topic, mix_documents, word_count
from tripmart.llm.queries import (
    MIXTURE_TARGETS,
    MIXTURE_TOKEN_SHARE,
    build_packing_plan,
    build_training_sequences,
)
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.stages import resume_stages, run_stages
from tripmart.sources import storage
from tripmart.sources.scratch import scratch_scope

NEAR_DUPLICATES = Similarity(words=5, threshold=0.8)
# Even a passage of 50 short words is longer than this.
REPEATED_PASSAGE_BYTES = 200


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The model is trained on documents with a `lang` label. If there are none, no text is flagged as ambiguous.
    """
    predictions = identify_languages(
        _select_with_row_struct(docs.filter(has_letter()), "text"),
        fit_language_model(docs),
    )
    return predictions.filter(~F.col("ambiguous")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents that this reduces to whitespace.

    `n_chars` is updated to match. Documents with no repeated passage, including null and empty ones, are unchanged.
    """
    texts = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", F.col("row").dropFields("text")
    )
    deduped = remove_repeats(texts, REPEATED_PASSAGE_BYTES, whole_characters=True)
    is_unchanged = F.size("spans") == 0
    remaining_text = F.col("kept").cast("string")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length(remaining_text)
        )
    return deduped.filter(is_unchanged | remaining_text.rlike(r"\S")).select(
        *(value.alias(name) for name, value in columns.items())
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic shares. Null labels form their own category."""
    labelled = _select_with_row_struct(docs, "doc_id", "source", "lang", "text")
    labelled = labelled.withColumns(
        {"topic": keyword_topic(), "n_tokens": word_count()}
    )
    return explode_copies(
        mix_documents(labelled, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into sequences. Null text is treated as an empty string."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", draw_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing plan (each piece's sequence and offset)."""
    return run_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Run the pipeline from the command line, writing the sequences and their token ids instead of the packing plan."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new path for the sequences")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's rows here, so that a stopped run can be resumed",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    with builder.getOrCreate() as spark, scratch_scope(spark):
        if storage.exists(spark, args.output):
            raise FileExistsError(args.output)
        if args.work_dir:
            docs = resume_stages(spark, args.data_dir, STAGES[:-1], args.work_dir)
        else:
            docs = run_stages(spark, args.data_dir, STAGES[:-1])
        build_training_sequences(docs).write.parquet(args.output)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct of all input columns, so an operator's output can't overwrite them."""
    return docs.select(F.struct("*").alias("row"), *columns)


if __name__ == "__main__":
    main()
