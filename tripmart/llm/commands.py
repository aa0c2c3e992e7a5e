"""CLI commands for the text operators. Each reads a Parquet table and writes a new one."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.fingerprints import with_fingerprints
from tripmart.llm.jaccard import Similarity, drop_near_duplicates, similarity_groups
from tripmart.llm.language import fit_language_model, identify_languages
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.mixing import (
    Target,
    Tempered,
    explode_copies,
    mix_documents,
    mixture_report,
    word_count,
)
from tripmart.llm.neighbours import top_k_by_inner_product
from tripmart.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from tripmart.llm.repeats import MIN_REPEAT_BYTES, remove_repeats
from tripmart.llm.segmentation import count_words
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.urls import filter_urls, extract_visible_text
from tripmart.sources import storage
from tripmart.sources.scratch import materialize, materialize_with_cleanup

Command = Callable[[DataFrame, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own SparkSession. Arguments are validated before Spark starts."""
    args = build_parser().parse_args(argv)
    with SparkSession.builder.appName(args.command).config(
        "spark.ui.enabled", False
    ).getOrCreate() as spark:
        run_command(spark, args)


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the command, write its result and return it. Fail fast if an output path already exists."""
    for path in filter(None, (args.output, getattr(args, "report", None))):
        if storage.exists(spark, path):
            raise FileExistsError(path)
    return materialize_with_cleanup(
        spark, lambda: args.run(spark.read.parquet(args.input), args), args.output
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per operator."""
    parser = argparse.ArgumentParser(prog="python -m tripmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new path for the result")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_option = add_command("filter-urls", _filter_urls)
    add_option("--rules", required=True, help="a table with host, path and verdict")
    add_option(
        "--examples",
        help="a table with url and verdict, to learn from besides the ruled pages",
    )

    add_option = add_command("identify-languages", _identify_languages)
    add_option(
        "--labelled",
        help="a table with text and lang to learn from; by default the input",
    )

    add_option = add_command("count-tokens", _count_tokens)
    add_option(
        "--tokenizer",
        required=True,
        help="a byte-level BPE file of the tokenizers library",
    )

    add_option = add_command("pack", _pack)
    add_option("--tokenizer", required=True, help="a file of the tokenizers library")
    add_option(
        "--end-id", type=int, required=True, help="the token that ends every document"
    )
    add_option(
        "--capacity",
        type=int,
        default=SEQUENCE_TOKENS,
        help="tokens per sequence (%(default)s)",
    )

    add_option = add_command("nearest", _find_nearest_neighbours)
    add_option("--queries", required=True, help="a table with vec_id and embedding")
    add_option("-k", type=int, default=10, help="neighbours per query (%(default)s)")

    add_command("fingerprint", _fingerprint)

    add_option = add_command("remove-repeats", _remove_repeats)
    add_option(
        "--min-bytes",
        type=int,
        default=MIN_REPEAT_BYTES,
        help="the shortest passage to cut (%(default)s)",
    )

    for add_option in (
        add_command("group-duplicates", _group_duplicates),
        add_command("drop-duplicates", _drop_duplicates),
    ):
        add_option(
            "--words",
            type=int,
            default=Similarity.words,
            help="words per shingle (%(default)s)",
        )
        add_option(
            "--threshold",
            type=float,
            default=Similarity.threshold,
            help="least Jaccard index (%(default)s)",
        )

    add_command("scan-licenses", _scan_licenses)

    add_option = add_command("mix", _mix)
    add_option(
        "--targets",
        type=_parse_targets,
        required=True,
        help='for each label column, weights or a tempering exponent: {"source": {"web": 3, "books": 1}, "lang": 0.7}',
    )
    add_option(
        "--token-share",
        type=float,
        required=True,
        help="the size of the mixture, as a share of all tokens",
    )
    add_option(
        "--max-copies",
        type=int,
        default=1,
        help="how often a document may be drawn (%(default)s)",
    )
    add_option(
        "--seed",
        type=int,
        default=0,
        help="another seed draws other documents (%(default)s)",
    )
    add_option(
        "--report", help="a new path for each label's found, target and drawn share"
    )
    return parser


def _parse_targets(text: str) -> dict[str, Target]:
    targets = json.loads(text)
    if not isinstance(targets, dict):
        raise argparse.ArgumentTypeError(
            "expected a JSON object with an entry for each label column"
        )
    return {
        column: spec if isinstance(spec, dict) else Tempered(float(spec))
        for column, spec in targets.items()
    }


def _filter_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block each page (page_id, url, html) based on its URL."""
    read = pages.sparkSession.read.parquet
    word_counts = materialize(
        count_words(pages.select(extract_visible_text(F.col("html")).alias("text")))
    )
    return filter_urls(
        pages,
        read(args.rules),
        word_counts,
        examples=read(args.examples) if args.examples else None,
    )


def _identify_languages(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the detected language of each document."""
    training_df = (
        documents.sparkSession.read.parquet(args.labelled)
        if args.labelled
        else documents
    )
    return identify_languages(documents, fit_language_model(training_df))


def _count_tokens(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the token count of each document."""
    return count_tokens(documents, args.tokenizer)


def _pack(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces_df = tokenize_pieces(documents, args.tokenizer, args.end_id, args.capacity)
    return assemble_sequences(pack_pieces(pieces_df, args.capacity))


def _find_nearest_neighbours(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the top-k vectors (vec_id, embedding) by inner product for each query."""
    return top_k_by_inner_product(
        vectors.sparkSession.read.parquet(args.queries), vectors, args.k
    )


def _fingerprint(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a fingerprint of each document that is independent of paragraph order."""
    return with_fingerprints(documents)


def _remove_repeats(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove repeated substrings from each document and add the removed byte ranges."""
    cleaned_df = remove_repeats(documents, args.min_bytes, whole_characters=True)
    return cleaned_df.withColumn(
        "text", F.when(F.isnotnull("text"), F.col("kept").cast("string"))
    ).drop("kept")


def _group_duplicates(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return similarity_groups(documents, Similarity(args.words, args.threshold))


def _drop_duplicates(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate group."""
    return drop_near_duplicates(documents, Similarity(args.words, args.threshold))


def _scan_licenses(files: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Detect the declared or inherited license of each file (doc_id, repo, path, text)."""
    return scan_licenses(files)


def _mix(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Sample documents to match target token shares, using word counts if the n_tokens column is missing."""
    counted_df = (
        documents
        if "n_tokens" in documents.columns
        else documents.withColumn("n_tokens", word_count())
    )
    mixed_df = mix_documents(
        counted_df, args.targets, args.token_share, args.max_copies, args.seed
    )
    if args.report:
        storage.write_parquet(mixture_report(mixed_df, args.targets), args.report)
    return explode_copies(mixed_df)
