"""End-to-end queries that run the text operators on a data directory with the training corpus settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.corpus import (
    document_key,
    read_corpus_table,
    tokenizer_file,
    text_or_empty,
)
from tripmart.llm.jaccard import Similarity, similarity_groups
from tripmart.llm.language import fit_language_model, identify_languages
from tripmart.llm.mixing import Tempered, keyword_topic, mix_documents, word_count
from tripmart.llm.neighbours import quantize_embedding, top_k_by_inner_product
from tripmart.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tripmart.llm.repeats import remove_repeated_passages, remove_repeats
from tripmart.llm.segmentation import count_words
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.urls import ALLOW, BLOCK, filter_urls, extract_visible_text
from tripmart.session import create_small_dataframe
from tripmart.sources.scratch import materialize

URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

QUANTIZATION_SCALE = 1024
QUERY_ID_STEP = 100

NEAR_DUPLICATE_SIMILARITY = Similarity(words=3, threshold=0.9)

# Downweight large sources strongly, and large languages and topics less so.
MIXTURE_TARGETS = {
    "source": Tempered(0.5),
    "lang": Tempered(0.7),
    "topic": Tempered(0.9),
}
MIXTURE_TOKEN_SHARE = 0.5


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page, segmenting URLs with word counts from the pages' text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    word_counts = materialize(
        count_words(pages.select(extract_visible_text(F.col("html")).alias("text")))
    )
    return filter_urls(
        pages,
        create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        ),
        word_counts,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_corpus_table(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_pieces(
        _tokenize_for_packing(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Return the packed training sequences with their token ids."""
    return assemble_sequences(pack_pieces(_tokenize_for_packing(documents)))


def _tokenize_for_packing(documents: DataFrame) -> DataFrame:
    return tokenize_pieces(
        documents, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth id, return the top 10 other vectors by inner product after quantization."""
    embedding = quantize_embedding(F.col("embedding"), QUANTIZATION_SCALE)
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", embedding.alias("embedding")
    )
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, k=10
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({QUANTIZATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % {QUERY_ID_STEP} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of the remaining bytes.

    The last three columns report the same for repeated passages of over 50 words, which may be shorter than the
    byte threshold. Both rules are applied to the input independently.
    """
    documents = read_corpus_table(spark, data_dir)
    byte_stats = _summarize_removals(remove_repeats(documents))
    passage_stats = _summarize_removals(remove_repeated_passages(documents)).select(
        "document",
        F.col("n_removed").alias("n_passage_bytes"),
        F.col("n_spans").alias("n_passages"),
        F.col("kept_sha256").alias("without_passages_sha256"),
    )
    return byte_stats.join(passage_stats.distinct(), "document", "left").drop(
        "document"
    )


def _summarize_removals(deduplicated: DataFrame) -> DataFrame:
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return deduplicated.select(
        document_key().alias("document"),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and number of direct matches."""
    return similarity_groups(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY, count_links=True
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's labels, its calibrated sampling rate and whether it was sampled into the mixture."""
    labelled = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        keyword_topic().alias("topic"),
        word_count().alias("n_tokens"),
    )
    return mix_documents(materialize(labelled), MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)
