"""URL filtering: allow or block web pages by rule, falling back to a classifier on the words in the URL."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.segmentation import extract_letter_runs, segment_names
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&#?\w+;"


def extract_visible_text(html: Column) -> Column:
    """Strip HTML markup to approximate a page's visible text, accurately enough for word counts."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    block_threshold: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return page_id, host, path, `rule`, `verdict`, `block_probability` and `host_words` for each page.

    A page that matches a rule (see `apply_rules`) gets that rule's verdict. Matched pages also train a multinomial
    naive Bayes model on their host and path words, segmented by `segment_names` with `word_counts`. Unmatched pages
    are blocked if their probability is strictly above `block_threshold`. Words unseen in training are ignored, so a
    URL that is null or has no known words gets the class prior. Duplicate rows are preserved, and each counts in
    training.

    `examples` is optional extra training data with `url` and `verdict` columns. Examples count like matched pages
    in training, but do not act as rules or appear in the output. Verdicts other than allow or block are ignored.
    """
    phrase_cols = {
        "host_phrase": F.array_join(extract_letter_runs(F.col("host")), " "),
        "path_phrase": F.array_join(
            extract_letter_runs(F.coalesce(F.try_url_decode("path"), "path")), " "
        ),
    }
    rule_results = materialize(apply_rules(pages, rules).withColumns(phrase_cols))
    training_data = rule_results.select(*phrase_cols, "verdict")
    if examples is not None:
        training_data = training_data.union(
            examples.select(*_extract_host_and_path(), "verdict")
            .withColumns(phrase_cols)
            .select(training_data.columns)
        )
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (BLOCK, ALLOW)
    ]
    phrase_counts = (
        training_data.select(
            F.explode(F.array(*phrase_cols)).alias("phrase"), "verdict"
        )
        .groupBy("phrase")
        .agg(*verdict_counts)
    )
    phrase_scores = materialize(
        _score_phrases(
            materialize(_segment_phrases(materialize(phrase_counts), word_counts))
        )
    )

    host_scores = phrase_scores.toDF("host_phrase", "host_words", "host_evidence")
    path_scores = phrase_scores.drop("words").toDF("path_phrase", "path_evidence")
    scored_pages = lookup_join(
        lookup_join(rule_results, host_scores, ["host_phrase"], "left"),
        path_scores,
        ["path_phrase"],
        "left",
    )
    n_blocked, n_allowed = training_data.agg(*verdict_counts).first()
    log_odds = (
        math.log((n_blocked + 1) / (n_allowed + 1))
        + F.zeroifnull("host_evidence")
        + F.zeroifnull("path_evidence")
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        probability.alias("block_probability"),
        F.coalesce("host_words", F.array()).alias("host_words"),
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's page_id, URL `host` and `path`, and matching `rule` and `verdict` (null if unmatched).

    The host follows the first "://" and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    "://". `rules` has a case-insensitive host, a path and a verdict. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, and ties resolve to block. Rules
    can cover any number of hosts, since a page is checked only against those for its host and parent domains.
    """
    parsed_urls = pages.select("page_id", *_extract_host_and_path())
    rules = rules.withColumn("host", _ascii_lower(F.col("host")))
    rule_name = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.col("host").alias("domain"), rule.alias("rule")
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -n_labels)
                for n_labels in range(1, max_labels + 1)
            )
        )
    )
    host_domains = (
        parsed_urls.select("host").distinct().withColumn("domain", F.explode(domains))
    )
    rules_by_host = (
        lookup_join(host_domains, rules, ["domain"])
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    best_match = F.array_max(
        F.filter("rules", lambda candidate: F.col("path").startswith(candidate["path"]))
    )
    return lookup_join(
        parsed_urls, materialize(rules_by_host), ["host"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        best_match["name"].alias("rule"),
        best_match["verdict"].alias("verdict"),
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _segment_phrases(phrases: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each phrase's names into a single ordered `words` array, dropping phrases with no letters."""
    phrases = phrases.withColumn("digest", F.unhex(F.md5("phrase")))
    names = phrases.select(
        "digest", F.posexplode(F.split("phrase", " ")).alias("place", "name")
    )
    segmented = lookup_join(
        names, materialize(segment_names(names, word_counts)), ["name"]
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    return phrases.join(
        segmented.groupBy("digest").agg(F.flatten(ordered_words).alias("words")),
        "digest",
    )


def _score_phrases(phrases: DataFrame) -> DataFrame:
    """Return each phrase, its words and `evidence`: the log-likelihood ratio for blocking, with add-one smoothing."""
    tokens = phrases.select("digest", BLOCK, ALLOW, F.explode("words").alias("word"))
    counts = tokens.groupBy("word").agg(
        F.sum(BLOCK).alias(BLOCK), F.sum(ALLOW).alias(ALLOW)
    )
    counts = materialize(counts.filter(F.col(BLOCK) + F.col(ALLOW) > 0))
    vocab_size, block_total, allow_total = counts.agg(
        F.count("*"), F.zeroifnull(F.sum(BLOCK)), F.zeroifnull(F.sum(ALLOW))
    ).first()
    scale = (allow_total + vocab_size) / (block_total + vocab_size) if vocab_size else 1
    weights = counts.select(
        "word", F.log(scale * (F.col(BLOCK) + 1) / (F.col(ALLOW) + 1)).alias("weight")
    )
    # Sum the weights as decimals so that the result does not depend on row order.
    evidence = (
        F.sum(F.col("weight").cast("decimal(20, 12)")).cast("double").alias("evidence")
    )
    scores = (
        lookup_join(tokens.select("digest", "word"), weights, ["word"])
        .groupBy("digest")
        .agg(evidence)
    )
    return phrases.join(scores, "digest", "left").select("phrase", "words", "evidence")
