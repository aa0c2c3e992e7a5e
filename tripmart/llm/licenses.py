"""Detect the licence of every file across many repositories, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.corpus import text_or_empty
from tripmart.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEMPLATES,
    NOTICE_KEYWORDS,
)
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize

# The SPDX value for a licence that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-.][a-z0-9.-]*)?$"
_SOURCE_CODE = r"(?i)\.(c|cpp|go|h|java|js|json|py|rs|ts)$"
_PARAGRAPH_END = r"\n\s*\n"
# Inside a comment block, the line separating two paragraphs still contains comment markers.
_WORDLESS_LINES = r"\n[^\p{L}\d]*\n"
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"
# A full stop after an initial or before a lowercase word is not a sentence boundary.
_SENTENCE_END = (
    _WORDLESS_LINES + r"|(?<=[.!?])(?<!\b\p{Lu}\.)\s++(?![^\p{L}\d]{0,20}\p{Ll})"
)
_LINE_END_OR_STOP = r"\n\s*|(?<=[.!?])\s+"
_MAX_GAP_SENTENCES = 2
_WORD = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.6,
    keywords: Sequence[str] = NOTICE_KEYWORDS,
) -> DataFrame:
    """Return each file's doc_id, `repo`, `path`, `license`, `similarity` and `license_path` (the declaring file).

    Licence notices are located by searching the full text for `keywords`. The surrounding sentences, paragraphs and
    comment blocks are scored in full, regardless of line wrapping. Licence files (LICENSE, COPYING, etc.) are instead
    scored both whole and per paragraph, so a long licence can be identified by its title or recommended header. A
    file's own licence is its best match scoring at least `min_similarity`. Any licence grant takes precedence over
    "all rights reserved", and ties go to the identifier that sorts first. Excerpts of only the keyword lines detect
    notices interleaved with other text, but never override a grant found in a contiguous passage.

    Files with no licence of their own inherit from the best licence file in the nearest enclosing folder of their
    repo that has one. An unmatched licence file propagates NOASSERTION, so a folder with unknown terms never inherits
    a parent folder's licence.

    The last three columns are null if no licence is found. Null text is treated as empty, and a null repo as a repo
    of its own. Files without a path inherit nothing. Duplicate rows are preserved.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE) & ~F.col("path").rlike(_SOURCE_CODE),
        F.lit(False),
    )
    license_file_passages = F.array_append(
        F.split(text_or_empty(), _PARAGRAPH_END), text_or_empty()
    )
    passages = F.when(is_license_file, license_file_passages).otherwise(
        _extract_notices(text_or_empty(), keywords)
    )
    excerpts = F.when(is_license_file, F.array()).otherwise(
        _extract_excerpts(text_or_empty(), keywords)
    )
    scanned = files.select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        "repo",
        "path",
        is_license_file.alias("is_license_file"),
        F.array_distinct(passages).alias("passages"),
        excerpts.alias("excerpts"),
    )
    scanned = materialize(scanned)

    texts = F.posexplode(F.array_union("passages", "excerpts")).alias(
        "position", "text"
    )
    passages = scanned.select("file", F.size("passages").alias("unbroken"), texts)
    is_excerpt = F.col("position") >= F.col("unbroken")
    passages = passages.select(
        "file", "text", F.md5("text").alias("passage"), is_excerpt.alias("is_excerpt")
    )
    matches = materialize(
        match_templates(
            passages.select("passage", "text").distinct(), templates, min_similarity
        )
    )
    file_matches = _select_best_match(
        lookup_join(passages.drop("text"), matches, ["passage"]), "file", "is_excerpt"
    )
    declared = F.when(
        F.col("is_license_file"), F.coalesce("license", F.lit(UNRECOGNISED))
    ).otherwise(F.col("license"))
    files = scanned.drop("passages", "excerpts").join(file_matches, "file", "left")
    files = materialize(
        files.withColumns({"license": declared, "folder": _folder_key()})
    )

    joined = lookup_join(
        files, materialize(_resolve_inherited_licenses(files)), ["folder"], "left"
    )
    resolved = F.when(F.isnotnull("license"), _match_struct()).otherwise(
        F.col("inherited")
    )
    return joined.select("doc_id", "repo", "path", resolved.alias("found")).select(
        "doc_id", "repo", "path", "found.*"
    )


def match_templates(
    passages: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float = 0,
) -> DataFrame:
    """For each `passage`, return the `license` whose template best matches its `text`, and the cosine `similarity`.

    Texts are compared as TF-IDF vectors of unigrams and bigrams, with log-scaled term frequencies. The vectors are
    joined on shared terms, and passages without a match are omitted. IDF is computed across the template licences
    only, so a passage's result doesn't depend on the rest of the input.
    """
    # Both broadcast tables are bounded by the size of the templates, which the caller already holds in memory.
    vectors = materialize(_template_vectors(passages.sparkSession, templates))
    idf_weights = F.broadcast(vectors.select("term", "rarity").distinct())
    terms = _term_counts(passages, "passage").join(idf_weights, "term", "left")
    weight = F.col("frequency") * F.coalesce("rarity", F.lit(1.0))
    normalized = _normalize_weights(
        terms.select("passage", "term", weight.alias("weight")), "passage"
    )
    shared_terms = normalized.join(
        F.broadcast(vectors.withColumnRenamed("weight", "template_weight")), "term"
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9)
    matches = shared_terms.groupBy("passage", "license", "template").agg(
        cosine.alias("similarity")
    )
    return _select_best_match(
        matches.filter(F.col("similarity") >= min_similarity), "passage"
    )


def _extract_notices(text: Column, keywords: Sequence[str]) -> Column:
    """Extract contiguous passages around keywords at several granularities, since notices have no end delimiter."""
    paragraphs = F.split(text, _WORDLESS_LINES)
    blocks = F.concat(paragraphs, F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK), 0))
    sentence_runs = _find_keyword_runs(
        F.split(text, _SENTENCE_END), keywords, _MAX_GAP_SENTENCES
    )
    candidates = F.concat(
        F.filter(blocks, lambda block: _has_keyword(block, keywords)),
        _find_keyword_runs(paragraphs, keywords, bridged=0),
        F.flatten(
            F.transform(
                sentence_runs,
                lambda run: F.array_prepend(_trim_surrounding_code(run, keywords), run),
            )
        ),
    )
    return F.when(_has_keyword(text, keywords), candidates).otherwise(F.array())


def _find_keyword_runs(parts: Column, keywords: Sequence[str], bridged: int) -> Column:
    """Return runs of `parts` that contain a keyword, including gaps of up to `bridged` non-matching parts."""

    def join_runs(parts: Column, hits: Column) -> Column:
        def boundaries(step: int) -> Column:
            return F.filter(
                hits,
                lambda pos, i: F.ifnull(
                    F.abs(F.get(hits, i + step) - pos) > bridged + 1, F.lit(True)
                ),
            )

        return F.zip_with(
            boundaries(-1),
            boundaries(1),
            lambda first, last: _join_slice(parts, first, last),
        )

    return _apply_with_keyword_positions(parts, keywords, join_runs)


def _trim_surrounding_code(run: Column, keywords: Sequence[str]) -> Column:
    """Return two spans of `run`: its first to last keyword line, and the same span extended to the sentence end."""

    def extract_spans(lines: Column, hits: Column) -> Column:
        first, last = F.array_min(hits), F.array_max(hits)
        ends_sentence = F.transform(
            F.slice(lines, last, F.size(lines)), lambda line: line.rlike(r"[.!?]$")
        )
        sentence_end = (
            last
            - 1
            + F.array_position(
                F.concat(ends_sentence, F.array(F.lit(True))), True
            ).cast("int")
        )
        return F.array(
            _join_slice(lines, first, last), _join_slice(lines, first, sentence_end)
        )

    for keyword in keywords:
        if " " in keyword:
            run = F.regexp_replace(
                run, f"(?iu){_multiline_keyword_pattern(keyword)}", re.escape(keyword)
            )
    return F.filter(
        _apply_with_keyword_positions(
            F.split(run, _LINE_END_OR_STOP), keywords, extract_spans
        ),
        lambda text: text.isNotNull(),
    )


def _extract_excerpts(text: Column, keywords: Sequence[str]) -> Column:
    """Extract runs of sentences or lines with a keyword, skipping over gaps of up to two non-matching ones."""
    parts = F.split(text, _LINE_END_OR_STOP)
    masked = F.transform(
        parts, lambda part: F.when(_has_keyword(part, keywords), part).otherwise("\n")
    )
    runs = F.split(F.array_join(masked, " "), r"\n \n \n[ \n]*")
    return F.when(
        _has_keyword(text, keywords), F.filter(runs, lambda run: run.rlike(r"\S"))
    ).otherwise(F.array())


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    def matches(lower: Column, keyword: str) -> Column:
        has_first_word = lower.contains(keyword.split(" ")[0])
        return (
            has_first_word & lower.rlike(_multiline_keyword_pattern(keyword))
            if " " in keyword
            else has_first_word
        )

    return _evaluate_once(
        F.lower(text),
        lambda lower: reduce(
            or_, (matches(lower, kw) for kw in keywords), F.lit(False)
        ),
    )


def _multiline_keyword_pattern(keyword: str) -> str:
    """Build a regex for `keyword` that allows a line break and comment markers between its words."""
    return r"(?: |[ \t\r]*\n\W*)".join(map(re.escape, keyword.split(" ")))


def _apply_with_keyword_positions(
    parts: Column, keywords: Sequence[str], func: Callable[[Column, Column], Column]
) -> Column:
    """Call `func` with `parts` and the 1-based positions of the parts that contain a keyword."""

    def apply(parts: Column) -> Column:
        positions = F.transform(
            parts, lambda part, i: F.when(_has_keyword(part, keywords), i + 1)
        )
        return _evaluate_once(
            F.filter(positions, lambda pos: pos.isNotNull()),
            lambda hits: func(parts, hits),
        )

    return _evaluate_once(parts, apply)


def _join_slice(parts: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(parts, first, last - first + 1), "\n")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), func)[0]


def _term_counts(texts: DataFrame, *keys: str) -> DataFrame:
    def add_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words, next_words, lambda first, second: F.concat(first, F.lit(" "), second)
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = F.flatten(
        F.transform(
            F.array(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)), add_bigrams
        )
    )
    occurrences = texts.select(*keys, F.explode(terms).alias("term"))
    return occurrences.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _normalize_weights(terms: DataFrame, key: str) -> DataFrame:
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(key)))
    return terms.withColumn("weight", F.col("weight") / l2_norm)


def _template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    pairs = F.lit(
        [[name, text] for name, texts in templates.items() for text in texts]
    ).cast("array<array<string>>")
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    texts = indexed.select(
        "template", F.col("pair")[0].alias("license"), F.col("pair")[1].alias("text")
    )
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    terms = _term_counts(texts, "license", "template")
    terms = terms.withColumn(
        "rarity", 1 + F.log((1 + len(templates)) / (1 + licenses_with_term))
    )
    return _normalize_weights(
        terms.withColumn("weight", F.col("frequency") * F.col("rarity")), "template"
    )


def _select_best_match(matches: DataFrame, key: str, *penalty_cols: str) -> DataFrame:
    best = F.min_by(F.struct("license", "similarity"), _match_sort_key(*penalty_cols))
    return matches.groupBy(key).agg(best.alias("best")).select(key, "best.*")


def _match_sort_key(*penalty_cols: str) -> Column:
    has_no_grant = F.col("license").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    return F.struct(has_no_grant, *penalty_cols, -F.zeroifnull("similarity"), "license")


def _match_struct() -> Column:
    return F.struct("license", "similarity", F.col("path").alias("license_path"))


def _folder_key() -> Column:
    """Build a file's folder join key, "repo/a/b". The repo is hex-encoded to avoid slashes, or "-" if null."""
    segments = F.split("path", "/")
    folders = F.filter(
        F.slice(segments, 1, F.size(segments) - 1),
        lambda segment: ~segment.isin("", "."),
    )
    return F.array_join(
        F.array_prepend(
            folders, F.coalesce(F.hex(F.col("repo").cast("string")), F.lit("-"))
        ),
        "/",
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file in or above each folder, omitting folders that have none."""
    sort_key = F.struct(_match_sort_key(), "path")
    licenses = files.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    licenses = materialize(
        licenses.agg(F.min_by(_match_struct(), sort_key).alias("finding")).select(
            "ancestor", "finding.*"
        )
    )
    folders = (
        files.select("folder").distinct().withColumn("names", F.split("folder", "/"))
    )
    depths = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size("names")))
    )
    ancestors = depths.select(
        "folder",
        "depth",
        F.array_join(F.slice("names", 1, "depth"), "/").alias("ancestor"),
    )
    nearest = F.max_by(F.struct("license", "similarity", "license_path"), "depth")
    return (
        lookup_join(ancestors, licenses, ["ancestor"])
        .groupBy("folder")
        .agg(nearest.alias("inherited"))
    )
