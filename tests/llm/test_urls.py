"""Tests for URL filtering and word segmentation. All URLs are synthetic."""

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_rows, collect_values
from tests.support.fixtures import sample_dir
from tests.support.rows import make_df
from tripmart.llm.queries import url_verdicts
from tripmart.llm.segmentation import count_words, segment_names, viterbi
from tripmart.llm.urls import apply_rules, filter_urls, extract_visible_text

SPAM_WORDS = ["casino", "bonus", "poker", "pills", "cheap", "jackpot"]
BENIGN_WORDS = ["library", "science", "garden", "museum", "history", "school"]
NEUTRAL_WORDS = ["online", "best", "world", "the", "my", "city"]


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", *enumerate(urls))


def make_rules_df(spark, *rules):
    return make_df(spark, "verdict string, host string, path string", *rules)


def make_word_counts_df(spark, counts):
    return make_df(spark, "word string, count bigint", *counts.items())


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(1)
    for _ in range(200):
        counts = {
            "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 50)
            for _ in range(6)
        }
        name, total = "".join(rng.choices("aabbc", k=8)), sum(counts.values())

        def likelihood(words):
            return math.prod(
                counts.get(word, 26 ** -len(word)) / total for word in words
            )

        candidate_splits = (
            boundaries
            for size in range(8)
            for boundaries in combinations(range(1, 8), size)
        )
        max_likelihood = max(
            likelihood(
                name[start:end]
                for start, end in zip((0, *boundaries), (*boundaries, 8))
            )
            for boundaries in candidate_splits
        )
        lattice = [
            (offset, len(word), count)
            for word, count in counts.items()
            for offset in range(8)
            if name.startswith(word, offset)
        ]
        segmentation = viterbi(name, lattice, total)
        assert "".join(segmentation) == name and math.isclose(
            likelihood(segmentation), max_likelihood
        )


def test_names_are_segmented_using_corpus_word_counts(spark):
    html = "<p>Experts exchange ideas; experts EXCHANGE.</p><script>expert sex change</script>an expert&nbsp;café"
    pages = make_df(spark, "html string", (html,), (None,))
    counts = count_words(
        pages.select(extract_visible_text(F.col("html")).alias("text"))
    )
    names = make_df(
        spark,
        "name string",
        ("expertsexchange",),
        ("zzqcaféideas",),
        ("",),
        (None,),
        ("zzqcaféideas",),
    )
    assert collect_values(segment_names(names, counts), "words") == [
        ["experts", "exchange"],
        ["zzq", "café", "ideas"],
    ]


def test_apply_rules_parses_host_and_path_and_selects_longest_match(
    spark, no_broadcast
):
    rules = [
        ("block", "net", "/"),
        ("allow", "example.net", "/en/"),
        ("allow", "a.org", "/"),
        ("block", "org", "/ab"),
    ]
    cases = [
        (
            "http://WWW.Example.NET/en/Page?x=/de/#y",
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/english", "example.net", "/english", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net?next=http://a.org/", "example.net", "", None, None),
        ("ftp://planet/", "planet", "/", None, None),
        ("://net/\nx#", "net", "/\nx", "net/", "block"),
        ("http://a.org/abc", "a.org", "/abc", "org/ab", "block"),
        ("http://ÉA.net:80/", "Éa.net:80", "/", None, None),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(
        make_pages_df(spark, [case[0] for case in cases]),
        make_rules_df(spark, *rules, ("block", None, "/")),
    )
    assert collect_rows(result_df) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


def test_unseen_hosts_are_classified_by_url_words(spark):
    rng = random.Random(2)
    host_verdicts = {
        "".join(
            rng.sample(rng.sample(topic_words, 2) + rng.sample(NEUTRAL_WORDS, 1), 3)
        )
        + ".test": verdict
        for topic_words, verdict in [(SPAM_WORDS, "block"), (BENIGN_WORDS, "allow")]
        * 100
    }
    rules = [
        (verdict, host, "/") for host, verdict in list(host_verdicts.items())[:60]
    ] + [("allow", "casinobonus.test", "/")]
    urls = [
        *(f"http://{host}/" for host in host_verdicts),
        "http://casinobonus.test/",
        "http://my.test/cheap%70ills/7",
    ]
    counts = make_word_counts_df(
        spark, dict.fromkeys(SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS, 9)
    )
    classified_df = filter_urls(
        make_pages_df(spark, urls), make_rules_df(spark, *rules), counts
    )
    result_rows = collect_rows(classified_df, "page_id", "verdict", "host_words")
    assert [verdict for _, verdict, _ in result_rows] == [
        *host_verdicts.values(),
        "allow",
        "block",
    ]
    assert result_rows[-2][2] == ["casino", "bonus", "test"]


def test_rule_host_matching_is_case_insensitive(spark):
    result_df = apply_rules(
        make_pages_df(spark, ["http://www.shop.test/A"]),
        make_rules_df(spark, ("block", "Shop.TEST", "/A")),
    )
    assert collect_rows(result_df, "rule", "verdict") == [("shop.test/A", "block")]


def test_labelled_examples_train_model_without_overriding_rules(spark):
    labels = [
        ("http://cheapcasino.test/", "block"),
        ("http://citymuseum.test/", "allow"),
    ]
    labels += [(None, None), *[("http://casino.test/", "unsure")] * 9]
    examples = make_df(spark, "url string, verdict string", *labels)
    pages = make_pages_df(
        spark,
        ["http://mycasino.test/", "http://mymuseum.test/", "http://cheapcasino.test/"],
    )
    rules = make_rules_df(spark, ("allow", "cheapcasino.test", "/"))
    counts = dict.fromkeys(SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS, 9)
    classified_df = filter_urls(
        pages,
        rules,
        make_word_counts_df(spark, counts),
        examples=examples.union(examples).union(examples),
    )
    assert collect_rows(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_edge_case_rows_are_allowed_by_default(spark):
    pages = make_pages_df(
        spark,
        [None, "", "http://1.2.3.4/%zz", f"http://{'poker' * 4000}/{'a.' * 4000}"],
    )
    pages = with_conflicting_columns(
        pages.union(pages.withColumn("page_id", F.lit(None))), "host", "verdict", "rule"
    )
    classified_df = filter_urls(
        pages.union(pages),
        make_rules_df(spark),
        make_word_counts_df(spark, {"poker": 3}),
    )
    assert (
        collect_rows(classified_df, "rule", "verdict", "block_probability")
        == [(None, "allow", 0.5)] * 16
    )


def test_filter_urls_handles_empty_input(spark):
    assert filter_urls(
        make_pages_df(spark, []),
        make_rules_df(spark, ("block", "net", "/")),
        make_word_counts_df(spark, {}),
    ).isEmpty()


def test_every_sample_page_gets_a_verdict(spark):
    result_rows = url_verdicts(spark, sample_dir("sf0.001")).collect()
    assert (
        len(result_rows)
        == spark.read.parquet(f"{sample_dir('sf0.001')}/pages.parquet").count()
    )
    assert {row.verdict for row in result_rows} == {"allow", "block"}
    assert all(
        (row.rule == "net/") == (row.host.endswith(".net") and row.path[:4] != "/en/")
        for row in result_rows
    )
