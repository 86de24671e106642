"""URL classification tests. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from climalake.llm.corpus import URL_RULES
from climalake.llm.urls import ALLOW, BLOCK, Rule, fit_url_classifier, classify_urls
from tests.llm.texts import get_executed_plan, table, with_conflicting_columns

LABELLED = "url string, verdict string"


def generate_labelled_urls(seed, count):
    """Yield ``(url, verdict)`` pairs. Blocked URLs have an indicative keyword in the host or path, amid random noise."""
    rng = Random(seed)

    def generate_noise():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))

    for index in range(count):
        host, path = (
            rng.choice(["news", "library", "recipes", "museum"]) for _ in range(2)
        )
        if index % 4 == 0:
            host = rng.choice(["casino", "pills"])
        elif index % 4 == 1:
            path = "keygen"
        yield f"https://{generate_noise()}{host}{generate_noise()}.example/{path}/{generate_noise()}", (
            BLOCK if index % 4 < 2 else ALLOW
        )


def create_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_urls(1, 400),
        (None, BLOCK),
        ("https://a.example/", None),
        ("https://b.example/", "unsure"),
    ]
    return fit_url_classifier(
        with_conflicting_columns(table(spark, rows, LABELLED), "label", "features"),
        max_per_verdict=150,
    )


def test_classifier_generalizes_to_unseen_hosts_and_paths(spark, classifier):
    classified_df = classify_urls(
        table(spark, generate_labelled_urls(2, 200), "url string, truth string"),
        [],
        classifier,
    )
    assert (
        sum(
            row.verdict == row.truth and row.rule is None
            for row in classified_df.collect()
        )
        >= 196
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://Example.COM/en/Page?x=/y#z": (
            "example.com",
            "/en/Page",
            "example.com/en/",
            BLOCK,
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://awww.example.com/en/a": (
            "awww.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://NET/fr/a://b\nc#d": ("net", "/fr/a://b\nc", "net/fr/", BLOCK),
        "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "://": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_rows = classify_urls(
        create_urls_df(spark, expected), URL_RULES, None
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected


def test_rules_override_classifier_and_ties_resolve_to_block(spark, classifier):
    rules = [
        Rule(ALLOW, "casino.example"),
        Rule(ALLOW, "a.example"),
        Rule(BLOCK, "example", "/b/"),
    ]
    urls_df = create_urls_df(
        spark, ["https://pills.casino.example/keygen/", "https://a.example/b/"]
    )
    overridden_row, tied_row = classify_urls(urls_df, rules, classifier).collect()
    assert overridden_row.block_probability > 0.5 and overridden_row.verdict == ALLOW
    assert (tied_row.rule, tied_row.verdict) == ("example/b/", BLOCK)


def test_classifies_all_edge_case_rows(spark, classifier):
    urls = [None, None, "", "https://😀.example/" + "long/" * 50_000]
    passthrough_columns = ("features", "ngrams", "chances", "prediction", "probability")
    classified_rows = classify_urls(
        with_conflicting_columns(
            create_urls_df(spark, urls), *passthrough_columns, "host", "verdict"
        ),
        URL_RULES,
        classifier,
    ).collect()
    assert len(classified_rows) == 4 and classified_rows[0] == classified_rows[1]
    for row in classified_rows:
        assert row.verdict == (BLOCK if row.block_probability > 0.5 else ALLOW)
        assert all(row[name] == name for name in passthrough_columns)


def test_handles_empty_input_and_single_class_training_data(spark, classifier):
    assert fit_url_classifier(table(spark, [], LABELLED)) is None
    assert (
        fit_url_classifier(table(spark, [("https://a.example/", BLOCK)], LABELLED))
        is None
    )
    assert classify_urls(create_urls_df(spark, []), URL_RULES, classifier).count() == 0
