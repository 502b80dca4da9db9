"""Test URL rules, Viterbi segmentation and naive Bayes on unseen hosts. All URLs are synthetic."""

from itertools import combinations
from math import inf, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sensorlake.llm.url_filter import classify_urls, count_page_words, viterbi_split
from tests.llm.corpus import collect_by_id, make_df, with_clashing_columns

PAGES_SCHEMA = "url string"
RULES_SCHEMA = "verdict string, host string, path string"
COUNTS_SCHEMA = "word string, count long"


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.floats(-12, -1)),
)
def test_viterbi_finds_maximum_likelihood_split(name, log_probs):
    def log_likelihood(words):
        return sum(
            max(log_probs.get(word, -inf), -4 - len(word) * log(26)) for word in words
        )

    splits = (
        split
        for count in range(len(name))
        for split in combinations(range(1, len(name)), count)
    )
    best_score = max(
        log_likelihood(name[a:b] for a, b in zip((0, *split), (*split, None)))
        for split in splits
    )
    segments = viterbi_split(name, log_probs, -4)
    assert "".join(segments) == name and log_likelihood(segments) == pytest.approx(
        best_score
    )


def test_only_visible_words_are_counted(spark):
    pages_df = make_df(
        spark,
        [
            ('<p class="x">Big big</p><script>var a="<p>"</script>dög<style>p{}',),
            (None,),
        ],
        "html string",
    )
    assert dict(count_page_words(pages_df).collect()) == {"big": 2, "dög": 1}


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("allow", "org", "/"),
        ("block", "example.org", "/es/"),
        ("allow", "example.org", "/es/"),
        ("block", "ads.net", None),
        (None, "net", "/"),
    ]
    long_host = "x" * 3000 + ".org"
    expected = [
        (
            "https://A.Example.ORG/es/1?x=/#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://ads.net/", "example.org", "", None, "allow"),
        ("x://É.ads.net#/a", "É.ads.net", "", "ads.net", "block"),
        (f"http://{long_host}/\n", long_host, "/\n", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = make_df(spark, [row[:1] for row in expected], PAGES_SCHEMA)
    pages_df = with_clashing_columns(urls_df).withColumn("host", lit(1))
    classified_df = classify_urls(
        pages_df, make_df(spark, rules, RULES_SCHEMA), make_df(spark, [], COUNTS_SCHEMA)
    )
    assert set(pages_df.columns) < set(classified_df.columns)
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_blocks_unlisted_hosts_with_spam_correlated_words(spark, no_broadcasts):
    spam_urls = [
        f"http://{a}{b}.net/win/{n}"
        for a in ("casino", "poker")
        for b in ("bonus", "freespins")
        for n in range(5)
    ]
    benign_urls = [
        f"http://{a}{b}.net/news/{n}"
        for a in ("city", "garden")
        for b in ("library", "club")
        for n in range(9)
    ]
    test_urls = [
        "http://freebonusspins.net/win",
        "http://librarygarden.net/",
        "http://casino.org/",
    ]
    counts = [
        (word, 50)
        for word in "bonus free spins city garden library club net org".split()
    ]
    pages_df = make_df(spark, zip([*spam_urls, *benign_urls, *test_urls]), PAGES_SCHEMA)
    rules_df = make_df(spark, [("allow", "org", "/")], RULES_SCHEMA)
    classified = collect_by_id(
        classify_urls(pages_df, rules_df, make_df(spark, counts, COUNTS_SCHEMA)), "url"
    )
    assert classified[test_urls[0]].host_words == ["free", "bonus", "spins", "net"]
    assert {url for url, row in classified.items() if row.verdict == "block"} == {
        *spam_urls,
        test_urls[0],
    }


def test_labels_train_model_and_override_keyword_list(spark):
    spam_hosts = ["cheapwatches.net", "cheapreplica.net", "replicawatches.net"]
    benign_hosts = ["casinomuseum.net", "citymuseum.net", "citygarden.net"]
    unlabelled_hosts = ["watchesreplica.net", "gardenmuseum.net"]
    labels = [(host.upper(), "block") for host in spam_hosts] + [
        (host, "allow") for host in benign_hosts
    ]
    labels += [(spam_hosts[0], "allow"), (benign_hosts[1], None), (None, "block")]
    counts = [
        (word, 50) for word in "cheap replica watches city garden museum net".split()
    ]
    classified_df = classify_urls(
        make_df(
            spark,
            [
                (f"http://{host}/",)
                for host in spam_hosts + benign_hosts + unlabelled_hosts
            ],
            PAGES_SCHEMA,
        ),
        make_df(spark, [], RULES_SCHEMA),
        make_df(spark, counts, COUNTS_SCHEMA),
        labels=make_df(spark, labels, "host string, verdict string"),
    )
    blocked_hosts = {
        host
        for host, row in collect_by_id(classified_df, "host").items()
        if row.verdict == "block"
    }
    assert blocked_hosts == {*spam_hosts, unlabelled_hosts[0]}


def test_empty_input_returns_no_rows(spark):
    pages_df, rules_df, counts_df = (
        make_df(spark, [], schema)
        for schema in (PAGES_SCHEMA, RULES_SCHEMA, COUNTS_SCHEMA)
    )
    assert classify_urls(pages_df, rules_df, counts_df).collect() == []
