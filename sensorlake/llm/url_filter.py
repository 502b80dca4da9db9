"""Classify URLs by allow/block rules, falling back to a model of their host and path words.

Concatenated names, like ``bestcasinobonus``, are segmented with the Viterbi algorithm under a
unigram model. A multinomial naive Bayes model then scores the tokens. It is trained on labelled
hosts and on hosts containing a known spam word, so it learns which tokens co-occur with spam.
"""

from collections.abc import Mapping, Sequence
from math import inf, log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    udf,
    unhex,
    when,
)

from sensorlake.llm.tables import size_aware_join, materialise
from sensorlake.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, drug, loan and adult spam when they occur in a hostname.
SPAM_WORDS = (
    "betting",
    "casino",
    "cialis",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "roulette",
    "viagra",
    "xxx",
)

MAX_WORD_LENGTH = 24

_MARKUP_PATTERN = r"(?s)<script.*?(?:</script>|$)|<style.*?(?:</style>|$)|<[^<>]*>"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or empty."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(translate(host, ascii_uppercase, ascii_lowercase), lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or empty."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def count_page_words(pages: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the visible text of all pages' ``html``."""
    visible_text = regexp_replace("html", _MARKUP_PATTERN, " ")
    letter_runs = regexp_extract_all(visible_text, lit(r"\p{L}+"), 0)
    words = pages.select(explode(letter_runs).alias("word"))
    return words.groupBy(lower("word").alias("word")).count()


def viterbi_split(
    name: str, log_probs: Mapping[str, float], oov_log_prob: float
) -> list[str]:
    """Segment a name into its most likely sequence of words.

    A substring of any length may also be one out-of-vocabulary word, scored as ``oov_log_prob``
    plus a uniform log probability per letter. This keeps unknown names from splitting into letters.
    """
    letter_log_prob = -log(len(ascii_lowercase))
    best, best_oov = [(0.0, 0)], (-inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(best_oov, (best[-1][0] + oov_log_prob, end - 1))
        best_oov = score + letter_log_prob, start
        starts = range(max(end - MAX_WORD_LENGTH, 0), end)
        vocab_candidates = (
            (best[pos][0] + log_probs.get(name[pos:end], -inf), pos) for pos in starts
        )
        best.append(max(best_oov, *vocab_candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``host``'s letter runs into ``host_words``, using ``(word, count)``.

    The vocabulary stays distributed: each host is joined to the counts of its own substrings.
    """
    word_counts = materialise(word_counts.filter("count > 0").select("word", "count"))
    total_count = word_counts.agg(F.sum("count")).first()[0] or 1
    distinct_hosts = materialise(hosts.select("host").distinct()).withColumn(
        "names", _extract_letter_runs("host")
    )

    substrings = (
        distinct_hosts.select("host", explode("names").alias("name"))
        .selectExpr("*", "explode(sequence(1, length(name))) AS start")
        .selectExpr("host", f"substr(name, start, {MAX_WORD_LENGTH}) AS rest")
        .selectExpr("*", "explode(sequence(1, length(rest))) AS length")
        .selectExpr("host", "left(rest, length) AS word")
    )
    matched_counts = size_aware_join(
        word_counts, substrings.select("word").distinct(), ["word"], "semi"
    )
    word_log_probs = matched_counts.groupBy("word").agg(
        F.log(F.sum("count") / total_count).alias("log_chance")
    )
    vocab_by_host = (
        size_aware_join(substrings, word_log_probs, ["word"])
        .groupBy("host")
        .agg(
            map_from_entries(collect_set(struct("word", "log_chance"))).alias(
                "log_chances"
            )
        )
    )

    @udf("array<string>", useArrow=True)
    def segment_names(
        names: Sequence[str], log_probs: Mapping[str, float] | None
    ) -> list[str]:
        return [
            word
            for name in names
            for word in viterbi_split(name, log_probs or {}, -log(total_count + 1))
        ]

    return distinct_hosts.join(vocab_by_host, "host", "left").select(
        "host", segment_names("names", "log_chances").alias("host_words")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    threshold: float = 0.5,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``host_words``, ``rule`` and ``verdict``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains by path prefix. The longest
    match takes precedence, and ties resolve to block. If no rule matches, the URL is blocked when
    its ``block_chance`` exceeds the threshold. The model is trained with hosts containing
    ``spam_words`` as "block" and all others that no rule blocks as "allow": rules express policy,
    which shouldn't generalise to hosts they don't name. ``labels``, as ``(host, verdict)``,
    override these weak labels for the hosts they name; a host with both verdicts counts as blocked,
    and other verdicts are ignored. With no "block" training examples, the model allows everything.

    A URL that is null or lacks ``://`` has an empty host and path. All rows are preserved,
    including duplicates. Input columns are preserved unless an added column has the same name.
    """
    spark = pages.sparkSession
    parsed_pages = pages.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    url_counts = materialise(parsed_pages.groupBy("host", "path").count())

    spam_word_counts = spark.range(1).select(
        explode(_string_array_literal(spam_words)).alias("word"), lit(1).alias("count")
    )
    hosts = segment_hosts(
        url_counts, word_counts.select("word", "count").union(spam_word_counts)
    )
    url_features = materialise(
        size_aware_join(_apply_rules(url_counts, rules), hosts, ["host"])
    )

    is_spam = arrays_overlap("host_words", _string_array_literal(spam_words))
    label = when(is_spam, True).when(~col("verdict").eqNullSafe(BLOCK), False)
    if labels is not None:
        url_features = size_aware_join(
            url_features, _aggregate_host_labels(labels), ["host"], "left"
        )
        label = coalesce("label", label)
    scored_urls = _score_naive_bayes(url_features.withColumn("label", label))
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    classified_urls = scored_urls.select(
        "host",
        "path",
        "host_words",
        "rule",
        "block_chance",
        coalesce("verdict", model_verdict).alias("verdict"),
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pages.drop(*classified_urls.columns).columns
    ]
    joined = salted_join(
        parsed_pages, classified_urls, ["host", "path"], "inner", sizes=url_counts
    )
    return joined.select(*passthrough_columns, *classified_urls.columns)


def _string_array_literal(words: Sequence[str]) -> Column:
    return array(*map(lit, words)).cast("array<string>")


def _extract_letter_runs(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _aggregate_host_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per host, true if any of its verdicts is "block"."""
    host = translate("host", ascii_uppercase, ascii_lowercase).alias("host")
    valid_labels = labels.filter(col("verdict").isin(ALLOW, BLOCK))
    return valid_labels.groupBy(host).agg(
        bool_or(col("verdict") == BLOCK).alias("label")
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` by joining on domain suffixes."""
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        lower("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    url_domains = urls.withColumn("domain", explode(array_distinct(domains)))
    rule_name = concat("domain", "prefix")
    matching_rule = when(
        startswith("path", "prefix"),
        struct(length(rule_name), "verdict", rule_name.alias("rule")),
    )
    return (
        size_aware_join(url_domains, rules, ["domain"], "left")
        .groupBy("host", "path")
        .agg(F.max(matching_rule).alias("longest"))
        .select("host", "path", "longest.rule", "longest.verdict")
    )


def _score_naive_bayes(urls: DataFrame) -> DataFrame:
    """Add ``block_chance`` by Laplace-smoothed naive Bayes, fit on non-null ``label`` rows."""
    tokens = concat(
        transform("host_words", lambda word: concat(lit("host:"), word)),
        transform(
            _extract_letter_runs("path"), lambda word: concat(lit("path:"), word)
        ),
    )
    keyed_urls = urls.withColumn("place", unhex(md5(concat_ws("#", "host", "path"))))
    url_tokens = keyed_urls.select("place", "label", explode(tokens).alias("token"))
    label_aggs = count_if("label").alias("blocked"), count_if(~col("label")).alias(
        "allowed"
    )
    token_counts = materialise(
        url_tokens.filter("label IS NOT NULL").groupBy("token").agg(*label_aggs)
    )
    blocked_count, allowed_count = urls.agg(*label_aggs).first()
    if not blocked_count or token_counts.isEmpty():
        return urls.withColumn("block_chance", lit(0.0))

    totals = token_counts.agg(
        F.sum(col("blocked") + 1), F.sum(col("allowed") + 1)
    ).first()
    likelihood_ratio = (
        (col("blocked") + 1) / totals[0] / ((col("allowed") + 1) / totals[1])
    )
    weights = token_counts.select(
        "token", F.log(likelihood_ratio).cast("decimal(18,12)").alias("weight")
    )
    log_likelihood_ratios = (
        size_aware_join(url_tokens, weights, ["token"])
        .groupBy("place")
        .agg(F.sum("weight").alias("evidence"))
    )
    logit = log(blocked_count / (allowed_count + 1)) + coalesce("evidence", lit(0))
    return keyed_urls.join(log_likelihood_ratios, "place", "left").withColumn(
        "block_chance", 1 / (1 + exp(-logit))
    )
