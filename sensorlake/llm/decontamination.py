"""Benchmark decontamination with a positional inverted index, using only DataFrame operations.

The index is a persisted table of postings ``(term, doc_id, position)``. A phrase query subtracts
each term's offset from its positions and intersects the posting lists. The rarest terms are matched
first, so postings for common words are only read for the few remaining candidate documents.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from sensorlake.llm.tables import (
    get_document_texts,
    join_by_id,
    size_aware_join,
    materialise,
    deduplicate_by_id,
)
from sensorlake.session import scratch_folder

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Sentinel indexed after each document's last word, so its position equals the word count.
END_MARKER = ""


def build_index(
    docs: DataFrame, path: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Write full-text postings to a new Parquet table and return that table.

    Terms are ASCII-lowercased and positions are zero-based. Passing a ``vocabulary`` with a
    ``term`` column gives a smaller index that only supports phrases made of those terms.
    """
    words = array_append(_tokenize("text"), END_MARKER)
    postings = get_document_texts(docs).select(
        "doc_id", posexplode(words).alias("position", "word")
    )
    postings = postings.select(
        _normalize_term(col("word")).alias("term"), "doc_id", "position"
    )
    if vocabulary is not None:
        end_marker_df = docs.sparkSession.range(1).select(lit(END_MARKER))
        terms = vocabulary.select("term").union(end_marker_df).distinct()
        postings = size_aware_join(postings, terms, ["term"])
    postings.write.parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the sliding windows of ``window`` words for each ``item_id``, as ``terms`` arrays.

    Identical windows share a ``phrase`` id. A shorter, non-empty item yields a single window.
    """
    items = benchmark.select(
        "item_id", transform(_tokenize("text"), _normalize_term).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    windows = items.select("item_id", explode(ngrams).alias("terms")).filter(
        size("terms") > 0
    )
    return windows.withColumn("phrase", unhex(md5(array_join("terms", " ")))).distinct()


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return every match ``(phrase, doc_id, start, end)`` for the phrases ``(phrase, terms)``.

    With a ``slop`` of 0, terms must be consecutive. Otherwise each term may be up to ``slop``
    positions from its expected position relative to the phrase's rarest term, and one word may
    match several identical terms. ``end`` is exclusive.
    """
    terms = materialise(_rank_terms_by_rarity(index, phrases))
    rarest = _align_postings(index, terms.filter("rank = 1"), slop=0)
    second_rarest = _align_postings(
        index, terms.filter(col("rank") == least("length", lit(2))), slop
    )
    candidates = materialise(rarest.join(second_rarest, rarest.columns, "semi"))
    postings = size_aware_join(
        index, candidates.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    return _verify_phrase_matches(candidates, postings, terms, slop)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with the windows from ``build_benchmark_windows``.

    Returns one row per ``doc_id`` with its word count (``n_words``), the number of words covered by
    a match (``n_hit``), the matched ``spans``, and the sorted, distinct ``item_ids`` that matched.
    Null and empty texts have no words. Items with a null id count towards ``n_hit`` but aren't
    listed. Documents with a null id are dropped, duplicate ids keep the maximum text, and other
    columns are ignored.
    """
    windows = materialise(build_benchmark_windows(benchmark, window))
    vocabulary = windows.select(explode("terms").alias("term"))
    index = build_index(docs, scratch_folder(docs.sparkSession), vocabulary)
    matches = find_phrases(index, windows, slop)

    item_matches = size_aware_join(
        matches, windows.select("phrase", "item_id"), ["phrase"]
    )
    matches_by_doc = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    doc_lengths = index.filter(col("term") == END_MARKER)
    spans = coalesce("spans", array())
    return doc_lengths.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        col("position").cast("long").alias("n_words"),
        _count_covered_words(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``measure_contamination`` finds a match, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    contaminated_ids = (
        measure_contamination(docs, benchmark, **options)
        .filter("n_hit > 0")
        .select("doc_id")
    )
    return join_by_id(docs, contaminated_ids, "doc_id", "anti")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(coalesce(text_col, lit("")), lit(TERM_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is only
    used for all-ASCII words.
    """
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms and their ``offset``, ranked by ascending posting list length."""
    terms = (
        phrases.select("phrase", "terms")
        .distinct()
        .select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
    )
    term_counts = size_aware_join(
        terms, index.groupBy("term").count(), ["term"], "left"
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return term_counts.withColumn("rank", row_number().over(rarity_window)).drop(
        "count"
    )


def _align_postings(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Map the postings of one term per phrase to candidate phrase start positions (``origin``)."""
    postings = size_aware_join(
        index, terms.select("term", "phrase", "offset"), ["term"]
    )
    origin = col("position") - col("offset")
    origins = explode(sequence(origin - slop, origin + slop))
    return postings.select("phrase", "doc_id", origins.alias("origin"))


def _verify_phrase_matches(
    candidates: DataFrame, postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Return the spans of candidates where every phrase term occurs at an allowed position."""
    expected_position = col("origin") + col("offset")
    tolerance = when(col("rank") > 1, slop).otherwise(0)
    positions = explode(
        sequence(expected_position - tolerance, expected_position + tolerance)
    )
    return (
        size_aware_join(candidates, terms, ["phrase"])
        .withColumn("position", positions)
        .join(postings, ["doc_id", "position", "term"], "semi")
        .groupBy("phrase", "doc_id", "origin", "length")
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + 1).alias("end"),
            size(collect_set("offset")).alias("terms_met"),
        )
        .filter("terms_met = length")
        .select("phrase", "doc_id", "start", "end")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        word_count = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    initial_state = struct(lit(0).alias("words"), lit(0).alias("reach"))
    return aggregate(spans, initial_state, merge_span).words.cast("long")
