"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Equal windows have the
same fingerprint at the same position, and adjacent windows usually share a fingerprint. Joining
documents to benchmark items on these few fingerprints and extending each match word by word
therefore finds every shared window. Hash matches are only candidates and are verified against the
actual words.

Only built-in Spark expressions are used, and no text is shuffled as long as the benchmark's
fingerprints are small enough to broadcast.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from spanwise.llm.corpus import (
    locator,
    exclude_by_locators,
    sanitized_text,
    with_doc_id,
)
from spanwise.operators.lookups import broadcast_if_small
from spanwise.sources.scratch import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Java tests a character class range by range, so listing word characters is faster than negating.
_WORD = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than ``window`` is a single window.
    A word is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (number of matched words),
    ``spans`` (their maximal ranges, zero-based and end-exclusive), the sorted matching ``items``,
    and ``locator``. Null text has no words. Rows with the same id and text count as one document.
    An item with no words matches nothing; one with a null id matches but is omitted from ``items``.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select("item_id", _words().alias("words"))
    items = materialize(items.withColumn("length", least(size("words"), lit(window))))
    lengths = {row[0] for row in items.select("length").distinct().collect()} - {0} or {
        window
    }
    item_fingerprints = reduce(
        DataFrame.union,
        [
            _fingerprints(
                items.where(col("length") == n).drop("length"), [n], window, gram
            )
            for n in sorted(lengths)
        ],
    )
    item_context = _ascii_lower(_context_words(window, gram))
    item_fingerprints = item_fingerprints.select(
        "fingerprint", "length", "item_id", item_context.alias("theirs")
    )
    item_fingerprints = broadcast_if_small(materialize(item_fingerprints.distinct()))

    doc_fingerprints = docs.select(locator().alias("locator"), _words().alias("words"))
    doc_fingerprints = _fingerprints(
        doc_fingerprints, sorted(lengths), window, gram
    ).select(
        "locator",
        "fingerprint",
        "length",
        "place",
        "ordinal",
        size("words").alias("n_words"),
        _context_words(window, gram).alias("ours"),
    )
    # Always keep each document's first row, so uncontaminated documents need no second pass.
    candidates = doc_fingerprints.join(
        item_fingerprints, ["fingerprint", "length"], "left"
    ).where("theirs IS NOT NULL OR coalesce(ordinal, 0) = 0")
    return with_doc_id(
        _aggregate_by_document(_extend_matches(candidates, window, gram))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match."""
    contaminated = find_contamination(docs, benchmark, window, (window + 1) // 2).where(
        "n_hit > 0"
    )
    return exclude_by_locators(docs, materialize(contaminated.select("locator")))


def _words() -> Column:
    return regexp_extract_all(sanitized_text(), lit(_WORD), 0)


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. This is slow, so it is applied only to the words around a match."""
    return translate(text, _UPPER, _UPPER.lower())


def _word_hash(word: Column) -> Column:
    """Hash a word so that words that are equal after ``_ascii_lower`` get the same hash.

    The collation makes lowercasing independent of the JVM locale.
    """
    return xxhash64(lower(word.cast("string collate UNICODE")))


def _gram_hashes(k: int) -> Column:
    """Hash the ``k`` word ``hashes`` starting at each position, with the position in the low bits."""

    def hash_with_position(first_hash: Column, position: Column) -> Column:
        next_hashes = [get("hashes", position + n) for n in range(1, k)]
        return shiftleft(xxhash64(first_hash, *next_hashes), 30).bitwiseOR(position)

    return transform("hashes", hash_with_position)


def _fingerprints(
    df: DataFrame, lengths: list[int], window: int, gram: int
) -> DataFrame:
    """Explode texts into one row per window ``length``, ``fingerprint`` and position (``place``).

    A text with no fingerprints keeps one row of nulls. The low bits of each hash store its
    position, so a window's minimum breaks ties to the left and identifies the k-gram's position.
    ``ordinal`` is the index of the first window that selects the fingerprint.
    """
    input_columns = df.columns
    grams_by_length = [
        struct(
            lit(length).alias("length"),
            col(f"grams_{min(gram, length)}").alias("grams"),
        )
        for length in lengths
    ]
    ordinal = col("ordinal")
    max_ordinal = size("words") - col("length")
    grams_per_window = greatest(col("length") - (gram - 1), lit(1))
    min_hash = array_min(F.slice("grams", ordinal + 1, grams_per_window))
    prev_min_hash = when(
        ordinal > 0, array_min(F.slice("grams", ordinal, grams_per_window))
    )
    # Explode windows into rows: Spark compiles row expressions but interprets array lambdas.
    return (
        df.withColumn("hashes", transform("words", _word_hash))
        .withColumns(
            {f"grams_{k}": _gram_hashes(k) for k in {min(gram, n) for n in lengths}}
        )
        .select(*input_columns, inline_outer(array(*grams_by_length)))
        .withColumn(
            "ordinal",
            explode_outer(when(max_ordinal >= 0, sequence(lit(0), max_ordinal))),
        )
        .withColumn("value", min_hash)
        .where(coalesce(col("value") != prev_min_hash, lit(True)))
        .select(*input_columns, "length", "ordinal", "value")
        .withColumn("fingerprint", shiftright("value", 30))
        .withColumn("place", col("value").bitwiseAND((1 << 30) - 1).cast("int"))
    )


def _context_words(window: int, gram: int) -> Column:
    """Return the space-separated words covered by any window containing the k-gram at ``place``.

    Positions outside the text are padded with empty words.
    """
    start = col("place") - (window - gram)
    end = col("place") + window
    clamped_start = greatest(start, lit(0))
    space = lit(" ")
    context = array_join(F.slice("words", clamped_start + 1, end - clamped_start), " ")
    return concat(repeat(space, -start), context, repeat(space, end - size("words")))


def _extend_matches(candidates: DataFrame, window: int, gram: int) -> DataFrame:
    """Extend each candidate in both directions while the words match.

    ``span`` is null unless the match covers at least one full window.
    """
    lookback = window - gram

    def words_match(doc_word: Column, item_word: Column) -> Column:
        return (doc_word != "") & (
            (doc_word == item_word) | (_ascii_lower(doc_word) == item_word)
        )

    def count_leading_matches(flags: Column) -> Column:
        return array_position(array_append(flags, False), False) - 1

    start = col("place") - count_leading_matches(reverse(F.slice("agree", 1, lookback)))
    end = col("place") + count_leading_matches(F.slice("agree", lookback + 1, window))
    span = when(
        end - start >= col("length"), struct(start.alias("start"), end.alias("end"))
    )
    match_flags = zip_with(split("ours", " "), split("theirs", " "), words_match)
    compared = candidates.withColumn("agree", match_flags)
    return compared.select("locator", "n_words", "item_id", span.alias("span"))


def _aggregate_by_document(spans: DataFrame) -> DataFrame:
    matched_positions = transform(
        collect_set("span"), lambda s: sequence(s["start"], s["end"] - 1)
    )
    doc_matches = spans.groupBy("locator", "n_words").agg(
        sort_array(array_distinct(flatten(matched_positions))).alias("hit"),
        collect_set(when(col("span").isNotNull(), col("item_id"))).alias("items"),
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda position, i: ~get("hit", i + step).eqNullSafe(position + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    return doc_matches.select(
        "locator",
        col("n_words").cast("long"),
        size("hit").cast("long").alias("n_hit"),
        zip_with(find_boundaries(-1), find_boundaries(1), make_span).alias("spans"),
        sort_array("items").alias("items"),
    )
