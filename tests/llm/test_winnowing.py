"""Compare winnowing-based contamination detection with a brute-force n-gram lookup."""

import random
import re

import pytest

from spanwise.llm.winnowing import drop_contaminated, find_contamination
from spanwise.settings import MAX_BROADCAST_BYTES
from spanwise.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_words
from tests.support import assert_rows, configured, rows


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(documents, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in set(documents):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), ",".join(
            map(str, sorted(matched_ids - {None}))
        )


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def summarize_contamination(spark, documents, items):
    result_df = find_contamination(corpus(spark, documents), benchmark(spark, items))
    return result_df.selectExpr("doc_id", "n_words", "n_hit", "array_join(items, ',')")


@pytest.mark.parametrize(("vocabulary", "broadcast_bytes"), [(2, 1 << 20), (500, 0)])
def test_contamination_matches_brute_force(spark, vocabulary, broadcast_bytes):
    rng = random.Random(vocabulary)
    passages = [
        generate_words(n, size, vocabulary)
        for n, size in enumerate((7, 9, 10, 11, 25, 40))
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        (20, "ΟΔΟΣ"),
        (21, "Occurs TWICE in"),
        (None, "smallest"),
        (22, None),
        (23, "?!"),
    ]
    documents = list(EDGE_CASE_ROWS)
    for doc_id in range(120):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 6]) :][: rng.randint(7, 14)]
        words = generate_words(
            doc_id + 99, doc_id % 9, vocabulary
        ) + excerpt * rng.randint(1, 2)
        text = rng.choice([" ", ", ", "_\n"]).join(
            words + generate_words(-doc_id, doc_id % 4, 9)
        )
        documents.append((doc_id, text.upper() if doc_id % 3 else text))
    with configured(spark, {MAX_BROADCAST_BYTES.name: broadcast_bytes}):
        assert_rows(
            summarize_contamination(spark, documents, items * 2),
            brute_force_contamination(documents, items),
        )


def test_contaminated_span_requires_ten_matching_words(spark):
    items_df = benchmark(spark, [(1, "a b c d e f g h i j k l")])
    docs_df = corpus(
        spark, [(1, "x B c d e f g h i j K l y"), (2, "a b c d e f g h i x"), (3, None)]
    )
    result_df = find_contamination(docs_df, items_df)
    assert dict(rows(result_df.select("doc_id", "spans"))) == {
        1: [{"start": 1, "end": 12}],
        2: [],
        3: [],
    }
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize("language", ["en", "tr"])
def test_case_folding_is_ascii_only_and_locale_independent(spark, language):
    # These texts would match different items under full Unicode or Turkish lowercasing.
    texts = [
        "ÉCOLE Ici",
        "École ici",
        "école ici",
        "IŞIK",
        "iŞik",
        "ışık",
        "ΟΔΟΣ.A",
        "ΟΔΟΣ a",
    ]
    texts += ["οδος a", "\N{KELVIN SIGN}m", "KM", "km", "𐐀X\x00@[`{\x7f\x80", "𐐀x \x80"]
    items = list(enumerate([*texts, "", None]))
    documents = [*items, *items, (None, "Km"), (None, None), (0, "other")]
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag(language))
    try:
        assert_rows(
            summarize_contamination(spark, documents, items),
            brute_force_contamination(documents, items),
        )
    finally:
        locale.setDefault(original_locale)


def test_plan_tokenizes_and_hashes_once_and_case_folds_only_matches(spark):
    result_df = find_contamination(
        corpus(spark, [(1, "a B c")]), benchmark(spark, [(1, "a b")])
    )
    excluded_rule = "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
    with configured(spark, {"spark.sql.optimizer.excludedRules": excluded_rule}):
        plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    post_join_plan, _, pre_join_plan = plan.partition("Join LeftOuter")
    assert "translate(" in post_join_plan and "translate(" not in pre_join_plan
    assert (
        pre_join_plan.count("regexp_extract_all(") == pre_join_plan.count("lower(") == 1
    )


def test_empty_tables(spark):
    assert_rows(summarize_contamination(spark, [], [(1, "a b")]), [])
    assert_rows(summarize_contamination(spark, [(1, "a b")], []), [(1, 2, 0, "")])
