import re

from barlake.llm import queries
from barlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    collect_sorted_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"
# Synthetic benchmark item.
QUESTION = "Which river flows past the old mill of Varnholt in spring?"
ANSWER = "The Ostel, which rises in the northern hills."


def brute_force_contamination(rows, items):
    """Return (doc_id, item_id) pairs whose shared 4-grams cover at least half the item's terms or 13 consecutive terms."""

    def extract_ngrams(text):
        terms = re.findall(r"[^\W_]+", text.lower())
        return [tuple(terms[i : i + 4]) for i in range(len(terms) - 3)]

    ngrams_by_item = [(item_id, extract_ngrams(text)) for item_id, text in items]
    pairs = []
    for doc_id, text in rows:
        doc_ngrams = set(extract_ngrams(text))
        for item_id, item_ngrams in ngrams_by_item:
            matched_positions = {
                i + offset
                for i, ngram in enumerate(item_ngrams)
                if ngram in doc_ngrams
                for offset in range(4)
            }
            has_run = any(
                doc_ngrams.issuperset(item_ngrams[i : i + 10])
                for i in matched_positions
                if i + 10 <= len(item_ngrams)
            )
            if 2 * len(matched_positions) >= len(item_ngrams) + 3 or has_run:
                pairs.append((doc_id, item_id))
    return sorted(pairs, key=repr)


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force_contamination(
        rows, collect_sorted_rows(queries.load(spark, data_dir, "benchmark"))
    )
    assert (
        expected
        and collect_sorted_rows(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
        )
        == expected
    )


def test_finds_items_at_every_offset_and_in_every_block(spark, without_broadcasts):
    items = [
        (item_id, generate_words(1000 + item_id, 12 + 3 * item_id, 10**6))
        for item_id in range(12)
    ]
    texts = (
        generate_words(i, i)
        + apply_random_edits(items[i % 12][1], i % 2, i)
        + generate_words(500 + i, i % 17)
        for i in range(200)
    )
    rows = list(enumerate(map(" ".join, texts)))
    items = [(item_id, " ".join(words)) for item_id, words in items]
    docs_df = documents(spark, rows)
    benchmark_df = split_benchmark_items(
        documents(spark, items, "item_id long, text string")
    )
    leaks_df = find_leaks(docs_df, benchmark_df, block_terms=120)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id"
    ) == brute_force_contamination(rows, items)
    assert leaks_df.count() >= len(rows)


def test_verifies_question_and_answer_separately_on_edge_case_rows(spark):
    reordered_text = " ".join(sorted(f"{QUESTION} {ANSWER}".split()))
    filler = " ".join(generate_words(0, 150_000))
    rows = [
        (1, f"Q: {QUESTION.upper()}\nA: {ANSWER.replace(',', ' —')}"),
        (2, f"{filler} {QUESTION}"),
        (3, reordered_text),
        (4, None),
        (5, ""),
        (6, f"yes {ANSWER}"),
        (6, f"yes {ANSWER}"),
        (None, QUESTION),
    ]
    items = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (None, None, ANSWER),
        (3, "yes", ""),
        (4, None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    leaks_df = find_leaks(
        docs_df, with_clashing_columns(documents(spark, items, ITEMS_SCHEMA))
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap", "leaked"
    ) == [
        (1, 1, 1.0, 1.0, "both"),
        (1, None, None, 1.0, "answer"),
        (2, 1, 1.0, 0.0, "question"),
        (6, None, None, 1.0, "answer"),
        (None, 1, 1.0, 0.0, "question"),
    ]
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(3,), (4,), (5,)]


def test_flags_long_excerpt_but_not_scattered_phrases(spark):
    item_words = generate_words(7, 60, 10**6)
    scattered_words = [
        word
        for start in range(0, 60, 10)
        for word in (*item_words[start : start + 4], "and")
    ]
    docs_df = documents(
        spark, [(1, " ".join(item_words[20:42])), (2, " ".join(scattered_words))]
    )
    leaks_df = find_leaks(
        docs_df,
        documents(
            spark,
            [(1, " ".join(item_words[:30]), " ".join(item_words[30:]))],
            ITEMS_SCHEMA,
        ),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "leaked") == [(1, "excerpt")]


def test_short_excerpts_of_long_items_match_brute_force(spark):
    items = [
        generate_words(seed, length) for seed, length in enumerate((60, 60, 300, 300))
    ]
    sizes = (12, 13, 20, 40)
    excerpts = (
        item[start : start + size]
        for item in items
        for size in sizes
        for start in range(len(item) - size + 1)
    )
    rows = [
        (i, " ".join(generate_words(100 + i, i % 3 * 295) + excerpt))
        for i, excerpt in enumerate(excerpts)
    ]
    items = list(enumerate(map(" ".join, items)))
    benchmark_df = split_benchmark_items(
        documents(spark, items, "item_id long, text string")
    )
    actual = collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark_df, block_terms=400),
        "doc_id",
        "item_id",
    )
    expected = brute_force_contamination(rows, items)
    assert len(actual) == len(expected) and actual == expected


def test_flags_half_overlap_despite_low_score(spark):
    common_words = ["one", "of", "the", "most", "of", "all"]
    items = [
        (
            item_id,
            " ".join(common_words),
            " ".join(f"rare{item_id}x{i}" for i in range(6)),
        )
        for item_id in range(20)
    ]
    leaks = find_leaks(
        documents(spark, [(1, " ".join(common_words))]),
        documents(spark, items, ITEMS_SCHEMA),
    ).collect()
    assert len(leaks) == len(items) and all(
        leak.overlap == 0.5 and 0 < leak.score < 0.25 for leak in leaks
    )


def test_score_includes_terms_outside_matched_ngrams(spark):
    item_words = generate_words(7, 60, 10**6)
    docs_df = documents(spark, [(1, " ".join(item_words[:13] + item_words[:12:-1]))])
    (leak,) = find_leaks(
        docs_df, documents(spark, [(1, " ".join(item_words), "")], ITEMS_SCHEMA)
    ).collect()
    assert (leak.overlap, round(leak.score, 9)) == (13 / 60, 1)


def test_flags_question_without_longer_answer_unless_boilerplate(spark):
    # Synthetic benchmark items.
    question = [f"q{i}" for i in range(10)]
    boilerplate = "Which of the following statements is true?"
    short_answer, long_answer = (
        " ".join(generate_words(size, size, 10**6)) for size in (15, 300)
    )
    items = [
        (1, " ".join(question), short_answer),
        (2, " ".join(question), long_answer),
        (3, boilerplate, short_answer),
    ]
    variants = [
        generate_words(1, 200) + question + generate_words(2, 200),
        [*question[:5], "x", *question[6:]],
        question[2:],
        question[3:],
    ]
    docs_df = documents(spark, list(enumerate([*map(" ".join, variants), boilerplate])))
    leaks_df = find_leaks(docs_df, documents(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "leaked"
    ) == [
        (doc_id, item_id, overlap, "question")
        for doc_id, overlap in enumerate((1.0, 0.9, 0.8))
        for item_id in (1, 2)
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, leaks_df), "doc_id") == [
        (3,),
        (4,),
    ]


def test_splits_item_text_into_question_and_answer(spark):
    texts = [
        "Two and two? Answer: four",
        "Why? So.",
        "One. Two.\nThree.",
        "Only one.",
        None,
    ]
    assert collect_sorted_rows(
        split_benchmark_items(
            documents(spark, list(enumerate(texts)), "item_id long, text string")
        )
    ) == [
        (0, "Two and two? ", " four"),
        (1, "Why?", " So."),
        (2, "One. Two.\n", "Three."),
        (3, "Only one.", ""),
        (4, "", ""),
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            documents(spark, []),
            documents(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, [(1, QUESTION)]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )
