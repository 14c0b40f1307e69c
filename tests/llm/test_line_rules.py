import random

import pyarrow.parquet as pq

from tallyhouse.llm import queries
from tallyhouse.llm.line_rules import QualityRules, assess_quality
from tests.helpers import assert_tables_equal, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    run_reference_sql,
    with_conflicting_columns,
    write_documents,
)

# Synthetic lines mapped to the rule they fail, or None if they pass.
LINE_RULE_CASES = {
    "An ordinary sentence.": None,
    "Write to us. The address is mail@example.com": None,
    "It costs $5 & comes with a lid, which most buyers like.": None,
    "東京は大きい。": None,
    "   ": None,
    "We read either x | y or y | x in this grammar, and both of them mean the same.": None,
    "The privacy policy was debated "
    + "at very great length " * 12
    + "by the council.": None,
    "Home | About us | Contact.": "navigation",
    "Shop > Kitchen > Mugs": "navigation",
    "  Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "cheap mugs best mugs buy mugs": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.***": "punctuation",
}


def test_removes_failing_lines_and_reports_failed_rule(spark):
    (row,) = assess_quality(numbered(spark, ["\n".join(LINE_RULE_CASES)])).collect()
    expected_failures = [
        (line_number, rule)
        for line_number, rule in enumerate(LINE_RULE_CASES.values(), 1)
        if rule
    ]
    assert [
        tuple(removed_line) for removed_line in row.removed_lines
    ] == expected_failures
    assert row.clean_text == "\n".join(
        line for line, rule in LINE_RULE_CASES.items() if not rule
    )


def test_rejects_document_when_too_short_or_too_much_is_removed(spark):
    sentence = "a b c d e f g h i j k."
    texts = [
        f"{sentence}\n{'x' * 8}",
        f"{sentence}\n{'x' * 9}",
        sentence[4:],
        sentence[2:],
        None,
    ]
    actual = sorted_rows(
        assess_quality(numbered(spark, texts)), "doc_id", "base_failed", "kept"
    )
    assert [row[1:] for row in actual] == [
        (False, True),
        (False, False),
        (True, False),
        (False, True),
        (True, False),
    ]


def test_rejects_document_when_repetition_ratio_exceeds_20_percent(spark):
    repetitive_text = "a b c d e x a b c d e"
    texts = [
        " ".join([repetitive_text, *map(str, range(n_filler_words))]) + "."
        for n_filler_words in (39, 38)
    ]
    actual = sorted_rows(
        assess_quality(numbered(spark, texts)),
        "doc_id",
        "n_words",
        "n_repeat_words",
        "kept",
    )
    assert actual == [(0, 50, 10, True), (1, 49, 10, False)]


def test_custom_phrases_override_defaults(spark):
    rules = QualityRules(boilerplate_phrases=("(c) example",), menu_phrases=())
    (row,) = assess_quality(
        numbered(spark, ["All rights reserved.\nHome.\n(C) Example."]), rules
    ).collect()
    assert row.clean_text == "All rights reserved.\nHome."


def test_base_metrics_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#", "\n"], k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    data_dir = write_documents(
        tmp_path,
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, prose(1, 150_000) * 2, "x" * 10**6]
        ),
    )
    expected = run_reference_sql(data_dir, "base_quality_measures")
    assert_tables_equal(
        queries.document_quality(spark, data_dir).select(*expected.column_names),
        expected,
    )


def test_rows_and_extra_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, prose(1, 20)), (1, prose(1, 20)), (None, None)]),
        "kept",
        "N_WORDS",
    )
    actual = sorted_rows(assess_quality(docs_df), "doc_id", "n_words", "kept", "row")
    assert actual == [
        (1, 20, True, "extra"),
        (1, 20, True, "extra"),
        (None, 0, False, "extra"),
    ]
    assert assess_quality(docs_df.limit(0)).collect() == []


def test_quality_filter_agrees_with_labels(spark, medium_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    }
    labeled_rows = [
        row
        for row in queries.document_quality(spark, medium_data).collect()
        if row.doc_id in labels
    ]
    high_quality_kept = [
        row.kept for row in labeled_rows if labels[row.doc_id] and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in labeled_rows if not labels[row.doc_id]]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)


def test_physical_plan_has_no_shuffle_or_python_udf_and_splits_words_once(
    spark, small_data
):
    filtered_df = (
        assess_quality(spark.read.parquet(f"{small_data}/documents.parquet"))
        .filter("kept")
        .select("clean_text")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("array(regexp_extract_all(coalesce(text") == 1
