from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import bpe, queries
from tallyhouse.llm.tables import read_documents, resolve_tokenizer_path
from tests.helpers import sorted_rows, side_by_side
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_documents,
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    original = prose(1, 2400)
    shared_passage = prose(2, 60)
    unique_text = prose(3, 120)
    texts = {
        1: original,
        2: original,
        3: original + " Edited.",
        4: f"Home | Shop | Contact\n{prose(4, 120)}",
        5: "BUY!! NOW!! " * 40,
        6: f"{prose(6, 120)}\n{shared_passage}",
        7: f"{shared_passage}\n{unique_text}",
        8: shared_passage,
        9: None,
    }
    data_dir = write_documents(
        tmp_path, [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()]
    )
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(queries.RANK_FILE))
    actual = bpe.decode(corpus_pipeline.run(spark, data_dir), vocabulary).collect()

    assert {row.doc_id: row.decoded.decode() for row in actual} == {
        1: original,
        4: prose(4, 120),
        6: texts[6],
        7: unique_text,
    }
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in actual)
    assert max(Counter(row.doc_id for row in actual).values()) == 2


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run each stage in isolation on edge-case rows and on empty input."""
    rows = [(n, text, None, "odd", None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, prose(1, 80), "en", None, 1)] * 2 + [
        (None, prose(2, 80), None, None, None),
        (None,),
    ]
    data_dir = write_documents(tmp_path_factory.mktemp("stages"), rows)

    def run_stage(session, name, is_empty):
        docs_df = with_conflicting_columns(
            read_documents(session, data_dir),
            "kept",
            "clean_text",
            "n_removed",
            "slot",
            "token_ids",
        )
        return dict(corpus_pipeline.STAGES)[name](
            session, docs_df.filter("doc_id < 0") if is_empty else docs_df, data_dir
        ).toArrow()

    cases = [
        (name, is_empty)
        for name, _ in corpus_pipeline.STAGES
        for is_empty in (False, True)
    ]
    with side_by_side(spark, run_stage, cases) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(outcomes, name):
    edge_case_result = outcomes[name, False].result()
    empty_result = outcomes[name, True].result()
    assert {(20,), (None,)} <= set(sorted_rows(edge_case_result, "doc_id"))
    assert empty_result.num_rows == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
            DOCUMENTS_SCHEMA.names,
            DOCUMENTS_SCHEMA.types,
        )
