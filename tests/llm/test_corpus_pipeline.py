from corpus_pipeline import STAGES, run
from kerbside.functions.frames import create_local_dataframe
from kerbside.runtime import write_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_documents,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    langs = ["aa", "aa", "bb"] * 100
    clean_rows = [
        (i, generate_text(150, i, lang), lang, f"s{min(i % 9, 3)}")
        for i, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (301, None, "aa", "s0"),
        (302, "", None, None),
        (303, "Съешь же ещё этих мягких французских булок", None, "s0"),
        (304, clean_rows[7][1], None, None),
        (305, replace_random_words(clean_rows[9][1], 1, 0), "aa", "s1"),
        (306, generate_text(20_000, "long"), "aa", "s1"),
        (None, generate_text(50, "nameless"), "aa", "s1"),
        clean_rows[11],
    ]
    docs = create_local_dataframe(spark, clean_rows + edge_case_rows, DOCUMENTS_SCHEMA)
    docs = with_conflicting_columns(
        docs, "rejected", "kept", "component_id", "topic", "length"
    )
    removed_ids = []
    for name, stage in STAGES[:-1]:
        filtered_docs = write_table(stage(spark, docs, ""), str(tmp_path / name))
        before, after = set(docs.collect()), filtered_docs.collect()
        assert filtered_docs.columns == docs.columns
        assert len(set(after)) == len(after) and before >= set(after)
        removed_ids.append({row.doc_id for row in before - set(after)})
        docs = filtered_docs

    assert removed_ids[:3] == [{None, 301, 302, 303}, {7}, {305}]
    assert 50 < len(removed_ids[3]) < 130
    packed = STAGES[-1][1](spark, docs, "")
    assert {row.doc_id for row in packed.collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_empty_table_returns_no_sequences(spark, tmp_path):
    packed = run(spark, write_documents(tmp_path, []))
    assert packed.count() == 0 and "sequence_id" in packed.columns
