"""Test the corpus pipeline stages on edge-case rows and empty input."""

import corpus_pipeline
from skyledger.sources.folders import materialize
from tests.llm.corpora import make_documents_df, generate_text


def test_each_stage_removes_expected_content(spark):
    passage = generate_text(900, 60, words_per_line=30)
    single_line = generate_text(901, 300, words_per_line=300)
    clean_rows = [
        (n, generate_text(n), "en", ["web", "web", "books", None][n % 4])
        for n in range(60)
    ]
    rows = [
        *clean_rows,
        clean_rows[7],
        (60, single_line),
        (61, f"{generate_text(61)}\n{passage}"),
        (62, f"{passage}\n{generate_text(62)}", None, None),
        (63, generate_text(63, 20_000)),
        (None, generate_text(64)),
        (70, None),
        (71, ""),
        (72, generate_text(72).upper()),
        (73, passage),
        (74, f"{single_line} Appended."),
    ]
    docs_df = input_df = make_documents_df(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
    ids_by_stage = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in results.items()
    }

    assert ids_by_stage["quality_rules"] == {*range(64), None, 73, 74}
    assert ids_by_stage["line_dedup"] == {*range(64), None, 74}
    texts = {
        row.doc_id: (row.text, row.n_chars, row.line) for row in results["line_dedup"]
    }
    assert (
        texts[62] == (generate_text(62), len(generate_text(62)), "extra")
        and passage in texts[61][0]
    )
    assert sorted(row.doc_id for row in results["near_dedup"]) == list(range(64))
    assert 20 < len(ids_by_stage["source_mixing"]) < 55
    assert ids_by_stage["sentence_pieces"] == ids_by_stage["source_mixing"]
    assert all(row.round_trip and row.n_pieces for row in results["sentence_pieces"])


def test_empty_input_produces_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
