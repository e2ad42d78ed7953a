import corpus_pipeline
from rolebook.workspace import materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

# Both values are synthetic test data.
BENCHMARK_ITEM = generate_text(900, 30)
SECRET = "m4de-Up.f0r/a+Test"


def corpus(spark, corpus_dir, docs_df):
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_rows = [
        (100 + i, generate_text(100 + i, 600, lang), lang, "c")
        for i, lang in enumerate(["ka", "zh"] * 5)
    ]
    dirty_rows = [
        (20, "1234 5678", "ka", "a"),
        (21, generate_text(4, 150_000) + " kaki", "ka", "a"),
        (22, f"{generate_text(22, 90)} {BENCHMARK_ITEM}", "ka", "a"),
        (23, f"{generate_text(23, 90)} password={SECRET}", "ka", "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + dirty_rows + clean_rows)
    )
    corpus_dir = corpus(spark, tmp_path, docs_df)
    input_dtypes = docs_df.dtypes
    ids_after_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.dtypes == input_dtypes and docs_df.filter(
            "doc_id >= 100 AND score = 'extra'"
        ).count() == len(clean_rows)
        ids_after_stage.append(values(docs_df, "doc_id")[: -len(clean_rows)])
    assert ids_after_stage == [
        [None, 4, 5, 5, 6, 6, 21, 22, 23],
        [None, 4, 5, 6, 6, 22, 23],
        [None, 4, 5, 6, 6, 23],
        [None, 4, 5, 6, 6, 23],
    ]
    masked_text = f"{generate_text(23, 90)} password=<SECRET>"
    assert values(docs_df.filter("doc_id = 23"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert values(mixed_df.filter("doc_id IN (5, 23, 100)"), "doc_id", "epoch") == [
        (doc_id, epoch) for doc_id in (5, 23, 100) for epoch in (0, 1)
    ]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    docs_df = documents(spark, [])
    mixed_df = corpus_pipeline.run(spark, corpus(spark, tmp_path, docs_df))
    assert mixed_df.columns == [*docs_df.columns, "epoch"] and mixed_df.collect() == []
