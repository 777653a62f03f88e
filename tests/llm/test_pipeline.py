"""Tests that each corpus pipeline stage takes effect and handles edge-case input."""

import numpy as np

import corpus_pipeline
from termfit.llm.tables import SCHEMAS
from tests.llm.made_up import SyntheticLanguage


def test_removes_injected_defects_and_preserves_clean_documents(
    spark, frame, documents, library_tokenizer, tmp_path
):
    language = SyntheticLanguage()
    texts = [language.text(150) for _ in range(100)]
    unique_text = language.text(100)
    secret_context = language.text(100)
    # This token is a fake test credential.
    text_with_secret = (
        f'{secret_context} token = "9f2c41d7a03be6581c4f7d2e90ab36c5d18e47f0"'
    )
    dirty_texts = [f"{unique_text}\n{texts[2]}", text_with_secret, texts[3][:300]]
    dirty_texts += [texts[0], language.edited(texts[1], 2), *language.junk(100)]
    documents(texts + dirty_texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = frame(SCHEMAS["labels"], [(n, 1, 0) for n in range(80)])
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").iterdir())[:4]
    ]
    assert [docs.count() for docs in stage_dfs] == [105, 103, 102, 102]
    assert all(docs.columns == documents([]).columns for docs in stage_dfs)
    assert stage_dfs[-1].where("n_chars <> length(text)").isEmpty()
    decoded = [
        library_tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces.orderBy("doc_id").collect()
    ]
    assert decoded == [
        *texts,
        f"{unique_text}\n",
        f'{secret_context} token = "[SECRET]"',
    ]


def test_stages_preserve_columns_and_handle_empty_input(spark, odd_documents, tiny_dir):
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    docs = odd_documents
    for _, stage in cleaning_stages:
        assert stage(spark, docs.limit(0), tiny_dir).isEmpty()
        docs = spark.createDataFrame(stage(spark, docs, tiny_dir).toArrow())
        assert docs.dtypes == odd_documents.dtypes
        assert {row[5:] for row in docs.collect()} == {tuple(docs.columns[5:])}
    assert (
        packing_stage(spark, docs, tiny_dir).where("start = 0").count() == docs.count()
    )
