"""End-to-end pipeline tests on a synthetic corpus: every stage applies and clean documents are preserved."""

import corpus_pipeline
from martkit.operators.frames import literal_rows
from tests.llm.corpus import replace_random_words, documents, generate_text
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 30)


def write_source_folder(docs, source_dir) -> str:
    docs.write.parquet(str(source_dir / "documents.parquet"))
    benchmark = literal_rows(
        docs.sparkSession, [(0, QUESTION)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(source_dir / "benchmark.parquet"))
    return str(source_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 300) for n in range(40)}
    passage = " ".join(clean_texts[1].split()[100:160])
    unique_text = generate_text("own", 200)
    dirty_texts = {
        100: "1234 5678",
        101: "天地玄黄 宇宙洪荒",
        102: replace_random_words(clean_texts[0], 1, 2),
        103: f"{unique_text} {passage}",
        104: f"{generate_text('leak', 100)} {QUESTION}",
    }
    rows = [
        (n, text, "en", "web" if n % 5 else "books") for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, "books") for n, text in dirty_texts.items()]
    stream = corpus_pipeline.run(
        spark, write_source_folder(documents(spark, rows), tmp_path)
    )
    assert dict(collect_sorted_rows(stream, "doc_id", "text")) == clean_texts | {
        103: unique_text
    }
    assert stream.where("n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(stream, "position") == [
        (n,) for n in range(stream.count())
    ]
    assert stream.where("source = 'books'").count() / stream.count() > 9 / 41


def test_handles_edge_case_rows_end_to_end(spark, odd_docs, tmp_path):
    stream = corpus_pipeline.run(spark, write_source_folder(odd_docs, tmp_path)).where(
        "epoch = 0"
    )
    assert collect_sorted_rows(stream, "doc_id", "kept") == [
        (n, "mine") for n in (None, 5, 6, 8)
    ]


def test_stages_preserve_input_schema_for_empty_table(spark, no_docs, tmp_path):
    source_dir = write_source_folder(no_docs, tmp_path)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, no_docs, source_dir)
        assert result.isEmpty() and result.dtypes[:5] == no_docs.dtypes
