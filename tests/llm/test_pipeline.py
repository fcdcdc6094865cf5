import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cohortline.sources.scratch import materialize
from tests.llm.brute_force import library_encoding
from tests.llm.corpora import (
    EDGE_CASE_SECRETS,
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
    make_text,
)

BENCHMARK_ITEM = make_text(7000, 15)


def write_tables(spark, data_dir, documents, labels) -> str:
    pq.write_table(
        make_corpus_df(spark, documents).toArrow(), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def decode_texts(tokenised_df):
    return count_rows(
        (row.doc_id, library_encoding().decode(row.token_ids))
        for row in tokenised_df.collect()
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [(n, make_text(n)) for n in range(100)]
    # The low-quality text, leaked benchmark passage and password are synthetic test data.
    low_quality_docs = [(n, make_text(n).replace(" ", " | ")) for n in range(100, 150)]
    docs_to_drop = [
        (200, make_text(3)),
        (201, make_text(4).capitalize()),
        (202, f"{make_text(202)} {BENCHMARK_ITEM}"),
    ]
    documents = [
        *clean_docs,
        *low_quality_docs,
        *docs_to_drop,
        (203, f"{make_text(203)} password: madeupword"),
    ]
    for n, (secret, redacted) in enumerate(EDGE_CASE_SECRETS.items(), 300):
        documents.append((n, f"{make_text(n)} {secret}"))
        clean_docs.append((n, f"{make_text(n)} {redacted}"))
    data_dir = write_tables(
        spark, tmp_path, documents, {n: int(n < 100) for n in range(150)}
    )
    assert decode_texts(corpus_pipeline.run(spark, data_dir)) == count_rows(
        [*clean_docs, (203, f"{make_text(203)} password: [REDACTED]")]
    )


def test_preserves_extra_columns_of_edge_case_documents_across_stages(spark, tmp_path):
    documents = make_edge_case_documents()
    data_dir = write_tables(spark, tmp_path, [], {})
    docs = input_df = make_corpus_df(spark, documents)
    for _, stage in corpus_pipeline.STAGES:
        assert_extra_columns_preserved(docs, input_df)
        docs = materialize(stage(spark, docs, data_dir), "stage")
    assert decode_texts(docs) == count_rows(
        {(900, ""), *(row for row in documents if (row[1] or "").strip())}
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], {})).count() == 0
    )
