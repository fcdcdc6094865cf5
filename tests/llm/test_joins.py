"""Tests for the shuffle joins used when a lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from cohortline.llm.joins import document_key, edit_documents, without_documents
from cohortline.llm.secret_ledger import SecretLedger
from cohortline.llm.simhash import near_duplicate_groups
from cohortline.operators import sieve
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
)
from tests.support import get_query_plan, session_settings

# Spark's AQE thresholds for splitting skewed partitions, scaled down to the size of the test data.
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def secret_scan(docs):
    return SecretLedger.open(docs.sparkSession).scan(docs)


@pytest.mark.parametrize("operator", [near_duplicate_groups, secret_scan])
def test_heavily_duplicated_text_triggers_skew_join(spark, shuffled_joins, operator):
    # The password is fake test data.
    text_expr = "if(id % 3 = 0, 'password = madeupword', concat_ws(' ', id, id + 1, id + 2)) AS text"
    with session_settings(spark, SMALL_PARTITIONS):
        result = operator(
            spark.range(0, 24_000, numPartitions=8).selectExpr(
                "id AS doc_id", text_expr
            )
        )
        assert len(result.collect()) == 24_000 and "skew=true" in get_query_plan(result)


def mask_first_letter(docs):
    edits = F.expr(
        "array(named_struct('start', 0, 'end', 1, 'replacement', '*')) AS edits"
    )
    return docs.select(document_key(docs).alias("key"), edits).distinct()


def count_shuffled_text_rows(df) -> int:
    """Count the rows an executed query wrote to shuffles that include a `text` column."""

    def count_in_subtree(node) -> int:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_text = name == "ShuffleExchangeExec" and "text" in list(
            node.schema().fieldNames()
        )
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return n_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    ("carry_out", "n_left"), [(without_documents, 4950), (edit_documents, 5000)]
)
def test_shuffles_only_documents_that_may_match_a_decision(
    spark, shuffled_joins, carry_out, n_left
):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    result = carry_out(docs, mask_first_letter(docs.filter("doc_id % 100 = 0")))
    assert (
        len(result.collect()) == n_left and 50 <= count_shuffled_text_rows(result) < 60
    )


@pytest.mark.parametrize("capacity", [sieve.CAPACITY, 0])
def test_edge_case_results_are_independent_of_bloom_filter_capacity(
    spark, shuffled_joins, monkeypatch, capacity
):
    monkeypatch.setattr(sieve, "CAPACITY", capacity)
    documents = [*make_edge_case_documents(100), (1, "One")]
    selected = [documents[i] for i in (3, 5, 7, 9)]
    docs = make_corpus_df(spark, documents, sieve_cell=[0] * len(documents))
    decisions_df = mask_first_letter(make_corpus_df(spark, selected))
    filtered_df = without_documents(docs, decisions_df)
    edited_df = edit_documents(docs, decisions_df, log_as="log")
    assert count_rows(filtered_df, "doc_id", "text") == count_rows(
        doc for doc in documents if doc not in selected
    )
    expected = (
        (doc_id, f"*{text[1:]}", 1) if (doc_id, text) in selected else (doc_id, text, 0)
        for doc_id, text in documents
    )
    assert count_rows(edited_df.select("doc_id", "text", F.size("log"))) == count_rows(
        expected
    )
    assert_extra_columns_preserved(filtered_df, docs)
    assert_extra_columns_preserved(edited_df.drop("log"), docs)
