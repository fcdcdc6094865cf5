"""Check the built-in queries on the sample tables against reference SQL, brute force or held-out labels."""

import hashlib
import re
import zlib
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortline.llm import queries
from tests.llm import brute_force
from tests.support import assert_same_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_folds(ids, n_folds: int) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in ids])


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def per_document(spark, sample_dir, docs):
    def run_query(query):
        result = (
            query(spark, sample_dir)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert result.index.equals(docs.index)
        return result

    return run_query


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.url_verdicts, queries.largest_inner_products],
)
def test_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.from_arrow(
                pq.read_table(f"{sample_dir}/{table}.parquet")
            ).create(table)
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(queries.load_reference_sql(query.__name__)).to_arrow_table(),
        )


def test_language_model_scores(per_document, docs):
    scored = per_document(queries.language_model_scores)
    held_out = assign_folds(docs.index, 7) == 2
    expected = np.array(brute_force.ngram_scores(docs.text[~held_out], docs.text))
    assert scored[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert (scored.held_out == held_out).all() and set(scored.train_tokens) == {
        expected[~held_out, 0].sum()
    }
    assert (scored.score - scored.base_score)[held_out].sum() > 0.2 * scored.n_tokens[
        held_out
    ].sum()


def test_secret_findings(per_document, docs):
    actual = per_document(queries.secret_findings)
    expected = docs.text.map(brute_force.base_secrets)
    span_strings = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for spans in expected
    ]
    assert (
        any(span_strings)
        and list(actual.spans) == span_strings
        and list(actual.base_sha256) == list(map(sha256, span_strings))
    )
    for kind in ("assign", "access", "hex"):
        assert list(actual[f"n_{kind}"]) == [
            spans.count(kind) for spans in span_strings
        ]


def test_pseudonymised_documents(per_document, docs):
    pii_pattern = r"\w\S*@\w[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    result = per_document(queries.pseudonymised_documents)
    pairs = list(zip(docs.text, result.text))
    assert (
        list(result.n_replaced > 0)
        == list(result.spans != "")
        == [old != new for old, new in pairs]
    )
    is_leaked = [
        mention in new for old, new in pairs for mention in re.findall(pii_pattern, old)
    ]
    assert is_leaked and not any(is_leaked)
    assert all(
        old == new
        for old, new in pairs
        if not re.search(rf"{pii_pattern}|\d{{13}}", old)
    )


def test_document_languages(per_document, docs):
    actual = per_document(queries.document_languages)
    assert (actual.held_out == (assign_folds(docs.index, 4) == 2)).all()
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() > 0.98


def test_near_duplicates(per_document, docs):
    actual = per_document(queries.near_duplicates)
    fingerprints = [brute_force.simhash(text) for text in docs.text]
    assert list(actual.fingerprint) == [f"{value:016x}" for value in fingerprints]
    assert list(actual.component_id) == list(
        docs.index[brute_force.hamming_groups(fingerprints, 3)]
    )


def test_token_round_trip(per_document, docs):
    token_ids = docs.text.map(brute_force.library_encoding().encode_ordinary)
    expected = [
        [len(ids), sha256(" ".join(map(str, ids))), sha256(text)]
        for ids, text in zip(token_ids, docs.text)
    ]
    assert per_document(queries.token_round_trip).to_numpy().tolist() == expected


def test_quality_scores(per_document, docs, sample_dir):
    scored = per_document(queries.quality_scores)
    assert (scored.held_out == (assign_folds(docs.index, 5) == 0)).all()
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet"), on="doc_id"
    )
    assert (test_set.predicted == test_set.quality).mean() > 0.95


def test_nearest_neighbours(spark, sample_dir):
    rows = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    ids = rows.vec_id.to_numpy()
    vectors = np.stack(rows.embedding)
    expected = {
        (query, *pair)
        for query in ids[ids % 100 == 0]
        for pair in brute_force.nearest(ids, vectors, query)
    }
    actual = queries.nearest_neighbours(spark, sample_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = set(actual.drop("rank").collect())
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def read_rows(sample_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def test_largest_inner_products(spark, sample_dir):
    expected = brute_force.top_products(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding"), every=50
    )
    assert (
        sorted(queries.largest_inner_products(spark, sample_dir).collect()) == expected
    )


def test_hard_negatives(spark, sample_dir):
    expected = brute_force.hard_negatives(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding", "label"), every=100
    )
    assert (
        expected
        and sorted(queries.hard_negatives(spark, sample_dir).collect()) == expected
    )


def test_repaired_conversations(spark, sample_dir):
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    actual = {
        row.conv_id: row.turns
        for row in queries.repaired_conversations(spark, sample_dir).collect()
    }
    turns_by_conv_id = {
        conv_id: [row[1:] for row in rows if row[0] == conv_id] for conv_id, *_ in rows
    }
    assert actual == {
        conv_id: brute_force.repair_conversation(turns)["turns"]
        for conv_id, turns in turns_by_conv_id.items()
    }


def test_benchmark_overlap(per_document, docs, sample_dir):
    overlaps = brute_force.contamination(
        docs.text, read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        [n_words, len(matches), len(items), sha256(",".join(items)), bool(matches)]
        for n_words, matches, items in overlaps
    ]
    assert (
        any(row[-1] for row in expected)
        and per_document(queries.benchmark_overlap).to_numpy().tolist() == expected
    )


def test_url_verdicts(spark, sample_dir):
    def classify_url(page_id, url):
        _, host, path, _, _ = urlsplit(url)
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (
            page_id,
            host.lower(),
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )

    expected = sorted(
        classify_url(*page) for page in read_rows(sample_dir, "pages", "page_id", "url")
    )
    assert sorted(queries.url_verdicts(spark, sample_dir).collect()) == expected
