"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortline.llm import secret_ledger
from cohortline.llm.secret_ledger import BASE_RULES, Rule, SecretLedger
from cohortline.operators import sieve
from cohortline.operators.sieve import separate
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_SECRETS,
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
)
from tests.support import get_query_plan

HEX_SECRET = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def collect_spans(findings_df):
    return count_rows(
        (
            row.path,
            *((finding.kind, finding.start, finding.end) for finding in row.findings),
        )
        for row in findings_df.collect()
    )


def count_scanned_pairs(ledger):
    return ledger.entries().select(F.explode("rules")).count()


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_findings_have_expected_lengths_offsets_and_order(spark, ledger):
    texts = [
        f"😀é Token = '{HEX_SECRET}'",
        f"{HEX_SECRET[1:]} {AWS_ACCESS_KEY[:-1]} secret=12345",
        f"x{AWS_ACCESS_KEY} token=token: abcdefgh",
    ]
    assert collect_spans(
        ledger.scan(make_corpus_df(spark, list(enumerate(texts))))
    ) == count_rows(
        [(0, ("assign", 3, 36), ("hex", 12, 36)), (1,), (2, ("access", 1, 21))]
    )


def test_random_and_edge_case_texts_match_brute_force(spark, ledger, either_join):
    parts = [
        HEX_SECRET,
        HEX_SECRET[:12],
        AWS_ACCESS_KEY,
        "AKIA",
        "PassWord",
        "api_key",
        "to\u212aen",
        "secret",
        *"=: \"'\né😀",
        " = ",
        "abc",
    ]
    rng = random.Random(1)
    documents = [(n, "".join(rng.choices(parts, k=40))) for n in range(300)]
    documents += [
        *make_edge_case_documents(),
        (None, HEX_SECRET),
        (7, HEX_SECRET),
        (7, HEX_SECRET),
        (8, f"é {HEX_SECRET} token=1 " * 20_000),
    ]
    findings_df = replace(ledger, rules=BASE_RULES).scan(
        make_corpus_df(spark, documents)
    )
    assert collect_spans(findings_df) == count_rows(
        (doc_id, *brute_force.base_secrets(text)) for doc_id, text in documents
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan_versions(target_ledger, versions):
        df = spark.createDataFrame(versions, ["file", "commit", "text"])
        return collect_spans(target_ledger.scan(df, F.struct("file", "commit")))

    ledger = replace(ledger, rules=BASE_RULES)
    history = [("a", 1, HEX_SECRET), ("b", 1, HEX_SECRET), ("a", 2, "cleaned 1234")]
    hex_span = ("hex", 0, 24)
    assert (
        scan_versions(ledger, history)
        == scan_versions(ledger, history)
        == count_rows([(("a", 1), hex_span), (("b", 1), hex_span), (("a", 2),)])
    )
    assert count_scanned_pairs(ledger) == 2 * 3

    history += [("c", 3, HEX_SECRET), ("d", 3, "new")]
    assert (("c", 3), hex_span) in scan_versions(ledger, history)
    assert count_scanned_pairs(ledger) == 3 * 3

    updated_ledger = replace(ledger, rules=(*BASE_RULES[:2], Rule("hex", r"\b\d{4}\b")))
    assert [row for row in scan_versions(updated_ledger, history) if row[1:]] == [
        (("a", 2), ("hex", 8, 12))
    ]
    assert count_scanned_pairs(ledger) == 3 * 3 + 3


def test_scans_unchanged_file_once_across_versions(spark, ledger, either_join):
    versions_df = spark.createDataFrame(
        [("a", HEX_SECRET)] * 50 + [(None, None)] * 50, "file string, text string"
    )
    assert collect_spans(ledger.scan(versions_df, "file")) == {
        ("a", ("hex", 0, 24)): 50,
        (None,): 50,
    }
    assert count_scanned_pairs(ledger) == 2 * len(ledger.rules)


def test_shuffles_only_duplicates_and_texts_with_atypical_pending_rules(
    spark, ledger, shuffled_joins, monkeypatch
):
    def spy_separate(*args):
        candidates_df, bypassed_df = separate(*args)
        shuffled_texts.append(sorted(row.text for row in candidates_df.collect()))
        return candidates_df, bypassed_df

    shuffled_texts = []
    initial_docs = [(n, f"text {min(n, 98)}") for n in range(100)]
    monkeypatch.setattr(secret_ledger, "separate", spy_separate)
    extended_df = make_corpus_df(spark, [*initial_docs, (100, HEX_SECRET)])
    expected = count_rows([*((n,) for n in range(100)), (100, ("hex", 0, 24))])
    extended_ledger = replace(ledger, rules=(*ledger.rules, Rule("pin", r"PIN \d{4}")))
    ledger.scan(make_corpus_df(spark, initial_docs))
    assert (
        collect_spans(ledger.scan(extended_df))
        == collect_spans(extended_ledger.scan(extended_df))
        == expected
    )
    assert shuffled_texts == [["text 98"] * 2, [HEX_SECRET], ["text 98"] * 2]
    assert count_scanned_pairs(ledger) == 100 * len(extended_ledger.rules)


def test_saturated_bloom_filter_preserves_findings_without_rescanning(
    spark, ledger, monkeypatch
):
    monkeypatch.setattr(sieve, "_CELL_BITS", 1)
    documents = [(n, f"{n % 250:03} {HEX_SECRET}") for n in range(300)]
    for batch in (documents[:200], documents):
        assert collect_spans(
            ledger.scan(make_corpus_df(spark, batch + batch[:40]))
        ) == count_rows((n, ("hex", 4, 28)) for n, _ in batch + batch[:40])
    assert count_scanned_pairs(ledger) == 250 * len(ledger.rules)


def test_ignores_uncommitted_runs(spark, ledger, tmp_path):
    docs = make_corpus_df(spark, [(1, HEX_SECRET)])
    ledger.scan(docs)
    next(tmp_path.glob("ledger/*/_SUCCESS")).unlink()
    assert count_scanned_pairs(ledger) == 0
    assert collect_spans(ledger.scan(docs)) == count_rows([(1, ("hex", 0, 24))])


def test_redacts_every_secret_type_and_preserves_other_text(spark, ledger, either_join):
    pem = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    cases = {
        **EDGE_CASE_SECRETS,
        pem.replace("==", "-=\n" * 100_000): "[REDACTED]",
        f"token='{'! ' * 100_000}'": "token='[REDACTED]'",
        f'😀 token = "x{HEX_SECRET}y{HEX_SECRET}" é {AWS_ACCESS_KEY}.': '😀 token = "[REDACTED]" é [REDACTED].',
        f"{pem}, ghp_{'madeup' * 6}": "[REDACTED], [REDACTED]",
        "db://me:made-up@host eyJtYWRlIHVw.eyJtYWRlIHVw.bWFkZSB1cA": "db://me:[REDACTED]@host [REDACTED]",
        f"{'😀' * 511}{HEX_SECRET}{'é' * 1500}"
        * 3: f"{'😀' * 511}[REDACTED]{'é' * 1500}"
        * 3,
    }
    documents = [
        *make_edge_case_documents(100),
        *((907, text) for text in cases),
        *((None, text) for text in [*cases, *cases]),
    ]
    docs = make_corpus_df(spark, documents, n_chars=[-1] * len(documents))
    redacted_df = ledger.redact(docs)
    expected = [
        (doc_id, cases[text], len(cases[text])) if text in cases else (doc_id, text, -1)
        for doc_id, text in documents
    ]
    assert count_rows(redacted_df, "doc_id", "text", "n_chars") == count_rows(expected)
    assert_extra_columns_preserved(redacted_df, docs)
    assert ledger.scan(redacted_df).filter("size(findings) > 0").isEmpty()


def test_handles_empty_corpus(spark, ledger):
    assert ledger.redact(make_corpus_df(spark, [])).count() == 0


def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, ledger, written_plans):
    redacted_df = ledger.redact(make_corpus_df(spark, [(1, HEX_SECRET)]))
    assert written_plans and not re.search(
        "Python|Arrow|NestedLoop",
        "".join([*written_plans, get_query_plan(redacted_df)]),
    )
