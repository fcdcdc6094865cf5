"""Predefined corpus queries. Each takes a Spark session and a data directory, and processes its whole input table."""

from __future__ import annotations

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.boosting import Forest
from cohortline.llm.bpe import Tokenizer, encode_documents
from cohortline.llm.conversations import repair_conversations
from cohortline.llm.decontamination import find_contamination
from cohortline.llm.hard_negatives import mine_hard_negatives
from cohortline.llm.inner_products import build_norm_index, top_k_inner_products
from cohortline.llm.language_id import identify_languages, train_language_id_model
from cohortline.llm.language_model import score_documents, train_language_model
from cohortline.llm.neighbours import build_index, search
from cohortline.llm.quality import score_quality, train_quality_model
from cohortline.llm.secret_ledger import BASE_RULES, SecretLedger
from cohortline.llm.simhash import near_duplicate_groups
from cohortline.llm.surrogates import pseudonymise
from cohortline.llm.tables import in_fold, read_documents, read_table
from cohortline.llm.url_filter import ALLOW, BLOCK, build_rule_index, classify_urls

# Session config for the secret key used to generate surrogates. Spark redacts configs named "secret" in its logs.
SURROGATE_KEY_SETTING = "spark.cohortline.llm.surrogateSecret"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and report the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under recurrent and unigram models trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. Given the `ledger_dir` of an earlier run, only new texts are scanned."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    scan_results = SecretLedger.open(spark, ledger_dir).scan(
        read_documents(spark, data_dir)
    )
    return scan_results.select(
        F.col("path").alias("doc_id"),
        *(
            _array_length(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans("findings").alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace names, addresses and numbers in each document with surrogates, and report the original spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    docs = pseudonymise(
        read_documents(spark, data_dir),
        key.encode() if key else None,
        log_as="replaced",
    )
    return docs.select(
        "doc_id",
        "text",
        _array_length("replaced").alias("n_replaced"),
        _format_spans("replaced").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with classifiers trained on three of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_id_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance up to 3)."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        read_documents(spark, data_dir), Tokenizer.load(spark, vocabulary), decode=True
    )
    return with_token_digests(encoded).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    )
    return classify_urls(read_table(spark, data_dir, "pages"), build_rule_index(rules))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good prose, with boosted trees trained on four of five folds."""
    scored = score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every 100th embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products of every 50th embedding with all embeddings, quantised to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(
        build_norm_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's violations, the minimum-cost edits to a valid role order, and the repaired turns."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the five hardest negatives (different label) for every 100th embedding and its top five positives."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on the labelled documents in `data_dir`, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_quality_model(read_documents(spark, data_dir), labels)


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Return `doc_id` and `token_ids` with a token count and SHA-256 digests of the ids and the `decoded` bytes."""
    return encoded.select(
        "doc_id",
        _array_length("token_ids").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def load_reference_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL from `sql/`, for cross-checking its result. Not every query has one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _array_length(column: Column | str) -> Column:
    return F.size(column).cast("long")


def _format_spans(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
