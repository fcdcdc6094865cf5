"""Join per-document decisions (removals and edits) back to the documents.

Small decision tables are broadcast. For larger ones, a prefilter selects the documents that may match, and only
those are shuffled. Both strategies produce the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.spans import apply_edits
from cohortline.operators import sieve
from cohortline.sources.scratch import materialize

# Session config: the maximum uncompressed size, in bytes, of a lookup table that is broadcast.
BROADCAST_BYTES_SETTING = "spark.cohortline.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Larger tables use a shuffle join. Materializing makes them a plain scan, which lets Spark split skewed join keys.
    """
    materialized = materialize(df, purpose)
    return (
        F.broadcast(materialized) if _is_broadcastable(materialized) else materialized
    )


def document_key(docs: DataFrame) -> Column:
    """Build a join key from the id and a text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def without_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is not in the `key` column of `keys`."""

    def anti_join(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
        return df.join(
            excluded_keys, document_key(df) == excluded_keys["key"], "left_anti"
        )

    return _join_decisions(
        anti_join, docs, materialize(keys.select("key"), "unwanted-documents")
    )


def edit_documents(
    docs: DataFrame, edits: DataFrame, log_as: str | None = None
) -> DataFrame:
    """Apply text edits from a table with one row of `edits` per `key`, updating `n_chars` if present.

    If `log_as` is set, each row's edits are recorded in a column of that name.
    """
    planned_edits = materialize(edits.select("key", "edits"), "edits")
    return _join_decisions(
        lambda df, edits_df: _apply_planned_edits(df, edits_df, log_as),
        docs,
        planned_edits,
    )


def _is_broadcastable(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _join_decisions(
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    docs: DataFrame,
    decisions: DataFrame,
) -> DataFrame:
    """Apply `join_fn` to `docs` and materialized `decisions` keyed by `key`, shuffling as few texts as possible."""
    if _is_broadcastable(decisions):
        return join_fn(docs, F.broadcast(decisions))
    if decisions.count() > sieve.CAPACITY:
        return join_fn(docs, decisions)
    candidates, unmatched = sieve.separate(
        docs, F.xxhash64(docs["text"]), decisions.select("key.text_hash")
    )
    # Without observe(), Spark pushes an anti-join below the prefilter and shuffles every text.
    candidates = candidates.observe(
        f"suspects-{uuid.uuid4().hex}", F.count("*").alias("n_rows")
    )
    # Aliasing assigns new expression IDs, so Spark can distinguish these columns from those in the prefilter.
    aliased_decisions = decisions.toDF(*decisions.columns)
    return join_fn(candidates, aliased_decisions).union(
        join_fn(unmatched, aliased_decisions.limit(0))
    )


def _apply_planned_edits(
    docs: DataFrame, planned_edits: DataFrame, log_as: str | None
) -> DataFrame:
    has_edits = planned_edits["edits"].isNotNull()
    joined = docs.join(
        planned_edits, document_key(docs) == planned_edits["key"], "left"
    )
    joined = joined.withColumn(
        "text",
        F.when(has_edits, apply_edits(docs["text"], planned_edits["edits"])).otherwise(
            docs["text"]
        ),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn(
            "n_chars", F.when(has_edits, length).otherwise(docs["n_chars"])
        )
    if log_as:
        joined = joined.withColumn(
            log_as, F.coalesce(planned_edits["edits"], F.array())
        )
    return joined.drop(planned_edits["key"], planned_edits["edits"])
