"""Incremental secret scanning over all versions of a corpus.

Texts are content-addressed by SHA-256, so all paths and versions with the same content share one blob. A ledger
records which rule versions have been applied to each blob, and where they matched. Each run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path. The ledger stores
offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.joins import document_key, edit_documents, lookup
from cohortline.llm.spans import find_matches
from cohortline.operators.sieve import separate
from cohortline.sources import files
from cohortline.sources.scratch import materialize, new_temp_path

REDACTION_PLACEHOLDER = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "array<struct<rule: string, start: int, end: int, secret_start: int>>"
)
_ENTRY_SCHEMA = f"blob_id binary, rules array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: A Java regular expression that never matches the empty string.
        group: The capture group containing the secret. It must end where the match ends.
        min_length: The minimum secret length. Matches with a shorter secret are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule triggers a rescan of every blob."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def findings(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches whose secret has at least `min_length` characters."""

        def to_finding(match: Column, secret: Column) -> Column:
            return F.struct(
                F.lit(self.version),
                match["start"],
                match["end"],
                match["end"] - F.length(secret),
            )

        pattern = F.lit(self.pattern)
        candidates = F.zip_with(
            find_matches(text, pattern),
            F.regexp_extract_all(text, pattern, self.group),
            to_finding,
        )
        valid_findings = F.filter(
            candidates.cast(_FINDINGS_SCHEMA),
            lambda finding: finding["end"] - finding["secret_start"] >= self.min_length,
        )
        return F.when(text.rlike(self.pattern), valid_findings).otherwise(F.array())


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY = r"(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+|\\++[nr/]|[A-Za-z0-9+/=\s])++"
_ASSIGNMENT = (
    r"""(?i)(?=[apst])(?:password|passwd|secret|token|api_?key)\\?["']? *+[:=] *+"""
)
_PLAIN_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_QUOTED_VALUE = rf"""(?!"{_PLAIN_VALUE_CHAR}*+"|'{_PLAIN_VALUE_CHAR}*+')(\\?["'])(?!\Q{REDACTION_PLACEHOLDER}\E\1)((?:(?!\1)(?:\\.|[^\r\n]))++)(?=\1)"""

# Assigned values that the base rule does not fully match, and well-known formats: PEM private keys (including
# headers and escapes), JSON Web Tokens, vendor-prefixed tokens, and passwords in URLs.
FORMAT_RULES = (
    Rule("quoted_value", _ASSIGNMENT + _QUOTED_VALUE, 2, 6),
    Rule(
        "bare_value",
        rf"""{_ASSIGNMENT}({_PLAIN_VALUE_CHAR}++[!@#$%^*~?]++[A-Za-z0-9][^\s"']*+)""",
        1,
        6,
    ),
    Rule(
        "private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "prefixed_token",
        r"(?=[gxs])(?:gh[opsur]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}",
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", 1),
)


@dataclass(frozen=True)
class SecretLedger:
    """A record of completed scans, stored as one Parquet directory per run under `folder`.

    Uncommitted runs are ignored, so after a crash the next run rescans those blobs. A null text is treated as
    the empty blob. Paths may be null, duplicated, or listed once per version.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None = None) -> SecretLedger:
        """Open the ledger in `folder`, or create a temporary one that lasts for the lifetime of the application."""
        return cls(spark, folder or new_temp_path(spark, "secret-ledger"))

    def entries(self) -> DataFrame:
        """Return one row per blob and run: `blob_id`, the versions of the `rules` applied, and their `findings`."""
        run_dirs = [
            files.join(self.folder, name)
            for name in files.list_dir(self.spark, self.folder)
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(
                run_dir
                for run_dir in run_dirs
                if files.is_committed(self.spark, run_dir)
            )
        )

    def scan(self, docs: DataFrame, path: str | Column = "doc_id") -> DataFrame:
        """Update the ledger with the texts in `docs` and return the findings for each row.

        Args:
            path: The column that identifies a row, for example a struct of repository, commit and file.

        Returns:
            `path`, `blob_id` in hexadecimal, and `findings`, an array of `start`, `kind`, `end` and `secret_start`.
            Offsets are in code points. Findings are sorted by start, with ties broken by rule order.
        """
        text = F.coalesce(docs["text"], F.lit(""))
        hashed_docs = docs.select(path, F.unhex(F.sha2(text, 256)), text).toDF(
            "path", "blob_id", "text"
        )
        manifest = materialize(hashed_docs.drop("text"), "blob-manifest")
        self._scan_unseen(hashed_docs.drop("path"), manifest)
        findings_by_blob = lookup(self._current_findings(), "secret-findings")
        return manifest.join(findings_by_blob, "blob_id", "left").select(
            "path",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all rows of `docs` with each secret replaced by a placeholder. Overlapping secrets are merged."""

        def to_edit(finding: Column) -> Column:
            start = finding["secret_start"].alias("start")
            end = finding["end"].alias("end")
            return F.struct(
                start, end, F.lit(REDACTION_PLACEHOLDER).alias("replacement")
            )

        flagged_docs = self.scan(docs, document_key(docs)).filter(
            F.size("findings") > 0
        )
        edits = flagged_docs.select(
            F.col("path").alias("key"),
            F.sort_array(F.transform("findings", to_edit)).alias("edits"),
        )
        return edit_documents(docs, edits.distinct())

    @property
    def _versions(self) -> Column:
        return F.array(*(F.lit(rule.version) for rule in self.rules))

    def _scan_unseen(self, texts: DataFrame, manifest: DataFrame) -> None:
        """Scan each blob once with the rule versions not yet applied to it, and append the results to the ledger."""
        applied_rules = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(self._versions, F.coalesce("seen", F.array()))
        blobs = (
            manifest.groupBy("blob_id")
            .agg(F.count("*").alias("n_paths"))
            .join(applied_rules, "blob_id", "left")
        )
        blobs = materialize(
            blobs.select("blob_id", "n_paths", pending_rules.alias("rules")), "blobs"
        )
        if blobs.filter(F.size("rules") > 0).isEmpty():
            return
        findings_per_rule = (
            F.when(
                F.array_contains("rules", rule.version), rule.findings(F.col("text"))
            ).otherwise(F.array())
            for rule in self.rules
        )
        entries = _select_texts_to_scan(texts, blobs).select(
            "blob_id", "rules", F.concat(*findings_per_rule).alias("findings")
        )
        entries.write.parquet(files.join(self.folder, f"run-{uuid.uuid4().hex}"))

    def _current_findings(self) -> DataFrame:
        """Return the active rules' findings per blob. Findings of old rule versions are skipped but stay in the ledger."""
        kinds = F.array(*(F.lit(rule.kind) for rule in self.rules))

        def with_kind(finding: Column) -> Column:
            start, end, secret_start = (
                finding[name].alias(name) for name in ("start", "end", "secret_start")
            )
            return F.struct(
                start, kinds[finding["order"] - 1].alias("kind"), end, secret_start
            )

        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "order", "end", "secret_start"))
        )
        return (
            self.entries()
            .select("blob_id", F.inline("findings"))
            .withColumn("order", F.array_position(self._versions, F.col("rule")))
            .filter("order > 0")
            .groupBy("blob_id")
            .agg(F.transform(sorted_findings, with_kind).alias("findings"))
        )


def _select_texts_to_scan(texts: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one row of `texts` for each blob with pending `rules`, along with those rules.

    Most blobs have a single path and the same pending rules: all rules on the first run, none on later runs, and
    the new version after a rule changes. Their texts are scanned without a shuffle. Only possible outliers are
    shuffled, and each task deduplicates its own rows first, so no blob becomes a hot key.
    """
    common_rules = (
        blobs.groupBy("rules")
        .count()
        .orderBy(F.desc("count"), "rules")
        .first()["rules"]
    )
    common_rules_col = F.lit(common_rules).cast("array<string>")
    needs_scan = F.size("rules") > 0
    blob_hash = F.xxhash64("blob_id")
    outlier_blobs = blobs.filter(
        (F.col("rules") != common_rules_col) | (needs_scan & (F.col("n_paths") > 1))
    )
    possible_outliers, regular_texts = separate(
        texts, blob_hash, outlier_blobs.select(blob_hash)
    )
    pending_texts = possible_outliers.dropDuplicates(["blob_id"]).join(
        blobs.filter(needs_scan).drop("n_paths"), "blob_id"
    )
    return (
        pending_texts.unionByName(regular_texts.withColumn("rules", common_rules_col))
        if common_rules
        else pending_texts
    )
