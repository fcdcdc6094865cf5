"""Diff two versions of a table with hash trees, shuffling only the rows in mismatched leaves.

Each row is hashed to a leaf. A node's digest is the count of its rows and the sum of a second hash of them.
Sums are independent of row order and partitioning but sensitive to duplicates. Digests are also additive: a parent
is the sum of its children, and a tree can be updated incrementally from the changed rows alone.

This is efficient while there are fewer differences than leaves. If there are many clustered differences, as in a
restated month or a miscoded batch, assign leaves by the columns they share instead. If there are many scattered
differences whose keys are mostly known, as after a merge, compare those keys directly and use trees for the rest.

The hashes are not cryptographic: they miss an accidental change in about 1 in 2 ** 63 leaves and are not tamper-proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cohortline.operators.merges import diff_row_counts, split_by_candidate_keys
from cohortline.session import run_concurrently
from cohortline.sources.scratch import materialize

# Each node has 16 children. The deepest tree has about a million leaves, so the leaf ids can always be broadcast.
_BITS_PER_LEVEL = 4
MAX_DEPTH = 5

# The hash is summed in three 21-bit parts so that 2 ** 42 rows can be aggregated without overflow.
_PART_BITS = 21
_SUM_COLUMNS = ("n_rows", "part_0", "part_1", "part_2")


@dataclass(frozen=True)
class DigestTree:
    """A table's hash tree, stored as non-empty `leaves` (a `node` id and its sums). Upper levels are rolled up from them."""

    leaves: DataFrame
    depth: int
    by: tuple[str, ...]
    dtypes: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, df: DataFrame, depth: int = 4, by: Sequence[str] = ()) -> DigestTree:
        """Build a table's tree in one scan, with each task shuffling at most 16 ** `depth` narrow rows.

        Rows with equal values in the `by` columns (default: all columns) share a leaf.
        """
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"the depth has to lie between 1 and {MAX_DEPTH}")
        hash_parts = (
            F.expr(f"shiftright(digest, {_PART_BITS * i}) & {2**_PART_BITS - 1}")
            for i in range(3)
        )
        hashed = df.select(
            _leaf_id(df, depth, by).alias("node"),
            _hash_columns(df, "digest").alias("digest"),
        )
        leaves = _sum_by_node(
            hashed.select("node", F.lit(1), *hash_parts).toDF("node", *_SUM_COLUMNS)
        )
        return cls(leaves, depth, tuple(by), tuple(df.dtypes))

    def stored(self) -> DigestTree:
        """Return a materialized copy of the tree, so later comparisons do not rescan the table."""
        return replace(self, leaves=materialize(self.leaves, "digests"))

    def level(self, level: int) -> DataFrame:
        """Return the non-empty nodes at `level`, where 0 is the root."""
        return _sum_by_node(
            self.leaves.withColumn(
                "node", F.shiftright("node", _BITS_PER_LEVEL * (self.depth - level))
            )
        )

    def root(self) -> tuple[int, str]:
        """Return the row count and the table digest, which is independent of the tree depth."""
        _, n_rows, *hash_parts = self.level(0).first() or [0] * (1 + len(_SUM_COLUMNS))
        return (
            n_rows,
            f"{sum(part << _PART_BITS * i for i, part in enumerate(hash_parts)) % 2**64:016x}",
        )

    def __add__(self, other: DigestTree) -> DigestTree:
        """Return the tree for the union of both tables, including duplicates."""
        if (self.depth, self.by, self.dtypes) != (other.depth, other.by, other.dtypes):
            raise ValueError(
                "only trees of one depth over the same columns and types can be combined"
            )
        return replace(self, leaves=_sum_by_node(self.leaves.union(other.leaves)))

    def __sub__(self, other: DigestTree) -> DigestTree:
        """Subtract the other tree's rows. For any two tables, the remaining leaves are those where they differ."""
        return self + replace(
            other,
            leaves=other.leaves.withColumns(
                {name: -F.col(name) for name in _SUM_COLUMNS}
            ),
        )

    def rows_below(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows in this tree's non-empty leaves, using a broadcast semi join to avoid a shuffle."""
        leaves = F.broadcast(self.leaves.select("node"))
        return df.join(
            leaves, _leaf_id(df, self.depth, self.by) == leaves["node"], "left_semi"
        )


def find_differing_rows(
    before: DataFrame, after: DataFrame, trees: Sequence[DigestTree] = ()
) -> DataFrame:
    """Return the same result as `diff_row_counts`, comparing only mismatched leaves. Column types must match.

    Each table is scanned to build its tree, unless both `trees` are given, and again only if the trees differ.
    """
    after = after.select([f"`{name}`" for name in before.columns])
    before_tree, after_tree = trees or map(DigestTree.of, (before, after))
    diff_tree = (after_tree - before_tree).stored()
    if diff_tree.leaves.isEmpty():
        return diff_row_counts(before.limit(0), after.limit(0))
    return diff_row_counts(diff_tree.rows_below(before), diff_tree.rows_below(after))


def diff_with_candidate_keys(
    before: DataFrame, after: DataFrame, candidate_keys: DataFrame
) -> DataFrame:
    """Return the same result as `find_differing_rows`, optimized for differences that are mostly at `candidate_keys`.

    Many scattered changes would make every leaf mismatch, so rows with those keys are compared directly. Trees are
    built over the remaining rows and still detect any difference there. `candidate_keys` is read several times.
    """
    (old_candidates, old_rest), (new_candidates, new_rest) = (
        split_by_candidate_keys(df, candidate_keys) for df in (before, after)
    )
    return diff_row_counts(old_candidates, new_candidates).union(
        find_differing_rows(old_rest, new_rest)
    )


def compare_tables(before: DataFrame, after: DataFrame) -> dict[str, int | str]:
    """Return each version's row count and digest, and the number of rows removed and added, including duplicates."""
    trees = run_concurrently(
        before.sparkSession, DigestTree.of(before).stored, DigestTree.of(after).stored
    )
    before_root, after_root = (tree.root() for tree in trees)
    n_removed = n_added = 0
    if before_root != after_root:
        delta_exprs = (
            "sum(greatest(n_before - n_after, 0))",
            "sum(greatest(n_after - n_before, 0))",
        )
        n_removed, n_added = (
            find_differing_rows(before, after, trees).selectExpr(*delta_exprs).first()
        )
    metric_names = (
        "n_before",
        "digest_before",
        "n_after",
        "digest_after",
        "n_lost",
        "n_gained",
    )
    return dict(zip(metric_names, (*before_root, *after_root, n_removed, n_added)))


def _hash_columns(df: DataFrame, salt: str, columns: Sequence[str] = ()) -> Column:
    """Hash `columns` (default: all). Spark's hash skips nulls, so add a null flag per column, or JSON for nested types."""
    hash_inputs = [F.lit(salt)]
    for name in columns or df.columns:
        column = df[f"`{name}`"]
        is_nested = not isinstance(df.schema[name].dataType, AtomicType)
        hash_inputs += [
            column,
            F.to_json(F.array(column)) if is_nested else column.isNull(),
        ]
    return F.xxhash64(*hash_inputs)


def _leaf_id(df: DataFrame, depth: int, by: Sequence[str]) -> Column:
    return F.shiftrightunsigned(
        _hash_columns(df, "leaf", by), 64 - _BITS_PER_LEVEL * depth
    )


def _sum_by_node(nodes: DataFrame) -> DataFrame:
    sums = nodes.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in _SUM_COLUMNS))
