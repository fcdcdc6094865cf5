"""Vaccine code lookups. Codes are matched exactly, without trimming or normalization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.config import Product


def translate(column: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up `column` in a small `mapping`, returning null for null or unmapped values."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), column
    )


def is_vaccine(code_column: str, products: Sequence[Product]) -> Column:
    """Return whether `cvx_code`, `proc_code` or `ndc` matches one of the products. Supports predicate pushdown."""
    return F.col(code_column).isin(
        [getattr(product, code_column) for product in products]
    )


def product_of(code_column: str, products: Sequence[Product]) -> Column:
    """Map `cvx_code`, `proc_code` or `ndc` to its product name, or null if there is no match."""
    return translate(
        code_column,
        {getattr(product, code_column): product.name for product in products},
    )
