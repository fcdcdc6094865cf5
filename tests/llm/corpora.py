"""Small test corpora. All texts, people, numbers and credentials are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key edits words marks mark seed window start end kind entity value path blob_id rules findings lot count
    score predicted found row word fingerprint first root label statistics token_ids decoded n_hit host""".split()

SYLLABLES = {
    "en": "th er ing an wh sh ly ed ou the".split(),
    "de": "sch ung ä ö tz pf keit ein ich ß".split(),
    "ru": "ст но ка ов пр ый ли же ть ша".split(),
    "fi": "kk ää ssa lla ja uu nen tt yy va".split(),
    "ja": "の に は を た が で て と し".split(),
    "es": "ción ñ rr ado que ez ll os ía mente".split(),
}

_KEY_LINES = [
    "-----BEGIN RSA PRIVATE KEY-----",
    "Proc-Type: 4,ENCRYPTED",
    "DEK-Info: AES-128-CBC,0A1B",
    "",
    "bWFkZQ==",
]
_FULL_KEY_LINES = [*_KEY_LINES, "-----END RSA PRIVATE KEY-----"]

# Secrets containing non-alphanumeric characters, mapped to the expected redacted output.
EDGE_CASE_SECRETS = {
    "\n".join(_FULL_KEY_LINES) + " stays": "[REDACTED] stays",
    '{"key": "' + "\\n".join(_FULL_KEY_LINES) + '\\n"}': '{"key": "[REDACTED]\\n"}',
    '"' + "\\r\\n".join(_KEY_LINES) + '" stays': '"[REDACTED]" stays',
    'password = "madeup2!@#Xq9zzTail" stays': 'password = "[REDACTED]" stays',
    "secret: 'a \\' \"b\" c', stays": "secret: '[REDACTED]', stays",
    '{\\"token\\": \\"made up\\"}': '{\\"token\\": \\"[REDACTED]\\"}',
    "passwd=m!@#Xq9,Tail stays": "passwd=[REDACTED] stays",
}


def make_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def make_edge_case_documents(long_doc_words: int = 60_000) -> list[Document]:
    """Return documents with nulls, empty and blank text, duplicate rows and ids, unusual Unicode and very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "One"),
        (904, "İstanbul ÉCOLE \u212a ΟΔΟΣ 😀\u00a0x\u2003y\x1cz \x00 '' \ufeff"),
        (None, make_text(905)),
        (None, None),
        (906, make_text(906)),
        (906, make_text(906)),
        (907, make_text(907)),
        (907, make_text(908)),
        (-909, make_text(909, long_doc_words)),
    ]


def make_corpus_df(
    spark: SparkSession, documents: Sequence[Document], **columns: Sequence
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns that collide with internal column names."""
    ids, texts = zip(*documents) if documents else ((), ())
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(table | columns))


def make_edge_case_vectors() -> list[tuple[int | None, list | None]]:
    """Return invalid, zero, empty, huge and duplicate vectors, with ties, duplicate ids and mixed dimensions."""
    invalid = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    two_dim = [
        [0.0, 0.0],
        [-0.0, 0.001],
        [1.0, 0.0],
        [1.0, 0.0],
        [0.875, 2.0],
        [-1.0, -0.001],
        [0.8125, -3.0],
    ]
    huge = [
        [2.0**20, 1.0],
        [2.0**20, 1.5],
        [2.0**40, -1.0],
        [2.0**100, 2.0**100],
        [-(2.0**100), 0.5],
    ]
    mixed_dim = [
        [],
        [],
        [],
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [3.0, 2.0, 1.0],
        [0.5] * 3000,
        [0.5] * 3000,
        [0.4375] * 3000,
    ]
    return [
        *enumerate([*invalid, *two_dim, *huge, *mixed_dim], -8),
        (None, [1.0, 0.0]),
        (-2, [1.0, 0.0]),
        (0, [9.0, 9.0]),
    ]


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector[, label]) rows, with extra columns that collide with internal column names."""
    fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    for name in (
        "vector",
        "dimensions",
        "length",
        "bucket",
        "query_id",
        "score",
        "rank",
        "positives",
        "smallest",
    ):
        table = table.append_column(name, table["vec_id"])
    return spark.createDataFrame(table)


def count_rows(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(
        map(
            tuple,
            (
                rows.select(*columns or "*").collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def assert_extra_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert set(count_rows(result_df, *CONFLICTING_COLUMNS)) <= {
        tuple(CONFLICTING_COLUMNS)
    }
