import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.brute_force import library_encoding
from tests.llm.corpora import (
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
    make_text,
)

EDGE_CASE_TEXT = st.text(
    st.sampled_from(list("aab e'sltS0 1\n\t\r.=-éß日😀\x1c\x85\u00a0\u2003")),
    max_size=120,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@settings(max_examples=400, deadline=None, database=None)
@given(text=EDGE_CASE_TEXT | st.text(max_size=60))
def test_token_ids_match_tiktoken_and_round_trip(tokenizer, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == library_encoding().encode_ordinary(text)
    assert tokenizer.decode(pa.array(ids)) == text.encode()


def test_code_point_splitting_matches_tiktoken(tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert tokenizer.encode(text).tolist() == library_encoding().encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_join_at_any_split_point_matches_full_encoding_with_random_ranks(seed):
    """Random merge ranks make changes at the split point propagate far from it."""
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    bpe = Tokenizer(ranks)
    reference = tiktoken.Encoding(
        "", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for content in (bytes(rng.choices(b"aab", k=70)), b"a" * 71, b"ab" * 35):
        expected = tuple(reference.encode_ordinary(content.decode()))
        assert {
            bpe.join(bpe.reduce(content[:i]), bpe.reduce(content[i:]))
            for i in range(72)
        } == {expected}


def test_long_texts_match_tiktoken(tokenizer):
    rng = random.Random(0)
    mixed_text = "".join(
        rng.choices(["  ", " ", "\n", "\n\n", "it", "'s", "'", "1", "é", "!"], k=80_000)
    )
    for text in (
        mixed_text,
        "x" + "a" * 100_001,
        " " * 40_001 + "x",
        "=" * 50_003,
        make_text(1, 8000).replace(" ", ""),
    ):
        assert tokenizer.encode(text).tolist() == library_encoding().encode_ordinary(
            text
        )


def test_loads_custom_vocabulary_from_uri(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    text = " ".join(make_text(1, 50, lang) for lang in ("ru", "ja", "de"))
    custom_tokenizer = Tokenizer.load(
        spark, f"file://{os.environ['TOKENIZER_DIR']}/{name}"
    )
    assert library_encoding(name)._pat_str == SPLIT_PATTERN
    assert custom_tokenizer.encode(text).tolist() == library_encoding(
        name
    ).encode_ordinary(text)


def test_edge_case_documents_round_trip(spark, tokenizer, small_batches):
    documents = [*make_edge_case_documents(400_000), (1, "<|endoftext|>")]
    encoded_df = encode_documents(
        make_corpus_df(spark, documents).coalesce(1), tokenizer
    )
    assert count_rows((n, *ids) for n, ids in encoded_df.collect()) == count_rows(
        (n, *library_encoding().encode_ordinary(text or "")) for n, text in documents
    )
    assert count_rows(decode_documents(encoded_df, tokenizer)) == count_rows(
        (n, (text or "").encode()) for n, text in documents
    )


def test_handles_null_and_unknown_token_ids_and_empty_input(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 10**6])], "doc_id long, token_ids array<int>"
    )
    assert count_rows(decode_documents(encoded_df, tokenizer)) == count_rows(
        [(1, b""), (2, "a\ufffd\ufffd\ufffd".encode())]
    )
    assert (
        encode_documents(make_corpus_df(spark, []), tokenizer, decode=True).count() == 0
    )
