"""Tests for PII pseudonymisation. All names, addresses and numbers are synthetic."""

import hmac
import ipaddress
import random
import re
import string
import unicodedata
from itertools import islice, product, takewhile

import pytest
from pyspark.sql import functions as F

from cohortline.llm.entities import GIVEN_NAMES, find_entities
from cohortline.llm.surrogates import assign_surrogates, keyed_digest, pseudonymise
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
)
from tests.support import get_query_plan

KEY = b"made up"


def pseudonymize_texts(spark, *texts, key=KEY):
    result = pseudonymise(make_corpus_df(spark, list(enumerate(texts))), key)
    return [text for _, text in sorted(count_rows(result, "doc_id", "text"))]


def shape_of(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def passes_luhn(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def test_find_entities_detects_pii_without_false_positives(spark):
    text = """ñu.12@mail3.example.com### +1 (790) 555-2115 136.7.148.71. +44 20 7946 0958, 078-05-1120
        4111 1111 1111 1111 but not 4111111111111112, 1.2.3.4.5, 999.1.1.1, a4111111111111111f, 2019-03-04 or Paul.
        Emma Emma. Dr. Anna K. O'Neil-Smith met ANNA"""
    assert [
        row[1:]
        for row in sorted(
            count_rows(
                find_entities(make_corpus_df(spark, [(1, text)])),
                "start",
                "kind",
                "entity",
            )
        )
    ] == [
        ("email", "ñu.12@mail3.example.com"),
        ("phone", "7905552115"),
        ("ip_address", "136.7.148.71"),
        ("phone", "2079460958"),
        ("social_security", "078051120"),
        ("card", "4111111111111111"),
        ("given_name", "anna"),
        ("surname", "o'neil-smith"),
        ("given_name", "anna"),
    ]


def test_preserves_format_and_coreference(spark):
    texts = [
        "+1 (790) 555-2115",
        "790.555.2115",
        "4111-1111-1111-1111",
        "4111111111111111",
        "378282246310005",
    ]
    texts += [
        "Jo.Doe7@corp.example.org",
        "JO.DOE7@CORP.EXAMPLE.ORG",
        "al@corp.example.org",
    ]
    texts += ["10.0.255.7", "078-05-1120"]
    outputs = pseudonymize_texts(spark, *texts)
    (
        phone,
        dotted_phone,
        dashed_card,
        card,
        short_card,
        email,
        uppercase_email,
        same_domain_email,
        address,
        _,
    ) = outputs
    assert not set(outputs) & set(texts) and list(map(shape_of, outputs)) == list(
        map(shape_of, texts)
    )
    assert phone.startswith("+1 ") and re.findall(r"\d+", phone)[
        1:
    ] == dotted_phone.split(".")
    assert dashed_card.replace("-", "") == card and card[0] + short_card[0] == "43"
    assert passes_luhn(card) and passes_luhn(short_card)
    assert (
        email.upper() == uppercase_email
        and email.split("@")[1] == same_domain_email.split("@")[1] != "corp.example.org"
    )
    assert ipaddress.ip_address(address).version == 4


def test_names_preserve_gender_script_and_coreference(spark):
    english, title_and_surname, russian, greek = pseudonymize_texts(
        spark,
        "Mary Miller and John Miller : Mrs. Miller , MILLER , Mary",
        "Mr Miller",
        "Иван Петров и Ольга Петрова",
        "Νίκος Παπαδόπουλος",
    )
    female_name, surname, _, male_name, *rest = english.split()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        rest == [surname, ":", "Mrs.", surname, ",", surname.upper(), ",", female_name]
        and title_and_surname == f"Mr {surname}"
    )
    assert (
        not {female_name, male_name, surname} & {"Mary", "John", "Miller"}
        and shape_of(surname) == "Aaaaaa"
    )
    ru_male_name, ru_male_surname, _, ru_female_name, ru_female_surname = (
        russian.split()
    )
    assert (
        ru_male_name in GIVEN_NAMES["Cyrillic", "male"]
        and ru_female_name in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", ru_male_surname)
        and ru_female_surname == f"{ru_male_surname}а" != "Петрова"
    )
    assert greek.split()[0] in GIVEN_NAMES["Greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]+ος", greek.split()[1]
    )


def test_surrogates_are_unique_when_format_space_is_exhausted(spark):
    surnames = [("surname", a + b) for a in string.ascii_lowercase for b in "aeiou"]
    addresses = [("ip_address", ".".join(str(n))) for n in range(1000, 7000)]
    assigned = assign_surrogates(
        spark.createDataFrame(2 * (surnames + addresses), ["kind", "entity"]), KEY
    ).collect()
    surrogates = {row.surrogate for row in assigned}
    assert sorted(row[:2] for row in assigned) == sorted(surnames + addresses)
    assert len(surrogates) == len(assigned) and not surrogates & {
        row.entity for row in assigned
    }
    assert all(
        ipaddress.ip_address(row.surrogate)
        for row in assigned
        if row.kind == "ip_address"
    )


def test_surrogates_are_deterministic_per_key(spark):
    text = "write to someone@example.org"
    assert (
        pseudonymize_texts(spark, text)[0]
        == pseudonymize_texts(spark, text, "10.1.2.3")[0]
        != pseudonymize_texts(spark, text, key=b"other")[0]
    )
    assert (
        pseudonymize_texts(spark, text, key=None)
        == pseudonymize_texts(spark, text, key=None)
        != [text]
    )


@pytest.mark.parametrize("key", [b"", KEY, KEY * 20])
def test_keyed_digest_matches_hmac_sha256(spark, key):
    digest = spark.range(1).select(keyed_digest(key, F.lit("é"), F.lit(1))).first()[0]
    assert digest == hmac.digest(key, "é:1".encode(), "sha256").hex()


def test_edge_case_documents(spark, either_join):
    clean_documents = [
        *make_edge_case_documents(),
        (1, "a" * 300_000),
        (2, "1" * 300_000),
    ]
    mention = "😀 10.20.30.40 "
    documents = [
        *clean_documents,
        (None, mention),
        (907, mention),
        (907, mention),
        (3, mention * 20_000),
    ]
    docs = make_corpus_df(spark, documents)
    result = pseudonymise(docs, KEY)
    rows = count_rows(result, "doc_id", "text")
    (replacement,) = {
        text[: len(mention)] for _, text in rows - count_rows(clean_documents)
    }
    assert replacement != mention and rows == count_rows(
        (doc_id, text and text.replace(mention, replacement))
        for doc_id, text in documents
    )
    assert_extra_columns_preserved(result, docs)


def test_empty_input(spark):
    assert pseudonymise(make_corpus_df(spark, [])).count() == 0


def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, written_plans):
    result = pseudonymise(make_corpus_df(spark, [(1, "Mr Miller")]))
    assert written_plans and not re.search(
        "Python|Arrow|NestedLoop", "".join([*written_plans, get_query_plan(result)])
    )


def get_unicode_scripts(text):
    return {
        unicodedata.name(character).split()[0]
        for character in text
        if character.isalpha()
    }


def test_replaces_full_names_preserving_script_and_gender(spark):
    female, male = (
        "|".join(GIVEN_NAMES["Latin", gender]) for gender in ("female", "male")
    )
    cases = {
        "Mrs. Aisha Khan met Mr. Kevin Brown.": rf"Mrs\. ({female}) (\w{{4}}) met Mr\. ({male}) (\w{{5}})\.",
        "John Fitzgerald Kennedy spoke. Kennedy left.": rf"({male}) (\w+) (\w+) spoke\. \3 left\.",
        "Mr. Արամ Պետրոսյան": rf"Mr\. ({'|'.join(GIVEN_NAMES['Armenian', 'male'])}) (\w{{9}})",
        "Dr. Will Smith said. Will you go? Ask Will a lot.": r"Dr\. (\w+) (\w+) said\. Will you go\? Ask \1 a lot\.",
        "JOHN SMITH AND THE REST": rf"({male.upper()}) ([A-Z]{{5}}) AND THE REST",
        "Maria van der Berg": rf"({female}) van der (\w{{4}})",
        "John  Smith, John\n Smith\n\nRegards": rf"({male})  (\w+), \1\n \2\n\nRegards",
        "Dr. 王小明: 我是王小明吗": r"Dr\. (\w{3}): 我是\1吗",
        "Dr. أحمد منصور, Dr. გიორგი": r"Dr\. (\w{4}) (\w{5}), Dr\. (\w{6})",
    }
    for (original, pattern), output in zip(
        cases.items(), pseudonymize_texts(spark, *cases)
    ):
        match = re.fullmatch(pattern, output)
        assert match and get_unicode_scripts(output) == get_unicode_scripts(
            original
        ), output
        assert not set(match.groups()) & set(re.findall(r"\w+", original))


def test_ipv6_and_iban_surrogates_are_valid(spark):
    texts = [
        "2001:db8::8a2e:370:7334",
        "FE80::1",
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432 BIC",
    ]
    address, link_local, spaced_iban, compact_iban, *unchanged = outputs = (
        pseudonymize_texts(spark, *texts, "GB83WEST12345698765432", "face::add")
    )
    assert (
        ipaddress.ip_address(address).version == 6
        and ipaddress.ip_address(link_local).is_link_local
    )
    assert not set(outputs) & set(texts) and unchanged == [
        "GB83WEST12345698765432",
        "face::add",
    ]
    iban = spaced_iban.replace(" ", "")
    assert (
        compact_iban == f"{iban} BIC"
        and shape_of(spaced_iban) == shape_of(texts[2])
        and iban.startswith("GB")
    )
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_table_larger_than_builtin_lists_gets_unique_surrogates(spark):
    names = [f"Zel{a}{b}" for a, b in product("bcdfghklmn", "eiuyrstwxz")]
    name_df = spark.createDataFrame(
        [(name, "female") for name in names], ["name", "gender"]
    )
    docs = make_corpus_df(
        spark, [(n, f"{name} Okafor") for n, name in enumerate(names)]
    )
    given_names, surnames = zip(
        *(
            row.text.split()
            for row in pseudonymise(docs, KEY, name_table=name_df).collect()
        )
    )
    assert (
        len(set(given_names) - set(names)) == 100
        and len(set(surnames) - {"Okafor"}) == 1
    )
    assert all(
        name in GIVEN_NAMES["Latin", "female"] or name.endswith("a")
        for name in given_names
    )


def brute_force_name_parts(words):
    """Return the lowercased name parts found by scanning a list of words sequentially."""
    parts, titles = set(), ("Mr.", "Frau")
    for i, word in enumerate(words):
        candidates = takewhile(
            lambda w: w in ("von", "K.")
            or (w[0].isupper() and w not in (*titles, "The")),
            words[i + 1 :],
        )
        following = [
            candidate.lower()
            for candidate in candidates
            if candidate not in ("von", "K.")
        ][:7]
        if word in titles:
            parts.update(following)
        elif word.lower() in ("anna", "иван") and set(following) - {word.lower()}:
            parts.update([word.lower(), *following])
    return parts


def test_name_replacement_matches_brute_force_on_random_texts(spark, either_join):
    rng = random.Random(1)
    vocabulary = "Mr. Frau Anna ANNA Иван Okafor OKAFOR Lindqvist Орлов O'Hara von K. The".split() + 4 * [
        "met",
        ",",
    ]
    texts = [
        rng.choices([*vocabulary, "okafor"], k=rng.randint(1, 12)) for _ in range(500)
    ]
    pairs = set()
    for words, output in zip(texts, pseudonymize_texts(spark, *map(" ".join, texts))):
        parts = brute_force_name_parts(words)
        changed = [
            (old.lower(), new.lower())
            for old, new in zip(words, output.split(), strict=True)
            if old != new
        ]
        assert [old for old, _ in changed] == [
            w.lower() for w in words if w[0].isupper() and w.lower() in parts
        ], words
        pairs.update(changed)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values())) == 6


def test_find_entities_scales_to_60k_names_in_one_document(spark):
    surnames = [
        "Q" + "".join(letters)
        for letters in islice(product("bcdfghklmnprstvz", repeat=4), 60_000)
    ]
    entities_df = find_entities(
        make_corpus_df(
            spark, [(1, "; ".join(f"Mr. {name}, see {name}" for name in surnames))]
        )
    )
    assert count_rows(entities_df, "value") == count_rows(
        (name,) for name in 2 * surnames
    )
