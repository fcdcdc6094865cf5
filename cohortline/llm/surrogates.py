"""Replacing personal data with keyed look-alikes, with built-in functions only.

Every distinct entity of the corpus gets one surrogate, drawn with an HMAC of the entity, so mentions that
belonged together still do. Draws are checked against each other and against the real entities of the whole
corpus, and the losers draw again, so entities that differed still differ.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.codes import translate
from cohortline.functions.reshape import union_by_name
from cohortline.llm.entities import (
    COUNTRY_CODE_PATTERN,
    GIVEN_NAMES,
    GivenNames,
    iban_remainder,
    unanimous_gender,
    find_entities,
    luhn_remainder,
)
from cohortline.llm.joins import edit_documents, lookup
from cohortline.llm.spans import bind
from cohortline.sources.scratch import materialize

_CANDIDATES_PER_ATTEMPT = 4
_FORMAT_PRESERVING_ATTEMPTS = 3
# A word is one entity whether it serves as a given name or as a surname.
_KIND_FAMILY_EXPR = "if(kind = 'given_name', 'surname', kind) AS family"

# A character is replaced from the alphabet of the first class that it falls in: digits, then the vowels and
# consonants of some scripts, and characters common in Chinese and Korean names. A letter of any other script is
# replaced by one of its neighbours in Unicode. Anything else is punctuation and stays.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öù-ü]", "áéèíóöúü"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկհմնպսվտր"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    (r"\p{IsHan}", "王李张刘陈杨赵黄周吴林高文华金江云安方元"),
    (r"\p{IsHangul}", "김이박최정강조윤장임한서진민수현지영"),
)

# The last letter that marks the gender of a given name which has to be made up.
_GIVEN_NAME_SUFFIXES = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Cyrillic", "female"): "а",
    ("Cyrillic", "male"): "н",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ς",
    ("Armenian", "female"): "ե",
    ("Armenian", "male"): "ն",
}

# Endings that mark the gender of Russian, Greek, Polish and Czech surnames, and of their transliterations.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:[ое]ва?|ина?|ский|ская|ος|ου|ης|ας|ová|[oe]va?|sk[ia])$"
)


def pseudonymise(
    docs: DataFrame,
    key: bytes | None = None,
    given_names: GivenNames = GIVEN_NAMES,
    log_as: str | None = None,
    name_table: DataFrame | None = None,
) -> DataFrame:
    """All rows of `docs`, with each mention of personal data replaced. Other texts, null ones too, stay as they are.

    A replacement has the kind, script, capitals and punctuation of its mention, and a name keeps its gender.
    See `find_entities` for what is found and for `name_table`, and `assign_surrogates` for the `key`. With `log_as`,
    a column of that name lists each mention's `start` and `end` in the old text, its `replacement` and its `kind`.
    """
    mentions = materialize(find_entities(docs, given_names, name_table), "mentions")
    assigned = assign_surrogates(mentions, key, given_names)
    surrogates = lookup(
        assigned.selectExpr(_KIND_FAMILY_EXPR, "entity", "surrogate"), "surrogates"
    )
    edit = F.struct(
        "start",
        "end",
        _match_original_format(F.col("value"), F.col("surrogate")).alias("replacement"),
        "kind",
    )
    edits = (
        mentions.selectExpr("*", _KIND_FAMILY_EXPR)
        .join(surrogates, ["family", "entity"])
        .select("key", edit.alias("edit"))
    )
    return edit_documents(
        docs,
        edits.groupBy("key").agg(F.sort_array(F.collect_set("edit")).alias("edits")),
        log_as,
    )


def assign_surrogates(
    entities: DataFrame, key: bytes | None = None, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """A `surrogate` for each distinct `kind` and `entity`. No two are equal, and none equals its entity.

    Listed given names trade places within their list. Every other surrogate is also none of the real entities;
    where two entities draw the same, the smaller keeps it. An entity whose format has run out of free values gets
    a longer one. An unlisted given name whose rows agree on a `gender` draws a free name from the list of its
    script and gender, and failing that a made-up one with an ending of that gender. A word that is both a given
    name and a surname gets one row, of its more frequent kind.

    Args:
        key: The secret that surrogates are drawn with. Under one key, an entity gets the same surrogate in any
            corpus, unless it collides there. Without a key, one is derived from all the entities: the same
            input gives the same output, and only someone who can guess all of them can repeat the draws.
    """
    gendered = (
        entities
        if "gender" in entities.columns
        else entities.selectExpr("*", "string(NULL) AS gender")
    )
    usual_kind = F.expr(
        "if(2 * count_if(kind = 'given_name') > count(*), 'given_name', family) AS kind"
    )
    real = (
        gendered.selectExpr("*", _KIND_FAMILY_EXPR)
        .groupBy("family", "entity")
        .agg(usual_kind, unanimous_gender())
    )
    real = materialize(real.select("kind", "entity", "gender"), "entities")
    key = _derive_key(real) if key is None else key
    partners = _permute_given_names(given_names, key)
    is_given = F.col("kind") == "given_name"
    is_listed = is_given & F.col("entity").isin(list(partners))
    assigned = [
        real.filter(is_listed).withColumn("surrogate", translate("entity", partners))
    ]
    waiting = real.filter(~is_listed)
    for attempt in count():
        taken = union_by_name(
            [
                real.select(F.col("entity").alias("surrogate")),
                *(a.select("surrogate") for a in assigned),
            ]
        )
        won = (
            _generate_candidates(waiting, key, attempt, given_names)
            .filter(is_given | ~F.col("surrogate").isin(list(partners)))
            .join(taken, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct("draw", "kind", "entity")).alias("winner"))
            .groupBy("winner.kind", "winner.entity")
            .agg(F.min_by("surrogate", "winner.draw").alias("surrogate"))
        )
        outcome = materialize(waiting.join(won, ["kind", "entity"], "left"), "draws")
        assigned.append(outcome.filter("surrogate IS NOT NULL"))
        waiting = outcome.filter("surrogate IS NULL").drop("surrogate")
        if waiting.isEmpty():
            return union_by_name(assigned).drop("gender")


def _derive_key(real: DataFrame) -> bytes:
    digest = F.sha2(F.concat_ws(":", "kind", "entity"), 256)
    parts = (
        F.bit_xor(F.conv(F.substring(digest, at, 15), 16, 10).cast("long"))
        for at in (1, 16, 31, 46)
    )
    return repr(tuple(real.agg(*parts).first())).encode()


def _permute_given_names(given_names: GivenNames, key: bytes) -> dict[str, str]:
    """Each name's successor in a keyed order of its list."""
    partners = {}
    for pool in given_names.values():
        order = sorted(
            {name.lower() for name in pool},
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        if len(order) < 2 or partners.keys() & order:
            raise ValueError(
                "every list needs at least two names, and no name may be in two lists"
            )
        partners.update(zip(order, [*order[1:], order[0]]))
    return partners


def keyed_digest(key: bytes, *parts: Column) -> Column:
    """HMAC-SHA-256 of the parts joined by colons, in hexadecimal."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    message = F.concat_ws(":", *parts).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _generate_candidates(
    waiting: DataFrame, key: bytes, attempt: int, given_names: GivenNames
) -> DataFrame:
    """Several candidates for each entity, numbered in the order of preference."""
    kind, entity = F.col("kind"), F.col("entity")
    extra = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    kept = (
        F.when(kind == "email", "@.*")
        .when(kind == "surname", _GENDERED_SUFFIX_PATTERN)
        .otherwise("$")
    )
    filler = (
        F.when(kind == "email", "an")
        .when(kind.endswith("name"), F.left(entity, F.lit(2)))
        .otherwise("0")
    )
    padding = F.repeat(filler, extra)
    stem, ending = F.col("stem"), F.col("ending")
    # A domain is drawn from itself alone, so that colleagues keep a common one.
    domain = F.concat(
        _scramble_characters(
            F.regexp_extract(ending, r"^(.*\.)", 1), keyed_digest(key, ending)
        ),
        F.substring_index(ending, ".", -1),
    )

    def given_name(drawn: Column, digest: Column) -> Column:
        ending = _select_by_script_and_gender(_GIVEN_NAME_SUFFIXES)
        made_up = F.coalesce(F.overlay(drawn, ending, F.length(stem)), drawn)
        pool = F.split(
            _select_by_script_and_gender(
                {of: ",".join(pool).lower() for of, pool in given_names.items()}
            ),
            ",",
        )
        return (
            made_up
            if attempt
            else F.coalesce(
                F.get(pool, _int_from_digest(digest, "name", 0, F.size(pool) - 1)),
                made_up,
            )
        )

    def candidate(digest: Column) -> Column:
        return bind(
            _scramble_characters(stem, digest), lambda drawn: in_format(drawn, digest)
        )

    def in_format(drawn: Column, digest: Column) -> Column:
        return (
            F.when(kind == "given_name", given_name(drawn, digest))
            .when(
                kind == "bank_account",
                _add_iban_check_digits(
                    F.left(entity, F.lit(2)), F.substr(drawn, F.lit(5))
                ),
            )
            .when(
                (kind == "ip_address") & entity.contains(":"),
                _generate_ipv6_address(entity, digest, any_width=extra > 0),
            )
            .when(
                kind == "ip_address",
                _generate_ipv4_address(entity, digest, any_width=extra > 0),
            )
            .when(
                kind == "card",
                _append_luhn_digit(
                    F.concat(F.left(entity, F.lit(1)), F.substr(drawn, F.lit(3)))
                ),
            )
            .when(
                kind == "social_security",
                F.overlay(
                    drawn, _int_from_digest(digest, "area", 1, 5).cast("string"), 1
                ),
            )
            .when(
                kind == "phone", F.overlay(drawn, _first_phone_digit(entity, digest), 1)
            )
            .otherwise(
                F.concat(drawn, F.when(kind == "email", domain).otherwise(ending))
            )
        )

    def numbered(draw: Column) -> Column:
        return F.struct(
            draw.alias("draw"),
            bind(keyed_digest(key, kind, stem, draw), candidate).alias("surrogate"),
        )

    draws = F.sequence(
        F.lit(attempt * _CANDIDATES_PER_ATTEMPT + 1),
        F.lit((attempt + 1) * _CANDIDATES_PER_ATTEMPT),
    )
    return (
        waiting.withColumn(
            "ending", F.coalesce(F.regexp_substr(entity, kept), F.lit(""))
        )
        .withColumn(
            "stem",
            F.concat(F.left(entity, F.length(entity) - F.length(ending)), padding),
        )
        .select("kind", "entity", F.inline(F.transform(draws, numbered)))
    )


def _int_from_digest(
    digest: Column, place: Column | str, low: Column | int, high: Column | int
) -> Column:
    """A number from `low` to `high`, independent for each `place`."""
    return (F.pmod(F.xxhash64(digest, F.lit(place)), F.lit(high - low + 1)) + low).cast(
        "int"
    )


def _scramble_characters(value: Column, digest: Column) -> Column:
    def replace(character: Column, at: Column, drawn: Column) -> Column:
        fitting = (
            F.when(character.rlike(members), letters) for members, letters in _ALPHABETS
        )
        alphabet = F.coalesce(
            *fitting,
            F.when(
                character.rlike(r"[\p{Ll}\p{Lo}]"), _letters_in_unicode_row(character)
            ),
            character,
        )
        return bind(
            alphabet,
            lambda letters: F.substr(
                letters, _int_from_digest(drawn, at, 1, F.length(letters)), F.lit(1)
            ),
        )

    characters = F.array_remove(F.split(value, ""), "")
    return bind(
        digest,
        lambda drawn: F.array_join(
            F.transform(characters, lambda c, at: replace(c, at, drawn)), ""
        ),
    )


def _letters_in_unicode_row(character: Column) -> Column:
    """The small or caseless letters in the same row of 16 code points. No Unicode block begins within a row."""
    row = F.transform(
        F.lit(list(range(16))),
        lambda n: F.lpad(F.hex(F.ascii(character).bitwiseAND(-16) + n), 8, "0"),
    )
    return F.regexp_replace(
        F.decode(F.unhex(F.array_join(row, "")), "UTF-32"), r"[^\p{Ll}\p{Lo}]", ""
    )


def _select_by_script_and_gender(choices: Mapping[tuple[str, str], str]) -> Column:
    fitting = (
        F.when(
            (F.col("gender") == gender) & F.col("entity").rlike(rf"^\p{{Is{script}}}"),
            choice,
        )
        for (script, gender), choice in choices.items()
    )
    return F.coalesce(*fitting, F.lit(None))


def _add_iban_check_digits(country: Column, account: Column) -> Column:
    check = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), account)


def _append_luhn_digit(digits: Column) -> Column:
    return bind(
        digits,
        lambda body: F.concat(
            body, F.pmod(-luhn_remainder(F.concat(body, F.lit("0"))), F.lit(10))
        ),
    )


def _first_phone_digit(entity: Column, digest: Column) -> Column:
    """A trunk prefix stays; no other number begins with 0 or 1."""
    return (
        F.when(entity.startswith("0"), 0)
        .otherwise(_int_from_digest(digest, "area", 2, 9))
        .cast("string")
    )


def _generate_ipv4_address(entity: Column, digest: Column, any_width: bool) -> Column:
    def octet(old: Column, at: Column) -> Column:
        low, high = (
            (1, 254)
            if any_width
            else (
                F.lit(ends)[F.length(old) - 1] for ends in ([1, 10, 100], [9, 99, 254])
            )
        )
        return _int_from_digest(digest, at, low, high).cast("string")

    return F.array_join(F.transform(F.split(entity, r"\."), octet), ".")


def _generate_ipv6_address(entity: Column, digest: Column, any_width: bool) -> Column:
    """The first group stays, since it tells whether an IPv6 address is global, private or local."""

    def digit(old: Column, at: Column) -> Column:
        return F.when((at < 4) | (old == ":"), old).otherwise(
            F.substr(digest, at, F.lit(1))
        )

    layout = (
        F.concat(F.left(entity, F.lit(4)), F.lit(":0000" * 7)) if any_width else entity
    )
    return F.array_join(F.transform(F.split(layout, ""), digit), "")


def _match_original_format(value: Column, surrogate: Column) -> Column:
    """The surrogate with the punctuation of a number, or the capitals of a word."""

    def cased(new: Column, at: Column) -> Column:
        old = F.substr(value, at + 1, F.lit(1))
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    country = F.when(
        F.col("kind") == "phone", F.regexp_extract(value, COUNTRY_CODE_PATTERN, 0)
    ).otherwise("")
    punctuation = F.split(F.substr(value, F.length(country) + 1), r"[A-Z\d]")
    characters = F.split(surrogate, "")
    number = F.array_join(
        F.zip_with(
            punctuation, characters, lambda mark, digit: F.concat_ws("", mark, digit)
        ),
        "",
    )
    return (
        F.when(
            F.col("kind").isin("phone", "card", "social_security"),
            F.concat(country, number),
        )
        .when(F.col("kind") == "bank_account", F.upper(number))
        .when(value == F.upper(value), F.upper(surrogate))
        .when(value == F.lower(value), surrogate)
        .otherwise(F.array_join(F.transform(characters, cased), ""))
    )
