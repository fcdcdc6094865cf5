"""Finding personal data in text, with built-in functions only.

All patterns are fixed, and names are looked up by joins, so the work grows in proportion to a text however many
people it names and however many given names are known.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.llm.joins import document_key, lookup
from cohortline.llm.spans import bind, find_matches
from cohortline.operators.sieve import apply_bloom_filter

# Given names by Unicode script and gender. A name belongs to one list, and a list holds at least two.
GivenNames = Mapping[tuple[str, str], Sequence[str]]

GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Alice Amélie Anna Barbara Camille Carmen Chloé Claire Claudia Elena Elizabeth Emily Emma
        Fatima Greta Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria
        Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego
        François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael
        Miguel Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    ("Armenian", "female"): "Անահիտ Գայանե Լուսինե Մարիամ Նարինե".split(),
    ("Armenian", "male"): "Արմեն Գոռ Դավիթ Հայկ Տիգրան".split(),
}

COUNTRY_CODE_PATTERN = r"^(?:\+[17]|\+\d{2,3}(?=\D)|\+\d\d|1(?=\D))"

# Titles with the gender that they tell. Those that may be followed by a full stop come first.
_ABBREVIATED_TITLES = {
    "Mr": "male",
    "Mrs": "female",
    "Ms": "female",
    "Mx": None,
    "Dr": None,
    "Prof": None,
}
_ABBREVIATED_TITLES |= {
    "Mme": "female",
    "Mlle": "female",
    "Sr": "male",
    "Sra": "female",
    "Srta": "female",
}
_TITLES = _ABBREVIATED_TITLES | {
    "Sir": "male",
    "Miss": "female",
    "Herr": "male",
    "Frau": "female",
}
_TITLES |= {"Monsieur": "male", "Madame": "female", "Señor": "male", "Señora": "female"}

# Small words inside names; words that end a name although capitalised; given names that are verbs too, and the
# words after which they are read as verbs.
_PARTICLES = "van|von|der|den|ter|zu|de|del|della|di|da|dos|du|la|le|bin|ibn"
_STOP_WORDS = (
    "the|and|or|of|in|on|at|to|for|from|by|with|is|was|has|had|said|says|it|this|that"
)
_VERB_LIKE_NAMES = "Will|May|Mark|Bill|Grant|Hope|Chase|Pat|Rob|Sue"
_VERB_FOLLOWERS = (
    "I|you|he|she|it|we|they|me|him|her|us|them|the|a|an|this|my|your|our|their"
)

# A run of capitalised words that is longer than this has gone on into a heading or a list.
_MAX_NAME_WORDS = 8

_TITLE = rf"(?:(?:{'|'.join([*_ABBREVIATED_TITLES, *map(str.upper, _ABBREVIATED_TITLES)])})\.|(?:{'|'.join(_TITLES)})(?!\p{{L}}))"
_CAPITALISED_WORD_START = r"(?=\p{Lu})(?<![\p{LC}\p{M}])"
_CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{LC}\p{M}]++(?:-\p{Lu}[\p{LC}\p{M}]++)*+"
_HAN_OR_HANGUL = r"[\p{IsHan}\p{IsHangul}]"
_CASELESS_WORD = (
    rf"(?=\p{{L}})(?:(?!{_HAN_OR_HANGUL})[\p{{Lo}}\p{{Lm}}\p{{M}}\p{{IsGeorgian}}])++"
)
_SPACE = r"\h*+\R?+\h*+"
_NAME_CONNECTOR = (
    rf"(?:(?:(?:{_PARTICLES})(?!\p{{L}})|[ae]l-|d['’]|\p{{Lu}}\.){_SPACE}){{0,4}}"
)
_NAME_WORD = rf"(?!{_TITLE}|(?i:{_STOP_WORDS})(?!\p{{L}})){_CAPITALISED_WORD}"
_NAME_CONTINUATION = rf"(?:(?=[\h\v]){_SPACE}{_NAME_CONNECTOR}{_NAME_WORD})"
_HAN_OR_HANGUL_NAME = (
    rf"{_HAN_OR_HANGUL}{{4}}(?!{_HAN_OR_HANGUL})|{_HAN_OR_HANGUL}{{1,3}}"
)
_TITLED_NAME = rf"{_NAME_CONNECTOR}{_NAME_WORD}{_NAME_CONTINUATION}*+|{_HAN_OR_HANGUL_NAME}|{_CASELESS_WORD}(?:\h++{_CASELESS_WORD})?"
_CANDIDATE_NAME_SEQUENCE = rf"{_CAPITALISED_WORD_START}(?:(?:{_TITLE}{_SPACE}){{1,3}}(?:{_TITLED_NAME})|{_CAPITALISED_WORD}{_NAME_CONTINUATION}++)"
_CANDIDATE_NAME_WORD = (
    rf"{_CAPITALISED_WORD_START}(?!(?<![\p{{LC}},] )(?:{_VERB_LIKE_NAMES}) (?:{_VERB_FOLLOWERS})(?![\p{{L}}.])){_CAPITALISED_WORD}"
    rf"|(?=\P{{ASCII}})(?:{_HAN_OR_HANGUL}++|{_CASELESS_WORD})"
)

_HEXTET = r"(?::\p{XDigit}{1,4})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL = r"(?<![\p{LC}\d._%+-])[\p{LC}\d._%+-]++@(?:[\p{LC}\d-]++\.){1,8}\p{LC}{2,}+"
_NUMERIC_ID_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
    rf"|(?=\D{{0,3}}\d)[23Ff]\p{{XDigit}}{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "bank_account": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?<![A-Z ][A-Z])",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "phone": r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}",
}
_IDENTIFIER = rf"{_EMAIL}|(?=[+(\dA-Zf])(?<![A-Za-z\d])(?:{'|'.join(_NUMERIC_ID_PATTERNS.values())})(?![A-Za-z\d])"


def find_entities(
    docs: DataFrame,
    given_names: GivenNames = GIVEN_NAMES,
    name_table: DataFrame | None = None,
) -> DataFrame:
    """One row per mention: the document's `key`, `start`, `end`, the `value` as written, `kind`, `entity`, `gender`.

    The kinds are email, phone, card and bank_account (both with valid check digits), social_security, ip_address,
    given_name and surname. `entity` is the value without case and punctuation, and a phone number without its
    country code. `gender` is that of a known given name, or else that of the title before it, or null.

    A person is recognised by a title or a known given name, and takes the capitalised words that follow, across
    initials, particles and any white space but an empty line. Scripts without capitals need the title. Each part
    of that name is then a mention throughout the document, also on its own. A given name that never has a surname
    is not one, because many are ordinary words too.

    Args:
        name_table: Further given names, any number of them, as rows of `name` and `gender` (female or male).
    """
    texts = docs.select(
        document_key(docs).alias("key"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )
    introduced = lookup(
        _extract_name_parts(texts, _build_name_triggers(docs, given_names, name_table)),
        "introduced-names",
    )
    return union_by_name(
        [_find_identifiers(texts), _find_name_mentions(introduced, texts)]
    )


def _find_identifiers(texts: DataFrame) -> DataFrame:
    value, kind = F.col("value"), F.col("kind")
    kinds = F.when(value.contains("@"), "email")
    for name, pattern in _NUMERIC_ID_PATTERNS.items():
        kinds = kinds.when(value.rlike(f"^(?:{pattern})$"), name)
    entity = (
        F.when(
            kind == "phone", F.regexp_replace(value, rf"{COUNTRY_CODE_PATTERN}|\D", "")
        )
        .when(
            kind.isin("card", "social_security", "bank_account"),
            F.lower(F.regexp_replace(value, r"\W", "")),
        )
        .otherwise(F.lower(value))
    )
    is_valid = (
        F.when(kind == "card", luhn_remainder(F.col("entity")) == 0)
        .when(kind == "bank_account", iban_remainder(F.col("entity")) == 1)
        .otherwise(True)
    )
    return (
        texts.select("key", F.inline(find_matches(F.col("text"), F.lit(_IDENTIFIER))))
        .withColumn("kind", kinds)
        .withColumn("entity", entity)
        .filter(is_valid)
    )


def _build_name_triggers(
    docs: DataFrame, given_names: GivenNames, name_table: DataFrame | None
) -> DataFrame:
    """Each lower-case `word` that can open a name, whether it `is_title`, and its `gender` unless sources differ."""
    words = [
        {"name": title, "gender": gender, "is_title": True}
        for title, gender in _TITLES.items()
    ]
    words += [
        {"name": name, "gender": gender}
        for (_, gender), pool in given_names.items()
        for name in pool
    ]
    tables = [
        create_small_dataframe(
            docs.sparkSession, words, "name string, gender string, is_title boolean"
        )
    ]
    tables += [] if name_table is None else [name_table.select("name", "gender")]
    by_word = union_by_name(tables).groupBy(F.lower("name").alias("word"))
    return lookup(
        by_word.agg(unanimous_gender(), F.expr("count(is_title) > 0 AS is_title")),
        "name-openers",
    )


def unanimous_gender() -> Column:
    """An aggregate: the `gender` of all rows that have one, or null if they differ."""
    female, male = (
        F.bool_or(F.col("gender").eqNullSafe(gender)) for gender in ("female", "male")
    )
    return F.when(female & ~male, "female").when(male & ~female, "male").alias("gender")


def _extract_name_parts(texts: DataFrame, openers: DataFrame) -> DataFrame:
    """Per document `key` and part of a name, as `entity`: its `kind` and `gender`."""

    def from_each_word(words: Column) -> Column:
        def name_from(word: Column, at: Column) -> Column:
            return F.struct(
                word.alias("word"),
                F.slice(words, at + 1, _MAX_NAME_WORDS).alias("parts"),
            )

        return F.transform(words, name_from)

    runs = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_CANDIDATE_NAME_SEQUENCE), 0)
    )
    words = F.transform(
        F.regexp_extract_all("run", F.lit(_CANDIDATE_NAME_WORD), 0),
        lambda word: F.lower(word),
    )
    parts = (
        texts.select("key", F.explode(runs).alias("run"))
        .select("key", F.inline(bind(words, from_each_word)))
        .join(openers, "word")
        .withColumn(
            "parts",
            F.array_except("parts", F.lit([title.lower() for title in _TITLES])),
        )
        .filter("is_title OR size(parts) > 1")
        .selectExpr(
            "key",
            "gender AS told",
            "size(parts) AS n_parts",
            "posexplode(parts) AS (place, word)",
        )
        .join(openers, "word", "left")
        .selectExpr(
            "*", "is_title IS NOT NULL OR (place = 0 AND n_parts > 1) AS is_given"
        )
        .withColumn("gender", F.expr("if(is_given, coalesce(gender, told), NULL)"))
    )
    kind = F.expr("if(bool_or(is_given), 'given_name', 'surname') AS kind")
    return parts.groupBy("key", F.col("word").alias("entity")).agg(
        kind, unanimous_gender()
    )


def _find_name_mentions(introduced: DataFrame, texts: DataFrame) -> DataFrame:
    """Only texts with a name are searched, and only words that may be one reach the join."""

    def stretches(characters: Column) -> Column:
        def of_width(width: int) -> Column:
            def stretch(_: Column, at: Column) -> Column:
                start = F.col("start") + at
                value = F.array_join(F.slice(characters, at + 1, width), "")
                return F.struct(
                    start.alias("start"),
                    (start + width).alias("end"),
                    value.alias("value"),
                )

            return F.transform(F.slice(characters, width, F.size(characters)), stretch)

        return F.concat(*map(of_width, range(1, 5)))

    # Where words are not spaced, a name may be any short stretch. An identifier hides the words inside it.
    unspaced = F.when(
        F.col("value").rlike(f"^{_HAN_OR_HANGUL}"),
        bind(F.split("value", ""), stretches),
    )
    words = (
        apply_bloom_filter(
            texts, F.xxhash64("key"), introduced.select(F.xxhash64("key"))
        )
        .select(
            "key",
            F.inline(
                find_matches(
                    F.col("text"), F.lit(f"{_IDENTIFIER}|{_CANDIDATE_NAME_WORD}")
                )
            ),
        )
        .select(
            "key",
            F.inline(unspaced.otherwise(F.array(F.struct("start", "end", "value")))),
        )
        .withColumn("entity", F.lower("value"))
    )
    in_text = F.xxhash64("key", "entity")
    return apply_bloom_filter(words, in_text, introduced.select(in_text)).join(
        introduced, ["key", "entity"]
    )


def iban_remainder(account: Column) -> Column:
    """An international bank account number, without spaces, modulo 97. It is 1 for a valid one."""

    def take_in(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), take_in)


def luhn_remainder(digits: Column) -> Column:
    """The Luhn sum of a string of digits modulo 10, which is 0 for a valid card number."""

    def weighted(digit: Column, at: Column) -> Column:
        return (
            F.when(at % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weighted),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
    )
