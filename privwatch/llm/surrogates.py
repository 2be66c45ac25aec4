"""Replacing personal data and secrets by consistent, realistic surrogates.

Everything here is a Spark SQL expression.  Common names get another name of
the same gender and script.  All other surrogates come from a keyed permutation
of the characters of the original: each moves within its own alphabet (digits,
vowels, consonants, by case and script), by steps that depend on the key and on
the other characters.  So a value keeps its format and script, gets the same
surrogate in every document, never keeps its own spelling and never shares a
surrogate with another value; without the key the original cannot be told.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privwatch.llm.names import next_names

_TITLE = r"\b(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа)\.? "
_NAME = r"\p{Lu}[\p{L}'’-]{1,30}"
_BARE_NAME = r"\p{Lu}[\p{L}'’-]{0,29}\p{L}(?<!['’]s)"  # without a possessive ending
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What counts as personal or secret, in order of precedence.  Short checks
#: stand before long look-behinds, which would else be tried at every character.
PATTERNS = (
    r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",  # mail address
    rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",  # network address
    r"(?<![\w.-])[2-6]\d{3}(?:[ -]?\d){9,15}(?![\w-])",  # payment card, by the first digits that issuers have
    r"(?<![\w.-])(?![1-9]\d{0,2}(?:[ .]\d{3})+(?![\w-]|[ .]\d))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?![\w-])",  # phone, but no number grouped in thousands
    r"(?<![\w.-])\+[1-9](?:[ .-]?(?:\(\d{1,4}\)|\d)){7,14}(?![\w-])",  # phone with country code, in any grouping
    r"(?<![\w.-])0[1-9](?:[ .-]?\d{2}){4}(?![\w-])",  # French phone
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
    r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",  # bank account
    r"(?<=\bA[KS]IA)[A-Z0-9]{16}\b",  # cloud access key, after its prefix
    r"(?<=[=:]|[=:][ \"']|[=:] [\"'])(?<=\b(?i:password|passwd|pwd|secret|token|api[_-]?key) ?[=:] ?[\"']?)[^\s\"']{5,}[^\s\"'.,;:!?)]",  # assigned secret
    rf"(?<= )(?=\p{{Lu}})(?<={_TITLE}){_BARE_NAME}",  # the name after a title
    rf"(?<= )(?=\p{{Lu}})(?<={_TITLE}{_NAME} ){_BARE_NAME}",  # and the one after that
)
PATTERN = "|".join(PATTERNS)
_TITLED = "|".join(PATTERNS[-2:])
#: Names that open a question as ordinary words: "Will he come?"
_NO_NAME = r"(?:(?<=[\p{L}\p{N},] )|(?!(?:Will|May) (?:I|you|he|she|it|we|they|there|th[eio]se?|this|that|an?|my|your|his|her|its|our|their)\b))"
#: A text without any of these holds nothing to replace; far quicker to test.
_HINT = rf"\d|@|[=:]|{_TITLE}"

_ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "äëïöüáéíóúàèìòùâêîôûåæøœãõ", "ÄËÏÖÜÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÅÆØŒÃÕ", "çñßćčďłńňřśšťźżž", "ÇÑẞĆČĎŁŃŇŘŚŠŤŹŻŽ",
    "аеиоуыэюяёіїє", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯЁІЇЄ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
#: The country code of a phone number: what stands before a separator, or else as the codes are dealt out.
_COUNTRY = r"^\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_CARD = r"^[2-6]\d{3}(?:[ -]?\d){9,15}$"
_ACCOUNT_COUNTRY = r"^[A-Z]{2}(?=\d{2}[ A-Z0-9]{11,}$)"
_HEX = "0123456789abcdef"
_BYTES = "".join(map(chr, range(0x100, 0x200)))  # stands for the numbers 0 to 255
_ROUNDS = 2


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _permute(value: Column, alphabets: Column, key: str) -> Column:
    """Keyed permutation of the strings whose characters come from ``alphabets`` (one per place).

    In turns, the characters in even and in odd places move by steps drawn from
    a hash of the others.  Then every character moves on, and the turns are
    undone.  Each part can be reversed, hence no two strings meet; and as the
    middle part leaves none in place, no string with a choice anywhere stays.
    """
    places = F.transform(
        F.arrays_zip(F.split(value, "").alias("c"), alphabets.alias("a")), lambda x: F.instr(x["a"], x["c"]) - 1
    )
    shape = F.array_join(F.transform(alphabets, F.length), ",")

    def moved(now: Column, steps: Column, step_of: Callable[[Column, Column, Column], Column]) -> Column:
        def move(v: Column, i: Column) -> Column:
            drawn = F.conv(F.substring(steps, (i * 2) % 60 + 1, F.lit(4)), 16, 10).cast("int")
            size = F.length(F.get(alphabets, i))
            return F.pmod(v + step_of(drawn, size, i), size)

        return F.transform(now, move)

    def turn(now: Column, r: int, sign: int) -> Column:
        others = F.array_join(F.filter(now, lambda _, i: i % 2 != r % 2), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(r)), others, shape), 256)
        return _let(digest, lambda steps: moved(now, steps, lambda drawn, size, i: F.when(i % 2 == r % 2, drawn * sign).otherwise(0)))

    def shift(now: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("on"), shape), 256)
        return _let(digest, lambda steps: moved(now, steps, lambda drawn, size, i: 1 + drawn % F.greatest(size - 1, F.lit(1))))

    turns = [lambda now, r=r: turn(now, r, 1) for r in range(_ROUNDS)]
    back = [lambda now, r=r: turn(now, r, -1) for r in reversed(range(_ROUNDS))]

    def apply(now: Column, parts: list[Callable[[Column], Column]]) -> Column:
        if parts:
            return _let(parts[0](now), lambda later: apply(later, parts[1:]))
        return F.array_join(F.transform(now, lambda v, i: F.substring(F.get(alphabets, i), v + 1, F.lit(1))), "")

    return _let(places, lambda now: apply(now, [*turns, shift, *back]))


def _by_character(value: Column, key: str) -> Column:
    """Surrogate of anything but network addresses.

    Country codes of phones and bank accounts, a card's first digit, top-level
    domains and the last letter of a name, which tells the gender in many
    languages, stay.
    """
    is_card = value.rlike(_CARD)
    kept = F.struct(
        F.length(F.when(is_card, F.left(value, F.lit(1))).otherwise(F.regexp_extract(value, f"{_COUNTRY}|{_ACCOUNT_COUNTRY}", 0))).alias("head"),
        F.when(is_card | value.rlike(r"^\p{Lu}[\p{L}'’-]+$"), 1).otherwise(F.length(F.regexp_extract(value, r"\.[A-Za-z]+$", 0))).alias("tail"),
        (value.rlike("^[0-9a-f]{8,}$") & value.rlike("[a-f]")).alias("hex"),
    )

    def alphabets(kept: Column) -> Column:
        def alphabet(c: Column, i: Column) -> Column:
            found = F.when((i < kept["head"]) | (i >= F.length(value) - kept["tail"]), c).when(kept["hex"], F.lit(_HEX))
            for letters in _ALPHABETS:
                found = found.when(F.instr(F.lit(letters), c) > 0, F.lit(letters))
            return found.otherwise(c)

        return F.transform(F.split(value, ""), alphabet)

    return _let(_let(kept, alphabets), lambda found: _permute(value, found, key))


def _luhn(value: Column) -> Column:
    """Sum that a card number's last digit completes to a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(value, r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.lit(0)).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).cast("int"))
    plain = F.transform(digits, lambda d, i: F.when((i % 2 == 0) & (i > 0), d.cast("int")).otherwise(F.lit(0)))
    return F.aggregate(F.concat(doubled, plain), F.lit(0), lambda a, b: a + b)


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one detected value."""
    octets = F.split(value, r"\.")
    packed = F.array_join(F.transform(octets, lambda o: F.substring(F.lit(_BYTES), o.cast("int") + 1, F.lit(1))), "")
    address = F.array_join(
        F.transform(F.split(_permute(packed, F.array_repeat(F.lit(_BYTES), 4), key), ""), lambda c: (F.instr(F.lit(_BYTES), c) - 1).cast("string")), "."
    )

    def checked(made: Column) -> Column:
        # A valid card number stays valid: the last digit follows the others.
        last = F.pmod(F.right(value, F.lit(1)).cast("int") + _luhn(value) - _luhn(made), F.lit(10))
        return F.concat(F.substring(made, F.lit(1), F.length(made) - 1), last.cast("string"))

    # Digits without a card's check digit are some other number, such as a time or a book's.
    is_card = value.rlike(_CARD)
    other = is_card & (F.pmod(F.right(value, F.lit(1)).cast("int") + _luhn(value), F.lit(10)) != 0)
    names = F.str_to_map(F.lit(",".join(f"{name}:{made}" for name, made in next_names(key).items())), F.lit(","), F.lit(":"))

    def unlisted(now: Column, _: Column) -> Column:
        # Listed names are surrogates of each other: what would become one moves on.
        return F.when((now == value) | F.element_at(names, now).isNotNull(), _by_character(now, key)).otherwise(now)

    made = F.aggregate(F.array(*map(F.lit, range(4))), value, unlisted)
    by_character = _let(made, lambda made: F.when(is_card, checked(made)).otherwise(made))
    by_character = F.when(other, value).otherwise(F.coalesce(F.element_at(names, value), by_character))
    return F.when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), address).otherwise(by_character)


def pattern(text: Column) -> Column:
    """What to replace in a text: ``PATTERN``, and every other mention of the names that follow a title in it."""

    def with_names(names: Column) -> Column:
        # Longer names first; in capitals, a name gets the same surrogate in capitals.
        every = F.array_distinct(F.concat(names, F.transform(names, F.upper)))
        ordered = F.transform(F.sort_array(F.transform(every, lambda n: F.struct(F.length(n), n.alias("name"))), asc=False), lambda x: x["name"])
        mentions = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}_])" + _NO_NAME + "(?:"), F.array_join(ordered, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
        return F.when(F.size(names) > 0, mentions).otherwise(F.lit(PATTERN))

    return F.when(text.rlike(_TITLE), _let(F.regexp_extract_all(text, F.lit(_TITLED), F.lit(0)), with_names)).otherwise(F.lit(PATTERN))


def detected(text: Column, wanted: Column | None = None) -> Column:
    """All personal and secret values of a text, in order (``wanted``: its ``pattern``, if at hand)."""
    found = F.regexp_extract_all(text, pattern(text) if wanted is None else wanted, F.lit(0))
    return F.when(text.rlike(_HINT), found).otherwise(F.array().cast("array<string>"))


def shared_surrogates(df: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Surrogates that different values of the whole table would share (none, unless a rule is faulty)."""
    values = df.select(F.explode(detected(F.col(column))).alias("value")).distinct()
    made = values.select("value", surrogate(F.col("value"), key).alias("surrogate"))
    return made.groupBy("surrogate").agg(F.count("*").alias("values")).where("values > 1")


def replace_personal(df: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``df`` with every detected value of ``column`` replaced, and their number in ``n_replaced``.

    Equal values get equal surrogates in all rows; different values never
    share one, which is checked over the whole table first: should any clash,
    the key is varied until none does.  Null texts stay null with 0
    replacements; an existing ``n_replaced`` column is replaced.
    """
    for attempt in range(5):
        tried = f"{key}/{attempt}"
        if shared_surrogates(df, tried, column).isEmpty():
            break
    else:
        raise ValueError("different values keep sharing a surrogate")
    text = F.col(column)
    rows = df.drop("n_replaced").withColumn("_pattern", pattern(text)).withColumn("_found", detected(text, F.col("_pattern")))
    rows = rows.withColumn("_made", F.transform("_found", lambda v: surrogate(v, tried)))
    made = F.concat("_made", F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split(text, F.col("_pattern"), -1), made, lambda a, b: F.concat(a, b)), "")
    replaced = F.size(F.filter(F.zip_with("_found", "_made", lambda a, b: a != b), lambda x: x))
    rows = rows.withColumn("n_replaced", F.greatest(replaced, F.lit(0)))
    return rows.withColumn(column, F.when(F.size("_found") > 0, joined).otherwise(text)).drop("_found", "_made", "_pattern")
