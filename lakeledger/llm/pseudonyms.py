"""Format-preserving pseudonyms for personal numbers, dates and addresses inside texts.

A value that its format's own rules confirm (card numbers by their check digit, network addresses by their
octets, dates by the calendar, bank accounts by their check digits, telephone numbers by their length) is replaced by another value of the same
format. The replacement is a keyed permutation of the format's values: a Feistel network over the value's
symbols, each round shifting one half by a keyed hash of the other. So equal values get equal pseudonyms in
every document, and different values never share one. Text around the values stays as it is.

Everything is a column expression over one text, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Card numbers have 13 to 19 digits. The usual lengths come first: what follows may be a security code.
CARD_DIGITS = (16, 15, 14, 19, 18, 17, 13)
#: First digits and lengths that issuers use. A part of a longer row of numbers must also have these.
ISSUED = (
    r"^(?:4(?:\d{12}|\d{15}|\d{18})|2[2-7]\d{14}|3[47]\d{13}|3[0689]\d{12,17}|35\d{14,17}|[56]\d{12,18}|1\d{14})$"
)
CARD_END = r"(?!\w|\.\d)"

#: A digit of a telephone number and what may stand before it.
_DIGIT = r"(?:[ .-]?\(?%s\d(?:\)(?=[ .-]?\d))?)"
#: Where the length varies, a number ends before another value.
_OTHER = r"(?!CARDS|\d{4}-\d{2}-\d{2}(?!\d))"
#: How many digits follow a country code, which tells a number from one that stands behind it.
_COUNTRIES = {
    "10": "1|7|30|90|91",
    "9": "27|31|33|34|40|41|48|61|351|375|380|420|421",
    "8": "45|47|65|852",
    "9,10": "44",
    "7,11": "49",
    "7,14": r"\d",
}
_NUMBERS = "|".join(
    f"(?:{codes})(?:{_DIGIT % (_OTHER if ',' in digits else '')}){{{digits}}}(?!\\w)" for digits, codes in _COUNTRIES.items()
)

#: Numbers without a country code: after a trunk or international prefix of zeros, or three, three and four digits.
_NATIONAL = (
    rf"(?<![\w.+/-])(?:\(?0[1-9](?:[/]?{_DIGIT % _OTHER}|\)[ /-]?\d){{7,10}}|00[1-9](?:{_DIGIT % _OTHER}){{8,12}}"
    r"|(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4})(?!\w|\.\d)"
)

#: Dates with one separator throughout, the year first or last.
_DATES = "|".join(rf"\d{{4}}{by}\d{{1,2}}{by}\d{{1,2}}|\d{{1,2}}{by}\d{{1,2}}{by}\d{{4}}" for by in ("-", "/", r"\."))
_TIME = r"(?=T\d{2}:?\d{2})"

#: Countries by the length of their international bank account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{codes})\d{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())

#: Where values may start and end; the bounded repeats keep the search linear in the text. ``CARDS`` stands for
#: the card numbers that the text holds.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "date": rf"(?<![\w.-])\d{{4}}-\d{{2}}-\d{{2}}(?:{_TIME}|(?![\w-]))|(?<![\w./-])(?:{_DATES})(?:{_TIME}|(?![\w/-]|\.\d))",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "phone": rf"(?<!\w)\+(?:{_NUMBERS})|{_NATIONAL}",
    "card": rf"(?<![\w.+])(?:CARDS){CARD_END}",
    "iban": rf"(?<!\w)(?:{_IBANS})(?!\w)",
}
ANY_VALUE = "|".join(PATTERNS.values())
OCTETS = r"^(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}$"

#: The Gregorian calendar repeats after 400 years, 146,097 = 189 x 773 days; dates are permuted within these.
FIRST_DATE = "1800-01-01"
DATE_RADICES = (189, 773)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permute(values: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of all integer arrays whose i-th element lies in 0 to ``radices[i] - 1``."""
    half = F.floor(F.size(values) / 2).cast("int")
    rest = F.size(values) - half

    def shifted(side: Column, limits: Column, other: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws(",", F.lit(key), step.cast("string"), F.array_join(other.cast("array<string>"), ",")), 256)
        return _let(
            digest,
            lambda digest: F.transform(
                F.arrays_zip(side.alias("value"), limits.alias("limit")),
                lambda at, i: F.pmod(at["value"] + F.pmod(F.xxhash64(digest, i), at["limit"]), at["limit"]),
            ),
        )

    def one_round(state: Column, step: Column) -> Column:
        left, right = state["left"], state["right"]
        return F.when(
            step % 2 == 0,
            F.struct(shifted(left, F.slice(radices, F.lit(1), half), right, step).alias("left"), right.alias("right")),
        ).otherwise(
            F.struct(left.alias("left"), shifted(right, F.slice(radices, half + 1, rest), left, step).alias("right"))
        )

    start = F.struct(F.slice(values, F.lit(1), half).alias("left"), F.slice(values, half + 1, rest).alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda end: F.concat(end["left"], end["right"])
    )


def _longs(*values: int) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))


def permute_characters(text: Column, key: str) -> Column:
    """Permute digits among digits and letters A-Z among letters of their case; other characters stay."""
    symbols = F.transform(
        F.split(text, ""),
        lambda c: F.when(c.rlike("[0-9]"), F.struct(F.lit(48).alias("first"), F.lit(10).alias("radix"), c.alias("is")))
        .when(c.rlike("[a-z]"), F.struct(F.lit(97).alias("first"), F.lit(26).alias("radix"), c.alias("is")))
        .when(c.rlike("[A-Z]"), F.struct(F.lit(65).alias("first"), F.lit(26).alias("radix"), c.alias("is")))
        .otherwise(F.struct(F.ascii(c).alias("first"), F.lit(1).alias("radix"), c.alias("is"))),
    )

    def replaced(symbols: Column) -> Column:
        codes = F.transform(symbols, lambda s: (F.ascii(s["is"]) - s["first"]).cast("long"))
        radices = F.transform(symbols, lambda s: s["radix"].cast("long"))
        return F.array_join(
            F.zip_with(
                symbols,
                permute(codes, radices, key),
                lambda s, code: F.when(s["radix"] == 1, s["is"]).otherwise(F.char(s["first"] + code)),
            ),
            "",
        )

    return _let(symbols, replaced)


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string whose last digit counts once."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit)


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which is set so that the Luhn check holds again."""
    body = permute_characters(F.substr(value, F.lit(1), F.length(value) - 1), f"card:{key}")
    return _let(
        body,
        lambda body: F.concat(
            body, F.pmod(-_luhn_sum(F.concat(F.regexp_replace(body, r"\D", ""), F.lit("0"))), F.lit(10)).cast("string")
        ),
    )


def _month_first(value: Column) -> Column:
    """Whether a date can only be read with the month before the day and the year last."""
    return value.rlike(r"^\d{1,2}\D(?:1[3-9]|[23]\d)\D")


def _day(value: Column) -> Column:
    """The date that a value stands for, null if there is none. The day comes before the month where both fit."""
    parts = F.split(value, r"\D")
    year_first = value.rlike(r"^\d{4}")
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month = F.when(year_first | ~_month_first(value), parts[1]).otherwise(parts[0])
    day = F.when(year_first, parts[2]).when(_month_first(value), parts[1]).otherwise(parts[0])
    return F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")


def _date(value: Column, key: str) -> Column:
    """Another date, written alike. One date gets one pseudonym, whether its year or its day comes first."""
    first, (high, low) = F.lit(FIRST_DATE).cast("date"), DATE_RADICES

    def moved(day: Column) -> Column:
        parts = F.array(F.floor(day / low).cast("long"), (day % low).cast("long"))
        return _let(permute(parts, _longs(high, low), f"date:{key}"), lambda new: new[0] * low + new[1])

    # With the month first, only days over 12 can be read back: the permutation goes on until it meets one.
    month_first = _month_first(value)
    new = F.aggregate(
        F.sequence(F.lit(1), F.when(month_first, 60).otherwise(1)),
        F.date_diff(_day(value), first).cast("long"),
        lambda day, i: F.when((i == 1) | (F.dayofmonth(F.date_add(first, day.cast("int"))) <= 12), moved(day)).otherwise(day),
    )

    def written(new: Column) -> Column:
        day = F.date_add(first, new.cast("int"))
        short = value.rlike(r"(?:^|\D)\d(?:\D|$)")
        d, m = (F.when(short, F.date_format(day, f" {x}")).otherwise(F.date_format(day, x * 2)) for x in "dM")
        d, m, y, by = F.trim(d), F.trim(m), F.date_format(day, "yyyy"), F.regexp_extract(value, r"\D", 0)
        return (
            F.when(value.rlike(r"^\d{4}"), F.concat(y, by, m, by, d))
            .when(month_first, F.concat(m, by, d, by, y))
            .otherwise(F.concat(d, by, m, by, y))
        )

    return _let(new, written)


def _iban_rest(account: Column) -> Column:
    """What the digits of a string leave when divided by 97, with letters as 10 to 35."""
    return F.aggregate(
        F.split(account, ""),
        F.lit(0),
        lambda rest, c: F.when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def _iban(value: Column, key: str) -> Column:
    """Keep the country, permute the account and set the check digits so that they hold again."""
    country = F.substr(value, F.lit(1), F.lit(2))
    return _let(
        permute_characters(F.substr(value, F.lit(5)), f"iban:{key}"),
        lambda new: F.concat(
            country, F.lpad((98 - _iban_rest(F.concat(F.replace(new, F.lit(" "), F.lit("")), country, F.lit("00")))).cast("string"), 2, "0"), new
        ),
    )


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("long"))
    return F.array_join(permute(octets, _longs(256, 256, 256, 256), f"address:{key}").cast("array<string>"), ".")


def _phone(value: Column, key: str) -> Column:
    """Keep the country code, which is the digits before a separator, else the first digit; or the zeros before."""
    country = F.regexp_extract(value, r"^(?:\+(?:\d{1,3}(?=\D)|\d)|\(?0+|1(?=\D))", 0)
    return F.concat(country, permute_characters(F.substr(value, F.length(country) + 1), f"phone:{key}"))


def _email(value: Column, key: str) -> Column:
    """Keep the top-level domain."""
    top = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    name = F.substr(value, F.lit(1), F.length(value) - F.length(top))
    return F.concat(permute_characters(name, f"email:{key}"), top)


def _card_numbers(text: Column) -> Column:
    """The card numbers in a text, also those in a row with other numbers: ``array<string>``."""

    def valid(number: Column) -> Column:
        return _luhn_sum(F.regexp_replace(number, r"\D", "")) % 10 == 0

    def found(pattern: str) -> Column:
        return F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), valid)

    start = r"(?:(?<![\w.+-])|(?<=\d[ -]))"
    parts = F.filter(
        F.concat(*(found(rf"{start}(?=(\d(?:[ -]?\d){{{n - 1}}}){CARD_END})") for n in CARD_DIGITS)),
        lambda number: F.regexp_replace(number, r"\D", "").rlike(ISSUED),
    )
    whole = found(rf"(?<![\w.+-])(?<!\d[ -])(\d(?:[ -]?\d){{12,18}})(?![ -]\d){CARD_END}")
    return _let(
        parts,
        lambda parts: F.array_distinct(
            F.concat(parts, F.filter(whole, lambda row: ~F.exists(parts, lambda part: F.contains(row, part))))
        ),
    )


def value_pattern(text: Column) -> Column:
    """The pattern that finds the values of this text."""
    cards = F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.array_join(_card_numbers(text), "|"))
    never = F.lit("(?!)")
    return F.replace(F.lit(ANY_VALUE), F.lit("CARDS"), F.coalesce(F.when(cards != "", cards), never))


def find_values(text: Column) -> Column:
    """What a text may hold of personal values, in order: ``array<struct<kind, value, confirmed>>``."""

    def classified(value: Column) -> Column:
        digits = F.regexp_replace(value, r"\D", "")
        kind = (
            F.when(value.contains("@"), "email")
            .when(value.rlike("^[A-Z]"), "iban")
            .when(value.rlike(r"^(?:\+|\(|00)"), "phone")
            .when(value.rlike(rf"^(?:{_DATES})$"), "date")
            .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "address")
            .when(F.length(digits) < 13, "phone")
            .otherwise("card")
        )
        day = _day(value)
        account = F.replace(value, F.lit(" "), F.lit(""))
        confirmed = (
            F.when(kind == "email", F.lit(True))
            .when(kind == "phone", F.length(digits).between(8, 15))
            .when(kind == "date", F.coalesce(day.between(FIRST_DATE, "2199-12-31"), F.lit(False)))
            .when(kind == "address", value.rlike(OCTETS))
            .when(kind == "iban", _iban_rest(F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))) == 1)
            .otherwise(F.lit(True))
        )
        return F.struct(kind.alias("kind"), value.alias("value"), confirmed.alias("confirmed"))

    return F.transform(F.regexp_extract_all(text, value_pattern(text), F.lit(0)), classified)


def _pseudonym(found: Column, key: str) -> Column:
    kind, value = found["kind"], found["value"]
    new = (
        F.when(kind == "email", _email(value, key))
        .when(kind == "phone", _phone(value, key))
        .when(kind == "date", _date(value, key))
        .when(kind == "address", _address(value, key))
        .when(kind == "iban", _iban(value, key))
        .otherwise(_card(value, key))
    )
    return F.when(found["confirmed"], new).otherwise(value)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, and ``replaced``, the number of each kind.

    ``key`` is a secret: with it, and only with it, the permutation can be computed. A null text stays null
    and has no values. An existing column ``replaced`` is replaced.
    """
    found = docs.withColumn("replaced", find_values(F.col("text")))
    gaps = F.split("text", value_pattern(F.col("text")), -1)
    rebuilt = F.array_join(
        F.zip_with(gaps, F.col("replaced"), lambda gap, one: F.concat(gap, F.when(one.isNull(), "").otherwise(_pseudonym(one, key)))),
        "",
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("replaced", lambda one: (one["kind"] == kind) & one["confirmed"])).alias(kind)

    counts = F.struct(*map(count, PATTERNS))
    none = F.struct(*(F.lit(0).alias(kind) for kind in PATTERNS))
    return found.withColumns(
        {
            "text": F.when(F.size("replaced") > 0, rebuilt).otherwise(F.col("text")),
            "replaced": F.when(F.size("replaced") > 0, counts).otherwise(none),
        }
    )
