"""Credentials in texts: known forms, and strings that look randomly drawn.

Known forms are assignments to names such as ``password``, access key ids and long hexadecimal runs. Beside
them, every long run of key characters goes through a battery of randomness tests in its inferred encoding
(hexadecimal, base 32 or base 64): whether the alphabet is used evenly (chi-squared), how often the run changes
between capitals, small letters and digits (runs), and whether neighbouring characters go together (serial
correlation). Each test asks how likely ordinary writing of that length is to look as random as this.

One text can hold many candidates, so the combined p-values face a false-discovery limit (Benjamini and
Hochberg) in which a candidate's say is weighted by its length: long strings give the tests more to go by.

Everything is a column expression over one text, without a shuffle. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Each kind's pattern, and the group whose length decides with the least length that counts.
KNOWN_FORMS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
KINDS = (*KNOWN_FORMS, RANDOM_KIND)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
FALSE_DISCOVERY_RATE = 0.005

#: Encodings by the smallest alphabet that holds the run, in the order they are tried.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567="),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="),
)
#: Ordinary writing: the chance that two of its letters are equal, that a character's class differs from the one
#: before, and the correlation of neighbouring characters' places in the alphabet with its spread in one step.
SAME_LETTER = 0.065
CLASS_CHANGE = 0.15
NEIGHBOURS = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def pattern_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` from the left: ``array<struct<start, end, value>>``, ``value`` being a group."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")
    )

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["gap"])
        last = first + F.length(part["match"])
        return F.when(part["match"].isNull(), state).otherwise(
            F.struct(
                last.alias("at"),
                F.array_append(
                    state["spans"], F.struct(first.alias("start"), last.alias("end"), part["value"].alias("value"))
                ).alias("spans"),
            )
        )

    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(start["spans"])


def _normal_cdf(z: Column) -> Column:
    """The standard normal distribution function, within 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def random_look(value: Column) -> Column:
    """How likely ordinary writing of this length looks as random as ``value``: 0 to 1, small for random keys."""
    alphabet = F.coalesce(*(F.when(value.rlike(form), F.lit(letters)) for form, letters in ENCODINGS))
    n = F.length(value).cast("double")
    k = F.length(alphabet).cast("double")
    places = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c).cast("double"))
    classes = F.split(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]", "A"), "[a-z]", "a"), "[0-9]", "0"), "")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def combine(places: Column) -> Column:
        # Uniformity: the statistic over even use of the alphabet, against its mean for ordinary writing.
        counts = F.transform(F.array_distinct(places), lambda p: F.size(F.filter(places, lambda q: q == p)).cast("double"))
        chi_squared = total(F.transform(counts, lambda c: c * c)) * k / n - n
        excess = F.greatest(k * SAME_LETTER - 1, F.lit(0.5))
        uneven = (chi_squared - (k - 1) - (n - 1) * excess) / F.sqrt(2 * (k - 1) + 4 * n * excess)
        # Runs: changes of character class, against few in ordinary writing.
        changes = total(
            F.zip_with(F.slice(classes, F.lit(2), F.size(classes) - 1), F.slice(classes, F.lit(1), F.size(classes) - 1),
                       lambda a, b: (a != b).cast("double"))
        )
        runs = ((n - 1) * CLASS_CHANGE - changes) / F.sqrt((n - 1) * CLASS_CHANGE * (1 - CLASS_CHANGE))
        # Serial correlation of neighbours.
        mean = total(places) / n
        spread = total(F.transform(places, lambda p: (p - mean) * (p - mean)))
        together = total(
            F.zip_with(F.slice(places, F.lit(2), F.size(places) - 1), F.slice(places, F.lit(1), F.size(places) - 1),
                       lambda a, b: (a - mean) * (b - mean))
        )
        serial = (F.coalesce(F.try_divide(together, spread), F.lit(1.0)) - NEIGHBOURS) * F.sqrt(n)
        bounded = [F.least(F.greatest(z, F.lit(-6.0)), F.lit(6.0)) for z in (uneven, runs, serial)]
        combined = _normal_cdf((bounded[0] + bounded[1] + bounded[2]) / 3**0.5)
        # Names in mixed case and paths change class as often as keys do, so there uneven use of the alphabet can acquit alone.
        return F.when(value.rlike("[a-z]") & value.rlike("[A-Z/_-]"), F.greatest(combined, _normal_cdf(bounded[0]))).otherwise(combined)

    return _let(places, combine)


def random_spans(text: Column, rate: float = FALSE_DISCOVERY_RATE) -> Column:
    """Runs of key characters that pass for randomly drawn, at most a share ``rate`` of them wrongly."""
    tested = F.transform(
        pattern_spans(text, CANDIDATE),
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), random_look(span["value"]).alias("p")),
    )

    def decided(spans: Column) -> Column:
        n = F.size(spans)
        mean_length = F.aggregate(spans, F.lit(0.0), lambda sum_, s: sum_ + s["end"] - s["start"]) / n
        weighted = F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), (s["p"] * mean_length / (s["end"] - s["start"])).alias("p")
            ),
        )

        def keep(weighted: Column) -> Column:
            ranked = F.array_sort(F.transform(weighted, lambda s: s["p"]))
            limit = F.array_max(F.transform(ranked, lambda p, i: F.when(p <= (i + 1) * rate / n, p).otherwise(-1.0)))
            return _let(limit, lambda limit: F.filter(weighted, lambda s: s["p"] <= limit))

        return _let(weighted, keep)

    return _let(tested, lambda spans: F.when(F.size(spans) > 0, decided(spans)).otherwise(
        F.array().cast("array<struct<start:int,end:int,p:double>>")
    ))


def _as_kind(spans: Column, kind: str) -> Column:
    """``spans`` as ``struct<start, rank, kind, end>``, which sorts by start and then by kind as listed."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )


def find_secrets(text: Column) -> Column:
    """All secrets of a text by position: ``array<struct<start, rank, kind, end>>``, ``end`` exclusive.

    Known forms may overlap one another; a run that only looks random is added where no known form covers part
    of it. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))

    def known(kind: str) -> Column:
        pattern, group, least = KNOWN_FORMS[kind]
        return _as_kind(F.filter(pattern_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least), kind)

    def with_random(base: Column) -> Column:
        free = F.filter(
            random_spans(text), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        )
        return F.array_sort(F.concat(base, _as_kind(free, RANDOM_KIND)))

    return _let(F.concat(*map(known, KNOWN_FORMS)), with_random)


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch that ``secrets`` (as ``find_secrets`` gives them) cover put as ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        before = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        return (
            F.when(s["end"] <= state["at"], state)
            .when(s["start"] < state["at"], F.struct(s["end"].alias("at"), state["parts"].alias("parts")))
            .otherwise(F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(before, F.lit(mask))).alias("parts")))
        )

    masked = F.aggregate(
        secrets, start, cut, lambda end: F.concat(F.array_join(end["parts"], ""), F.substr(text, end["at"] + 1))
    )
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
