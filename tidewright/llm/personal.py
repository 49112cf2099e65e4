"""Personal data in free text: patterns propose, checksums confirm, context words decide.

Emails, IP addresses, payment cards and international phone numbers are reported whenever their
pattern and check hold. Weaker patterns need more: a bank account number (IBAN) has to pass its
mod-97 check, and a national phone number needs a word such as "call" or "phone" nearby. All of it
runs as column expressions over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Context words are looked for this many characters before and after a candidate.
CONTEXT_CHARS = 40
# Extra kinds are reported from this score on.
MIN_SCORE = 0.6

SPAN = "struct<start:int,kind_order:int,end:int,kind:string,score:double>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits pass the checksum of payment cards."""
    digits = F.reverse(_digits(found))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(found: Column) -> Column:
    """Whether an IBAN passes its checksum."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(low, high)


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """What to look for. ``hint`` is a character every match holds, or a longer pattern found in
    every match; texts without it are not searched. ``base`` kinds are reported whatever their score."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    context: str
    score: float
    base: bool = False


# Runs start only where they can: at their first character or right after the match before, which
# keeps long runs of letters or digits linear.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), r"mail|contact|write", 0.8, True),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", ".", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), r"\bip\b|address|host|server", 0.7, True),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9]){13,}+", r"[0-9][\x20-]?[0-9]", lambda m: _digit_count(14, 19)(m) & luhn(m), r"card|visa|credit|payment", 0.7, True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _digit_count(10, 15), r"phone|call|tel|mobile|fax", 0.7, True),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", "[0-9]{2}", mod97, r"iban|bank|account", 0.6),
    Kind("local_phone", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])", "[0-9]{3}[.-][0-9]{4}", _digit_count(10, 10), r"phone|call|tel|mobile|fax", 0.3),
)


def _located(text: Column, kind: Kind, order: int, found: Column) -> Column:
    """Spans of the valid matches. The text between the matches gives their positions."""
    gaps = F.split(text, kind.pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.found)
        before = F.substring(text, F.greatest(F.lit(1), start + 1 - CONTEXT_CHARS), F.least(start, F.lit(CONTEXT_CHARS)))
        after = F.substring(text, end + 1, F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(before, F.lit("\n"), after)).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, F.lit(0.3 if kind.score < MIN_SCORE else 0.2)).otherwise(F.lit(0.0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        fits = kind.valid(pair.found) if kind.base else kind.valid(pair.found) & (score >= MIN_SCORE)
        spans = F.when(fits, F.concat(state.spans, F.array(span.cast(SPAN)))).otherwise(state.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("found")))
    return F.aggregate(pairs, empty, add, lambda state: state.spans)


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "spans", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add the personal data of each whole text as an array of spans, in order of start.

    A span holds ``start`` and ``end`` (characters, end exclusive), ``kind`` and ``score``.
    Matches of one kind never overlap; a match that fails its check is dropped. Extra kinds are
    left out where they overlap a base kind. Null and empty texts have no spans. All rows and
    columns stay; a column called like ``into`` is replaced.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast("array<string>")
    names = [f"__found_{k.name}" for k in kinds]
    found = documents.withColumns({
        name: F.when(value.contains(k.hint) if len(k.hint) == 1 else value.rlike(k.hint), F.regexp_extract_all(value, F.lit(k.pattern), F.lit(0))).otherwise(none)
        for name, k in zip(names, kinds)
    })
    no_span = F.array().cast(f"array<{SPAN}>")

    def spans(base: bool) -> Column:
        own = [F.when(F.size(n) > 0, _located(value, k, i, F.col(n))).otherwise(no_span) for i, (n, k) in enumerate(zip(names, kinds)) if k.base == base]
        return F.concat(*own) if own else no_span

    located = found.withColumns({"__base": spans(True), "__extra": spans(False)})
    apart = F.filter("__extra", lambda e: ~F.exists("__base", lambda b: (b.start < e.end) & (e.start < b.end)))
    return located.withColumn(into, F.array_sort(F.concat("__base", apart))).drop(*names, "__base", "__extra")


def redact(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace every span of personal data by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one mark, that of the first. Null texts stay null; all other columns
    and rows stay as they are.
    """
    found = find_personal_data(documents, text, "__spans", kinds)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        mark = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        kept = F.substring(F.col(text), state.at + 1, span.start - state.at)
        out = F.when(span.start >= state.at, F.concat(state.out, kept, mark)).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), out.alias("out"))

    clean = F.aggregate("__spans", start, add, lambda s: F.concat(s.out, F.substring(F.col(text), s.at + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("__spans") > 0, clean).otherwise(F.col(text))).drop("__spans")
