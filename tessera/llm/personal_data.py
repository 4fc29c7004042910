"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Each kind has a pattern. A match is a span of personal data when its score
reaches ``ACCEPT``: kinds that are plain enough, or whose checksum holds, reach
it alone; the weaker kinds (phone numbers without a country code, national
identity numbers) need a word such as "phone" shortly before them. Everything
runs as column expressions.

The text around the matches comes from splitting it at the same pattern, which
gives every match its position and lets redaction put the text together again.

Results for odd rows: a null text is read as empty and has no spans; very long
texts are searched to their end; equal rows give equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import free_name

ACCEPT = 50
CONTEXT = 30  # characters before a match in which context words count


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` is what a valid match has, ``boost`` what a context word adds."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: int = 60
    context: str = ""
    boost: int = 30


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def passes_luhn(found: Column) -> Column:
    """True where the digits of a text pass the Luhn check."""
    doubled = F.transform(_characters(F.reverse(_digits(found))), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def passes_mod97(found: Column) -> Column:
    """True where an account number passes the ISO 7064 check: letters count from 10, and the remainder is 1."""
    plain = F.regexp_replace(found, "[^0-9A-Z]", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = F.transform(_characters(turned), lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(c.cast("int")))
    return F.aggregate(value, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _small_parts(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _phone_length(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


# Repetitions are possessive and start only where a run of their characters starts, which finds the same matches in
# time linear in the text. A card number's whole chain of digits must have 12 to 19 of them.
BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", passes_luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length),
)
ADDED = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", passes_mod97),
    Kind("local_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", lambda m: F.lit(True), 30,
         r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|telefon|teléfono|téléphone)\b"),
    Kind("identity_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 30, r"(?i)\b(ssn|social security)\b"),
)
KINDS = BASE + ADDED


def _cut(text: Column, kind: Kind) -> Column:
    """The text as pieces: what stands before each match, and the match; the last piece has no match."""
    return F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))


def _accepted(piece: Column, kind: Kind) -> Column:
    near = F.substring(piece["before"], -CONTEXT, CONTEXT)
    score = F.lit(kind.score) + (F.when(near.rlike(kind.context), kind.boost).otherwise(0) if kind.context else F.lit(0))
    return piece["found"].isNotNull() & kind.valid(piece["found"]) & (score >= ACCEPT)


def _located(pieces: Column, kind: Kind, order: int) -> Column:
    """Accepted matches as (start, order, kind, end), counted in characters from 0."""
    empty = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(_accepted(piece, kind), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.size(pieces) > 1, found).otherwise(empty)


def find_spans(documents: DataFrame, *, text: str = "text", into: str = "spans", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``into``: all spans of personal data as (start, order, kind, end), sorted; ``end`` is exclusive.

    A column already named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    names = [free_name(documents, f"_{k.name}") for k in kinds]
    cut = documents.withColumns({n: _cut(whole, k) for n, k in zip(names, kinds, strict=True)})
    spans = [_located(F.col(n), k, i) for i, (n, k) in enumerate(zip(names, kinds, strict=True))]
    return cut.withColumn(into, F.array_sort(F.concat(*spans))).drop(*names)


def redact(documents: DataFrame, *, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace personal data in the text by its kind in brackets, such as ``[EMAIL]``; a null text stays null."""
    for kind in kinds:
        name = free_name(documents, f"_{kind.name}")
        documents = documents.withColumn(name, _cut(F.col(text), kind)).withColumn(
            text, F.when(F.size(name) > 1, _joined(F.col(name), kind)).otherwise(F.col(text))).drop(name)
    return documents


def _joined(pieces: Column, kind: Kind) -> Column:
    """The text of the pieces, with the kind's name for every accepted match."""
    return F.array_join(F.transform(pieces, lambda piece: F.concat(piece["before"], F.when(
        _accepted(piece, kind), f"[{kind.name.upper()}]").otherwise(F.coalesce(piece["found"], F.lit(""))))), "")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: spans of each base kind, a digest of those, and the list of all spans."""
    found = find_spans(documents.select("doc_id", "text"))
    counts = [_count(k.name).alias(f"n_{k.name}") for k in BASE]
    base = F.filter("spans", lambda s: s["order"] < len(BASE))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
