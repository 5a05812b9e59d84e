"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything here is Spark SQL expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.matches import bound, located, piece, running, text_blocks

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    A text without the character class sign is not searched. score is that of a span whose check holds; a context word within reach adds
    CONTEXT_BONUS. Repetitions are possessive where nothing can follow them, and
    a match begins only where a run of its characters begins, so long texts are
    read in linear time.
    """

    name: str
    sign: str
    pattern: str
    score: float
    context: str


#: Length of account numbers (IBAN) by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of exactly their country's length, in groups of four or in one; other countries' have any length."""
    known = [
        rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in IBAN_COUNTRIES.items()
    ]
    other = rf"(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


EMAIL_CHARS = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{EMAIL_CHARS})){EMAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 1.0, "mail|contact"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.8, r"\bip\b|address|host|server"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", 0.9, "card|visa|credit|payment"),
    Kind("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.8, "phone|call|tel|mobile"),
    Kind("iban", "[0-9]", _iban_pattern(), 0.9, "iban|bank|account|konto"),
    Kind("ssn", "[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security"),
)
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every second digit counts double."""
    back = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(back, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0))),
        F.lit(0),
        lambda a, d: a + F.coalesce(d, F.lit(0)),
    )
    return total % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes ISO 7064 mod 97-10: four characters move to the end, letters count 10 to 35."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    values = F.transform(turned, lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _holds(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return F.length(F.replace(match, F.lit(" "), F.lit(""))).between(15, 34) & mod97(match)
    if kind == "ssn":
        return ~match.rlike("^(000|666|9)|-00-|-0000$")
    return F.lit(True)


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda m: _holds(kind, m["match"])


def _scored(blocks: Column, order: int, kind: Kind) -> Callable[[Column], Column]:
    """Turns a checked match into a span whose score counts the words around it."""

    def span(match: Column) -> Column:
        start, end = match["start"], match["start"] + F.length(match["match"])
        near = F.lower(piece(blocks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), end + CONTEXT_CHARS))
        bonus = F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.least(F.lit(1.0), kind.score + bonus).alias("score"))

    return span


SPAN = "struct<kind:string,start:int,end:int,score:double>"


def with_spans(documents: DataFrame) -> DataFrame:
    """Adds pii_spans: the personal data in each whole text, ordered by start and then by KINDS.

    A span has a kind, start and end (in code points from 0, end exclusive) and a
    score. Matches of one kind do not overlap; those of different kinds may. A match
    that fails its check is dropped and its characters are not tried again. A null
    text has no spans. A column that is already named pii_spans is replaced.
    """
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in documents.columns):
        prefix += "_"
    names = [f"{prefix}{kind.name}" for kind in KINDS]
    text, blocks = F.coalesce("text", F.lit("")), f"{prefix}blocks"
    out = documents.drop("pii_spans")
    for kind, name in zip(KINDS, names, strict=True):
        out = out.withColumn(name, F.when(text.rlike(kind.sign), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
    out = out.withColumn(blocks, F.when(F.greatest(*[F.size(n) for n in names]) > 0, text_blocks(text)))
    for order, (kind, name) in enumerate(zip(KINDS, names, strict=True)):
        placed = F.filter(located(text, F.col(name), kind.pattern), _check(kind.name))
        spans = F.filter(F.transform(placed, _scored(F.col(blocks), order, kind)), lambda s: s["score"] >= MIN_SCORE)
        out = out.withColumn(name, F.when(F.size(name) > 0, spans))
    every = F.array_sort(F.flatten(F.array_compact(F.array(*names))))
    kinds = F.array(*[F.lit(k.name) for k in KINDS])
    every = F.transform(every, lambda s: F.struct(kinds[s["order"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return out.withColumn("pii_spans", every.cast(f"array<{SPAN}>")).drop(blocks, *names)


def mask(documents: DataFrame) -> DataFrame:
    """Replaces every span of personal data in text by its kind in angle brackets, such as <email>.

    Overlapping spans become one mark with the kind of the first. n_chars, where
    present, follows the new text. Texts without spans, null ones too, stay as they are.
    """

    def masked_text(blocks: Column) -> Column:
        # A span opens a mark unless an earlier one reaches into it.
        reach = running(F.transform("pii_spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        spans = F.zip_with("pii_spans", reach, lambda s, before: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), before.alias("before")))
        marks = F.filter(spans, lambda s: s["start"] >= s["before"])
        parts = F.transform(marks, lambda s: F.concat(piece(blocks, s["before"], s["start"]), F.lit("<"), s["kind"], F.lit(">")))
        last = F.array_max(F.transform("pii_spans", lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), piece(blocks, last, F.length("text")))

    found, some = with_spans(documents), F.size("pii_spans") > 0
    masked = found.withColumn("text", F.when(some, bound(text_blocks(F.col("text")), masked_text)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.when(some, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return masked.select(documents.columns)


def span_digest(documents: DataFrame) -> DataFrame:
    """Per document the number of e-mail, IP, card and phone spans, a SHA-256 of those, and all spans as text."""
    found = with_spans(documents)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = [k.name for k in KINDS[:4]]
    counts = [F.expr(f"cast(size(filter(pii_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in base]
    digest = F.sha2(listed(F.filter("pii_spans", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))
