"""Secrets in texts: a pattern proposes keys and tokens, and a random forest removes the false findings.

Everything on the executors is Spark SQL and Spark ML; no Python runs there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.matches import bound, located, piece, text_blocks

CHARS = "A-Za-z0-9+/_=-"
#: A credential's name and what stands between it and its value: = or :, also in JSON and headers, or a URL's way to its user part.
NAME = r"(?:token|secret|key|passw(?:or)?d|passphrase|pwd|credential)s?+[0-9]*+(?:[_-][a-z0-9_-]{0,24}+)?+"
ASSIGN = r"\\?+[\"']?+\s*+(?:=>|:=|==?+|:)\s*+\\?+[\"']?+"
NAMED = rf"(?i:{NAME}{ASSIGN}|authorization{ASSIGN}(?:(?:basic|bearer|digest|token|apikey)\s++)?+|bearer\s++)"
USER_PART = r"://(?:[^\s/:@]*+:)?+"
#: The whole value: up to the closing quote, or up to a blank, the next parameter of a URL or the next name; a sentence's last mark is not part of it.
VALUE = (
    r"(?:(?<=\\\")[^\"\\\r\n]++(?=\\\")|(?<=[^\\]\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')"
    rf"|(?![\"'])(?:(?![\"']?+[.,;]?+(?:\s|$))(?!,[\"'])(?!&[A-Za-z0-9_.-]++=)(?!{NAMED})\S)++)"
)
#: Keys that their form alone gives away: those of AWS, GitHub, Slack, Stripe and Google, and signed web tokens.
KNOWN_KEY = (
    r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abeoprs]-[A-Za-z0-9-]{10,}+|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}+"
    r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)"
)
#: Runs of at least 16 characters of keys and tokens, one of them a digit, that end before a credential's name.
RUN = rf"(?=[A-Za-z+/_=-]*+[0-9])(?=(?:(?!{NAMED})[A-Za-z+/_=-])*+[0-9])(?:(?!{NAMED})[{CHARS}]){{16,}}+"
CANDIDATE = rf"{NAMED}{VALUE}|{USER_PART}[^\s/]*[^\s/@](?=@)|(?<![{CHARS}])(?:{KNOWN_KEY}(?![{CHARS}])|{RUN})"
CONTEXT_CHARS = 40
CREDENTIAL = "token|secret|key|passw|passphrase|pwd|auth|bearer|credential"
#: Numbers, dates and versions, words with a short number, and values of up to six characters.
ORDINARY = r"^(?:[0-9.,:/_+-]+|\p{L}+[_-]?[0-9]{0,4}|.{1,6})$"
#: Names that only go before secrets.
PASSWORD = r"(?:passw(?:or)?d|passphrase|pwd|secret|credential|bearer|authorization)[^\s]{0,24}\s*\S{0,4}\s*[\"']?(?:basic\s+|token\s+)?$|://[^\s/]*$"
#: Words and short numbers joined by slashes, dashes or underscores, as in paths and titles.
PATH = r"^[/_=+-]*(?:[A-Za-z]+|[0-9]{1,8})(?:[/_=+-]+(?:[A-Za-z]+|[0-9]{1,8}))+[/_=+-]*$"
CHECKSUM = r"\b(?:commit|sha-?[0-9]*|md5|checksum|digest|uuid|etag|revision)[\"']?\s*[=:]?\s*[\"']?$"
REFERENCE = "commit|sha|checksum|uuid|digest|version|page|http"


@dataclass(frozen=True)
class SecretModel:
    """The forest (or a fixed score, if the findings were all alike) and the pattern of its dictionary's words."""

    forest: RandomForestClassificationModel | None
    constant: float
    dictionary: str


def candidates(documents: DataFrame) -> DataFrame:
    """Possible secrets of every whole text: doc_id, start, end, candidate, and the text before and after.

    These are whole values after a credential's name, of any length and characters,
    user parts of URLs, keys of known forms, and long runs that hold a digit.
    Positions are code points from 0, end exclusive. Null texts have none.
    """
    def described(blocks: Column) -> Column:
        def one(m: Column) -> Column:
            lead = F.length(F.regexp_extract(m["match"], f"^(?:{NAMED}|{USER_PART})", 0))
            start, end = m["start"] + lead, m["start"] + F.length(m["match"])
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                F.substring(m["match"], lead + 1, F.length(m["match"])).alias("candidate"),
                F.lower(piece(blocks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start)).alias("before"),
                F.lower(piece(blocks, end, end + CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(located(F.col("text"), F.col("found"), CANDIDATE), one)

    found = documents.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found")).where(F.size("found") > 0)
    return found.select("doc_id", bound(text_blocks(F.col("text")), described).alias("candidates")).select("doc_id", F.inline("candidates"))


def is_named() -> Column:
    """Whether a candidate is the value after a credential's name or the password of a URL."""
    return F.col("before").rlike(rf"(?:{NAMED}|://[^\s/:@]*+:)$")


def is_secret() -> Column:
    """A first label for candidates that nobody has reviewed; null where neither answer is clear.

    True for keys of known forms, and for values after a credential's name that look like
    nothing else. False for numbers, dates, short codes and numbered words after a mere
    "key" or "token", which many texts use for other things, and for numbers, paths and
    checksums without any name. A password may be any word, so those stay open.
    """
    word, before, named = F.col("candidate"), F.col("before"), is_named()
    ordinary = word.rlike(ORDINARY)
    return (
        F.when(word.rlike(f"^{KNOWN_KEY}$"), True)
        .when(named & ~ordinary, True)
        .when(named & ~before.rlike(PASSWORD), False)
        .when(~named & (word.rlike("^[0-9=_+/-]+$") | word.rlike(PATH) | before.rlike(CHECKSUM)), False)
    )


def features(dictionary: str) -> dict[str, Column]:
    """What the forest sees of a candidate: length, character transitions, dictionary coverage, path and neighbouring words."""
    word, lower = F.col("candidate"), F.lower("candidate")
    size = F.length("candidate")

    def share(pattern: str, of: Column = word) -> Column:
        return F.regexp_count(of, F.lit(pattern)) / size

    return {
        "length": size.cast("double"),
        "letter_digit": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_consonant": share("[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])", lower),
        "digits": share("[0-9]"),
        "dictionary": 1 - F.length(F.regexp_replace(lower, dictionary, "")) / size,
        "path": share("[/_-]"),
        "inside_path": F.col("before").rlike(r"[/.:@]$").cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "credential_word": F.col("before").rlike(CREDENTIAL).cast("double"),
        "reference_word": F.concat_ws(" ", "before", "after").rlike(REFERENCE).cast("double"),
    }


def _assembled(rows: DataFrame, dictionary: str) -> DataFrame:
    columns = features(dictionary)
    return VectorAssembler(inputCols=[f"f_{c}" for c in columns], outputCol="features").transform(rows.withColumns({f"f_{k}": v for k, v in columns.items()}))


def train_forest(findings: DataFrame, max_findings: int = 20_000, dictionary_words: int = 150) -> SecretModel:
    """Fits the forest on findings: the columns of candidates and is_secret.

    At most about max_findings are used, chosen by a hash. The dictionary holds the
    most frequent words next to the candidates. Findings without a label are left
    out; if all are labelled alike, or there are none, every candidate gets that
    label's score (1 without findings).
    """
    findings = findings.where("is_secret is not null")
    counts = {r["is_secret"]: r["count"] for r in findings.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        return SecretModel(None, float(next(iter(counts), True)), "$^")
    words = findings.select(F.explode(F.split(F.concat_ws(" ", "before", "after"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(dictionary_words).collect()
    dictionary = "|".join(sorted((r["word"] for r in common), key=lambda w: (-len(w), w))) or "$^"
    share = min(1.0, max_findings / sum(counts.values()))
    sample = findings.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1_000_000)) < share * 1_000_000)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8, seed=7)
    return SecretModel(forest.fit(_assembled(sample, dictionary).select("features", F.col("is_secret").cast("double").alias("label"))), 0.0, dictionary)


def find_secrets(found: DataFrame, model: SecretModel, min_score: float = 0.5) -> DataFrame:
    """The candidates that the forest confirms: doc_id, start, end and score, not the secrets themselves."""
    if model.forest is None:
        scored = found.withColumn("score", F.lit(model.constant))
    else:
        scored = model.forest.transform(_assembled(found, model.dictionary)).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= min_score).select("doc_id", "start", "end", "score")
