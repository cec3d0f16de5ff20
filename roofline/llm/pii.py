"""Personal data and credentials in text, by weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed rules. Credentials
have no fixed form, so several labelers vote on every candidate: known key
formats, the mix of letters and digits, a gazetteer of terms, and the context.
Expectation-maximisation over the counts of vote patterns estimates how far
each labeler can be trusted, without any labelled data. The resulting
probabilities train a logistic classifier over the candidate's shape, which
decides. Only DataFrame operations touch the texts; the models are fitted where
the job starts, from a table of counts whose size does not depend on the data.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

# Possessive quantifiers and look-behinds make every search linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: A whole run of digits, singly parted by blanks or hyphens, of 13 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Candidates for credentials: long runs that hold a letter and a digit.
RUN = "A-Za-z0-9_+/=:-"
KEY = rf"(?<![{RUN}])(?=[^0-9\s]*[0-9])(?=[^A-Za-z\s]*[A-Za-z])[{RUN}]{{12,}}+"

KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "secret": KEY}
BASE = ("email", "ip", "card", "phone")

#: Prefixes and lengths that issuers of access keys publish, and plain digests.
FORMATS = (
    r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|sk[-_][A-Za-z0-9_-]{16,}"
    r"|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|(?:[0-9a-f]{8}){3,8})$"
)
#: Terms that name a credential, and terms that name something harmless.
TERMS = r"(?i)passw|pwd|secret|token|api.?key|auth|credential|private.?key"
HARMLESS = r"(?i)^https?:|^www|^isbn|^doi:|^[0-9]{4}-[0-9]{2}-[0-9]{2}"

VOTES = ("format", "mixture", "term", "context")
SHAPES = ("known", "turns", "named", "assigned", "quoted", "long", "one_case", "digits")


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind: array of (kind, k, gap, left, right, match).

    ``gap`` counts the characters since the match before, from which the place
    follows; ``left`` and ``right`` are the text around it.
    """
    pattern = KINDS[kind]
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(
        F.arrays_zip(found.alias("match"), gaps.alias("before"), F.slice(gaps, 2, F.size(gaps)).alias("after")),
        lambda m, k: F.struct(
            F.lit(kind).alias("kind"),
            k.alias("k"),
            F.length(m["before"]).alias("gap"),
            F.right(m["before"], F.lit(24)).alias("left"),
            F.left(m["after"], F.lit(4)).alias("right"),
            m["match"].alias("match"),
        ),
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: row (number), doc_id, found.

    Written once: later steps use the row numbers given here.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.filter(
        F.concat(*[matches(text, kind) for kind in KINDS]), lambda m: m["match"].isNotNull()
    )
    return stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id"),
            # Every kind holds a digit or an @.
            F.when(text.rlike("[0-9@]"), every).alias("found"),
        ),
        "pii",
    )


def valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    luhn = F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int")).otherwise(
                2 * F.try_to_number(d, F.lit("9")).cast("int") - F.when(d > "4", 9).otherwise(0)
            ),
        ),
        F.lit(0),
        lambda total, d: total + F.coalesce(d, F.lit(0)),
    )
    part = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", luhn % 10 == 0)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def spans_of(found: DataFrame) -> DataFrame:
    """Valid matches, one a row: row, kind, start, stop, left, right, match."""
    upto = Window.partitionBy("row", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (
        found.select("row", F.explode("found").alias("m"))
        .select("row", "m.*")
        .withColumn("stop", F.sum(F.col("gap") + F.length("match")).over(upto))
        .withColumn("start", F.col("stop") - F.length("match"))
        .where(valid(F.col("kind"), F.col("match")))
        # The parts of an address are no keys.
        .where((F.col("kind") != "secret") | ~(F.col("left").endswith("@") | F.col("right").startswith("@")))
    )


def with_votes(spans: DataFrame) -> DataFrame:
    """Votes of the labelers (1, 0, -1 against) and the shape of candidates."""
    word, left = F.col("match"), F.col("left")
    turns = word.rlike(r"(?:[0-9]+[A-Za-z]+){3}")
    named = word.rlike(TERMS) | left.rlike(TERMS)
    assigned = word.rlike(r"^[A-Za-z_]+[=:].") | left.rlike(r"[=:]\s*[\"']?$")
    quoted = left.rlike("[\"'`]$")
    known = word.rlike(FORMATS)
    plain = word.rlike(r"^[A-Za-z]+[-_]?[0-9]{1,4}$|^[A-Za-z]+(?:[-/][A-Za-z0-9]{1,9})+$")
    values = {
        "format": F.when(known, 1).otherwise(0),
        "mixture": F.when(turns, 1).when(plain, -1).otherwise(0),
        "term": F.when(named, 1).when(word.rlike(HARMLESS), -1).otherwise(0),
        "context": F.when(assigned | quoted, 1).when(plain & left.rlike(r"[a-z,] $"), -1).otherwise(0),
        "known": known,
        "turns": turns,
        "named": named,
        "assigned": assigned,
        "quoted": quoted,
        "long": F.length(word) >= 20,
        "one_case": (word == F.upper(word)) | (word == F.lower(word)),
        "digits": F.length(F.regexp_replace(word, "[^0-9]", "")) * 4 >= F.length(word),
    }
    return spans.withColumns({k: v.cast("int") for k, v in values.items()})


def estimate(patterns: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a candidate with given votes is a credential.

    Each labeler has its own chance of each vote for either class; the chances
    and the share of credentials are fitted by expectation-maximisation.
    """
    belief = {v: 1 / (1 + math.exp(-2.0 * sum(v) + 1.0)) for v in patterns}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        votes = [[defaultdict(lambda: 0.1) for _ in VOTES] for _ in mass]
        for v, n in patterns.items():
            for y, p in enumerate((1 - belief[v], belief[v])):
                mass[y] += n * p
                for k, x in enumerate(v):
                    votes[y][k][x] += n * p
        for v in patterns:
            score = [
                math.log(mass[y]) + sum(math.log(votes[y][k][x] / (mass[y] - 0.7)) for k, x in enumerate(v))
                for y in (0, 1)
            ]
            belief[v] = 1 / (1 + math.exp(max(-50.0, min(50.0, score[0] - score[1]))))
    return belief


def train(rows: list[tuple[tuple, float, float]], rounds: int = 400) -> list[float]:
    """Weights (the last one constant) of a logistic classifier.

    ``rows`` holds shapes with the number of candidates and their probability.
    """
    total = sum(n for _, n, _ in rows) or 1.0
    weights = [0.0] * (len(SHAPES) + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for shape, n, p in rows:
            x = (*shape, 1)
            error = 1 / (1 + math.exp(-sum(w * a for w, a in zip(weights, x)))) - p
            for k, a in enumerate(x):
                slope[k] += error * a * n / total
        weights = [w - 2.0 * g for w, g in zip(weights, slope)]
    return weights


def fit(candidates: DataFrame) -> list[float]:
    """The final classifier, from counts over all candidates.

    There are at most 3 ** 4 vote patterns and 2 ** 8 shapes to collect.
    """
    counts = [tuple(r) for r in candidates.groupBy(*VOTES, *SHAPES).count().orderBy(*VOTES, *SHAPES).collect()]
    patterns: dict[tuple, float] = defaultdict(float)
    for r in counts:
        patterns[r[: len(VOTES)]] += r[-1]
    belief = estimate(patterns)
    return train([(r[len(VOTES) : -1], r[-1], belief[r[: len(VOTES)]]) for r in counts])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans in every row of ``docs``: doc_id and spans.

    ``spans`` is an array of (place of the kind in KINDS, start, stop, kind) in
    that order, in code points, the end exclusive. A null text counts as empty;
    rows without a find have an empty array; null ids and repeated rows are
    kept as they are; other columns are ignored.
    """
    found = find_candidates(docs)
    spans = with_votes(spans_of(found))
    spans = stored(spans.select("row", "kind", "start", "stop", *VOTES, *SHAPES), "pii-spans")
    weights = fit(spans.where("kind = 'secret'"))
    score = sum((F.col(s) * F.lit(w) for s, w in zip(SHAPES, weights)), F.lit(weights[-1]))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    kept = (
        spans.where((F.col("kind") != "secret") | (score > 0))
        .groupBy(F.col("row").alias("of"))
        .agg(F.sort_array(F.collect_list(F.struct(order.alias("place"), "start", "stop", "kind"))).alias("spans"))
    )
    return found.join(kept, F.col("row") == F.col("of"), "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(kept.schema["spans"].dataType)).alias("spans")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(joined(F.filter("spans", lambda s: s["place"] <= len(BASE))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("secret").alias("n_secret"),
    )
