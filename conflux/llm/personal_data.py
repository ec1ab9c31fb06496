"""Finds personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans, which always count.  Looser patterns give
candidates: phone numbers without a country code and spelled-out e-mail
addresses.  Three labelers vote on base spans and candidates alike: the shape
of the value, a gazetteer (top-level domains, card issuers) and the words just
before it.  Expectation-maximisation estimates from the patterns of votes how
reliable each labeler is, and a logistic classifier trained on the resulting
labels decides which candidates are added.

Texts are only touched by Spark's own functions.  What reaches the driver is
one count for each pattern of votes, of which there are at most 27 a kind.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm.texts import read_table
from conflux.session import save_and_read

KINDS = ("email", "ip", "card", "phone")
MAIL, DIGIT_RUN = "[A-Za-z0-9._%+-]", "[0-9]"
#: Possessive forms of the patterns: they match the same text and never backtrack, however long it is.  A run of
#: characters is only tried from its start, or from the end of the match before.
BASE = {
    "email": rf"(?:\G|(?<!{MAIL})){MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)\b[a-z0-9][a-z0-9._%+-]{0,63} ?(?:\(at\)|\[at\]|\{at\}) ?[a-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]|\{dot\}|\.) ?[a-z0-9-]{1,63}){1,4}",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
DOMAINS = "com|org|net|edu|gov|info|biz|io|co|uk|de|fr|es|it|nl|eu|us|ca|au|ch|at|be|pl|se"
#: Words that announce a kind of personal data, and words that announce other numbers.
CUES = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|address|host|server|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta|payment",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|whatsapp",
}
OTHER_NUMBERS = "isbn|issn|invoice|order|version|serial|part|page|ref"
#: Probability from which a candidate is added.
SURE = 0.9


def _matches(text: Column, pattern: str, kind: str, base: bool) -> Column:
    """Spans of ``pattern``: start and end in code points, the value and the 40 characters before it."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<kind:string,base:boolean,start:int,end:int,value:string,before:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), F.lit(base).alias("base"), start.alias("start"), end.alias("end"),
            piece["value"].alias("value"), F.right(piece["gap"], F.lit(40)).alias("before"),
        )
        return F.when(piece["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))
        )

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _valid(span: Column) -> Column:
    """Whether a match of a base pattern passes the check of its kind."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(span["kind"] == "card", (count <= 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", count.between(9, 15))
        .otherwise(True)
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(span: Column) -> Column:
    """The labelers' votes on a span: for (1), against (-1) or none (0)."""
    kind, value, before = span["kind"], F.lower(span["value"]), F.lower(span["before"])
    digits = F.regexp_replace(value, "[^0-9]", "")
    domain = value.rlike(rf"(?:\.|dot[\)\]\}}]) ?(?:{DOMAINS})$")
    shape = _vote(span["base"] | (kind == "email") | digits.rlike("^[2-9][0-9]{2}[2-9]"), kind == "phone")
    known = (
        F.when(kind == "email", _vote(domain, ~domain))
        .when(kind == "card", _vote(digits.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6)"), F.lit(False)))
        .when(kind == "ip", _vote(~digits.rlike("^0"), digits.rlike("^0")))
        .otherwise(_vote(F.substring(digits, -7, 3) == "555", F.lit(False)))
    )
    cue = F.lit(False)
    for name, words in CUES.items():
        cue = cue | ((kind == name) & before.rlike(rf"\b(?:{words})"))
    return F.struct(shape.alias("shape"), known.alias("known"), _vote(cue, before.rlike(rf"\b(?:{OTHER_NUMBERS})")).alias("context"))


def estimate_labels(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that spans with a pattern of votes are personal data, by expectation-maximisation.

    Each labeler has its own chances of voting for, against or not at all on
    true and on false spans; the first guess is the mean vote.
    """
    truth = {p: min(0.95, max(0.05, 0.5 + sum(p) / (2 * len(p)))) for p in patterns}
    for _ in range(rounds):
        total = [1.0, 1.0]
        votes = [[{-1: 1.0, 0: 1.0, 1: 1.0} for _ in next(iter(patterns), ())] for _ in range(2)]
        for pattern, count in patterns.items():
            for label, share in enumerate((1 - truth[pattern], truth[pattern])):
                total[label] += share * count
                for labeler, vote in enumerate(pattern):
                    votes[label][labeler][vote] += share * count
        for pattern in patterns:
            odds = math.log(total[1] / total[0])
            for labeler, vote in enumerate(pattern):
                yes, no = votes[1][labeler], votes[0][labeler]
                odds += math.log(yes[vote] / sum(yes.values())) - math.log(no[vote] / sum(no.values()))
            truth[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def train_classifier(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Logistic probability of every possible pattern of votes, trained on the estimated labels."""
    truth, total = estimate_labels(patterns), sum(patterns.values())
    weights, constant = [0.0] * 3, 0.0

    def score(pattern: tuple[int, ...]) -> float:
        return 1 / (1 + math.exp(-constant - sum(w * v for w, v in zip(weights, pattern, strict=True))))

    for _ in range(500 if total else 0):
        errors = [(p, (truth[p] - score(p)) * n / total) for p, n in patterns.items()]
        weights = [w + 2 * (sum(e * p[k] for p, e in errors) - 0.001 * w) for k, w in enumerate(weights)]
        constant += 2 * sum(e for _, e in errors)
    return {p: score(p) for p in itertools.product((-1, 0, 1), repeat=3)}


def find_personal_data(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``spans`` (kind, base, start, end, value) of every row, ordered by kind and start.

    Offsets count code points and the end is exclusive.  A null or empty text
    has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col), text.alias("text"))
    base = [F.filter(_matches(F.col("text"), BASE[k], k, True), _valid).alias(f"base_{k}") for k in KINDS]
    loose = [_matches(F.col("text"), pattern, k, False).alias(f"loose_{k}") for k, pattern in LOOSE.items()]
    rows = rows.select(id_col, *base, *loose)
    rows = rows.select(id_col, F.concat(*(f"base_{k}" for k in KINDS)).alias("base"), F.concat(*(f"loose_{k}" for k in LOOSE)).alias("loose"))
    apart = F.filter("loose", lambda x: ~F.exists("base", lambda b: (x["start"] < b["end"]) & (b["start"] < x["end"])))
    voted = F.transform(F.concat("base", apart), lambda x: x.withField("votes", _votes(x)))
    rows = save_and_read(rows.select(id_col, voted.alias("spans")), "spans")

    votes = rows.select(F.explode("spans.votes").alias("v")).groupBy("v.shape", "v.known", "v.context").count().collect()
    scores = train_classifier({(r["shape"], r["known"], r["context"]): r["count"] for r in votes})
    accepted = [F.lit(",".join(map(str, pattern))) for pattern, p in scores.items() if p >= SURE]
    sure = F.array(*accepted).cast("array<string>")

    def accept(span: Column) -> Column:
        votes = [span["votes"][name].cast("string") for name in ("shape", "known", "context")]
        return span["base"] | F.array_contains(sure, F.concat_ws(",", *votes))

    kept = F.filter("spans", accept)
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(kept, lambda x: F.struct(
        F.array_position(order, x["kind"]).alias("order"), x["start"].alias("start"), x["end"].alias("end"),
        x["kind"].alias("kind"), x["base"].alias("base"), x["value"].alias("value"),
    ))
    return rows.select(id_col, F.array_sort(keyed).alias("spans"))


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts of base spans by kind, their digest, and all spans of every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda x: x["base"])
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [F.array_size(F.array_remove(F.transform(kinds, _is(k)), False)).cast("long").alias(f"n_{k}") for k in KINDS]
    digest = F.sha2(_listed(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))


def _is(kind: str):
    return lambda name: name == kind


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    one = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
    return F.array_join(one, ",")
