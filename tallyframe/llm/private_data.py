"""Find personal data in text by weak supervision, in DataFrame expressions only.

Four kinds have exact patterns: e-mail and IP addresses, payment cards and
international phone numbers. Their matches are always reported. Two looser kinds,
phone numbers without a country code and e-mail addresses with a spelled-out
"at", are only candidates: labelers vote on each by its shape, by a gazetteer
and by the words before it. Expectation-maximisation over the counts of equal
votes estimates how far each labeler can be trusted; a logistic classifier
learns from the resulting probabilities, and candidates it is sure of are added.

Texts are read once. Only counts of vote patterns, at most 2^(labelers +
features) rows for each kind, reach Spark's driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import persisted

# Base patterns. Each equals the plain form beside it, written so that it neither backtracks nor recurses
# over long runs: possessive repeats, and a start only where a run starts or the last match ended.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match of a kind holds.
NEEDS = {"email": "@", "phone": "+"}
CANDIDATES = {
    "local_phone": r"(?<![0-9A-Za-z+.,@_/-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,13}+(?![0-9A-Za-z@_/-]|[.,][0-9])",
    "spelled_email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[(\[{]at[)\]}]\x20?[a-z0-9-]++(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[a-z0-9-]++)++",
}
# Labelers: (what they read, pattern, their vote). A labeler whose pattern isn't found abstains.
LABELERS = {
    "local_phone": [
        ("value", r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$|^0[0-9]{1,4}[ .-][0-9]", True),
        ("value", r"^[0-9]+$|^(?:19|20)[0-9]{2}[ .-]|[ .-](?:19|20)[0-9]{2}$", False),
        ("value", r"^\(?(?:0[67]|01[567]|800|888|877|866|555)", True),  # gazetteer: mobile, free and directory prefixes
        ("before", r"(?i)\b(?:tel|phone|call|fax|mobile|cell|telefon|téléphone|teléfono|appelez|anrufen|llame)[^\n]{0,12}$", True),
        ("before", r"(?i)\b(?:isbn|issn|order|invoice|id|ref|version|page|seite|no|nr|número|commande)\b[^\n]{0,6}$", False),
    ],
    "spelled_email": [
        ("value", r"(?i)[(\[{]dot[)\]}]", True),
        ("value", r"^[0-9]|\s\S+\s\S+\s\S+\s\S+\s", False),
        ("value", r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", True),  # gazetteer: top-level domains
        ("before", r"(?i)\b(?:e-?mail|mail|contact|write|courriel|correo|kontakt|schreib)[^\n]{0,16}$", True),
        ("before", r"(?i)\b(?:look|meet|arrive)[^\n]{0,6}$", False),
    ],
}
# What the classifier sees of a candidate besides the votes.
FEATURES = {
    "local_phone": [r"[ .-]", r"^\(", r"^0", r"^(?:[^0-9]*[0-9]){10}[^0-9]*$", r"^(?:[^0-9]*[0-9]){12}"],
    "spelled_email": [r"\s", r"[0-9]", r"\.", r"[\[{]", r"^.{40}"],
}
SURE = 0.9

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _with_spans(df: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    """``df`` with the matches of a pattern added: start, end (code points, end exclusive), value, and the 40 characters before."""
    hits, gaps = f"_{name}_hits", f"_{name}_gaps"
    needed = F.contains(F.col(text), F.lit(NEEDS[name])) if name in NEEDS else F.col(text).rlike("[0-9]" if "email" not in name else r"[(\[{][aA][tT]")
    df = df.withColumn(hits, F.when(needed, F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))))
    df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.split(F.col(text), pattern, -1)))
    walk = f"""CASE WHEN {gaps} IS NULL THEN CAST(array() AS {_SPANS}) ELSE aggregate(
        sequence(0, size({hits}) - 1),
        named_struct('pos', 0, 'found', CAST(array() AS {_SPANS})),
        (a, i) -> named_struct(
            'pos', a.pos + length({gaps}[i]) + length({hits}[i]),
            'found', array_append(a.found, named_struct(
                'start', a.pos + length({gaps}[i]), 'end', a.pos + length({gaps}[i]) + length({hits}[i]),
                'value', {hits}[i], 'before', right({gaps}[i], 40)))),
        a -> a.found) END"""
    return df.withColumn(name, F.expr(walk)).drop(hits, gaps)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the digits pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def worth(i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


_VALID = {
    "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255)),
    "card": lambda s: _luhn(s["value"]),
    "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
}


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_votes(counts: dict[tuple[int, ...], int], votes: list[bool], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Chance that candidates with each pattern of votes are real, by expectation-maximisation.

    ``counts`` maps patterns (1 where a labeler voted, 0 where it abstained) to
    candidates; ``votes`` says what each labeler votes for. Every labeler
    starts out as right in four votes of five, and that belief keeps the weight of ten candidates.
    """
    prior, real, false = 0.3, [0.4 if v else 0.1 for v in votes], [0.1 if v else 0.4 for v in votes]
    believed = (real, false)
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for pattern in counts:
            odds = math.log(prior / (1 - prior))
            for voted, r, f in zip(pattern, real, false):
                odds += math.log(r / f) if voted else math.log((1 - r) / (1 - f))
            chance[pattern] = _sigmoid(odds)
        yes = sum(n * chance[p] for p, n in counts.items())
        no = sum(counts.values()) - yes
        prior = (yes + 3) / (yes + no + 10)
        real = [(sum(n * chance[p] * p[j] for p, n in counts.items()) + 10 * believed[0][j]) / (yes + 10) for j in range(len(votes))]
        false = [(sum(n * (1 - chance[p]) * p[j] for p, n in counts.items()) + 10 * believed[1][j]) / (no + 10) for j in range(len(votes))]
    return chance


def fit_classifier(rows: list[tuple[tuple[int, ...], float, int]], rounds: int = 300) -> list[float]:
    """Weights of a logistic classifier, the constant last, from (inputs, chance of being real, candidates)."""
    weights = [0.0] * (len(rows[0][0]) + 1)
    total = sum(n for _, _, n in rows)
    for _ in range(rounds):
        step = [-0.001 * w for w in weights]
        for inputs, chance, n in rows:
            error = n / total * (chance - _sigmoid(weights[-1] + sum(w for w, x in zip(weights, inputs) if x)))
            for j, x in enumerate((*inputs, 1)):
                step[j] += error * x
        weights = [w + 2.0 * s for w, s in zip(weights, step)]
    return weights


def find_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Personal data in each text: the columns of ``docs`` but ``text``, with an array column for each kind.

    Each array holds (start, end, value) in order of start: email, ip, card and
    phone by their patterns alone, local_phone and spelled_email as the
    classifier decides. Positions count code points; the end is exclusive. A
    null or empty text has none. Rows that repeat are handled one by one.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in (*PATTERNS, *CANDIDATES)]
    found = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    for name, pattern in (PATTERNS | CANDIDATES).items():
        found = _with_spans(found, "_text", name, pattern)
    for name, valid in _VALID.items():
        found = found.withColumn(name, F.filter(name, valid))
    base = F.concat(*PATTERNS)
    for name in CANDIDATES:
        apart = F.filter(name, lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
        seen = [(field, pattern) for field, pattern, _ in LABELERS[name]] + [("value", pattern) for pattern in FEATURES[name]]
        judged = lambda c: F.struct(c["start"], c["end"], c["value"], F.array(*[c[field].rlike(p).cast("int") for field, p in seen]).alias("inputs"))
        found = found.withColumn(name, F.when(F.size(name) > 0, F.transform(apart, judged)))
    found = persisted(found.drop("_text"))  # spans only; the texts aren't read again

    for name, labelers in LABELERS.items():
        patterns = found.where(F.size(name) > 0).select(F.explode(f"{name}.inputs").alias("inputs")).groupBy("inputs").count().collect()
        if patterns:
            counts: dict[tuple[int, ...], int] = {}
            for r in patterns:
                votes = tuple(r.inputs[: len(labelers)])
                counts[votes] = counts.get(votes, 0) + r["count"]
            chance = estimate_votes(counts, [v for _, _, v in labelers])
            ordered = sorted((tuple(r.inputs), chance[tuple(r.inputs[: len(labelers)])], r["count"]) for r in patterns)
            weights = F.array(*[F.lit(w) for w in fit_classifier(ordered)])
            sure = lambda c: F.aggregate(F.zip_with(F.array_append(c["inputs"], F.lit(1)), weights, lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x) >= math.log(SURE / (1 - SURE))
            found = found.withColumn(name, F.filter(F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType)), sure))
    plain = lambda name: F.coalesce(F.transform(name, lambda s: F.struct(s["start"], s["end"], s["value"])), F.array().cast("array<struct<start:int,end:int,value:string>>"))
    return found.select(*kept, *[plain(name).alias(name) for name in (*PATTERNS, *CANDIDATES)])
