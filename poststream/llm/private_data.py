"""Find personal data and secrets in texts with fixed rules and boosted trees.

Strict rules find well-formed e-mail and IP addresses, card and phone numbers.
Generators with high recall then propose further, overlapping spans: bare runs
of digits, local phone numbers and long tokens.  Check digits, known formats and
the words before them settle the certain ones.  Boosted trees, taught by these,
score the others by format, and a threshold calibrated on held-out documents
selects those to redact.  Everything, the trees included, is a column expression, so
texts are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poststream.operators.common import with_value

KINDS = ["email", "ip", "card", "phone", "secret"]
# Possessive forms and look-behinds give the leftmost matches in linear time:
# a match starts where its run of characters does, or where the last one ended.
# A look-ahead comes first where it rejects most places at once.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "card": r"(?=[0-9])(?<![0-9])[0-9]{12,19}(?![0-9])",
    "phone": r"(?=[(0-9])(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,40}+[0-9])[A-Za-z0-9_+/-]{20,}+",
}
# Quick tests for the slow patterns, which try every word: a text that fails has no match.
# Long tokens are looked for from their first digit on, as most words have none.
HINTS = {
    "email": "@",
    "secret": r"[0-9][A-Za-z0-9_+/-]*+(?<=[A-Za-z0-9_+/-]{20})",
}
# Tokens whose issuer marks them as keys.
KEY_FORMATS = r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})$"
# What stands before a secret that a program assigns, and before long tokens that are public.
ASSIGNED = r"(?i)(token|secret|key|password|passwd|pwd|auth)[\"']?\s*[=:]\s*[\"']?$"
PUBLIC = r"(?i)((?<![a-z])(build|commit|revision|version|sha-?[0-9]*|md5|checksum|digest)[\"']?\s*[=:]?\s*[\"']?|(://|www\.)\S*)$"
# Words before phone numbers, and before numbers that only look like them.
CALLED = r"(?i)(?<![a-z])(call|dial|phone|telephone|tel|mobile|cell|fax|telefon|handy|mobil|t\u00e9l|t\u00e9l\u00e9phone|tel\u00e9fono|m\u00f3vil)(?![a-z])[^0-9a-z]{0,4}((at|us|me|no|number|is)[^0-9a-z]{1,3}){0,2}$"
NUMBERED = r"(?i)(?<![a-z])(order|invoice|part|item|serial|isbn|sku|ticket|model|version)(?![a-z])[^0-9a-z]{0,4}((no|number|is)[^0-9a-z]{1,3}){0,2}$"
CONTEXT_CHARS = 24
FEATURES = ["digits", "chars", "letters", "capitals", "other", "dots", "quoted", "digits_before"]

TREES, DEPTH = 8, 3
PRECISION = 0.95


def matches(text: Column, pattern: str, hint: str | None = None) -> Column:
    """Successive matches with their start and end in code points.

    Only texts in which ``hint`` is found are searched, and only those with a match are split to place it.
    """
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if hint:
        values = F.when(~text.rlike(hint), F.array().cast("array<string>")).otherwise(values)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("found"))

    def placed(values: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
        found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])
        return F.when(F.size(values) == 0, empty).otherwise(F.filter(found, lambda m: m["value"].isNotNull()))

    return with_value(values, placed)


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    value, count = match["value"], F.length(_digits(match["value"]))
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*([1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(\.|$)")
    if kind == "card":
        return F.when(count.between(12, 19), luhn(_digits(value))).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def _span(match: Column, kind: Column) -> list[Column]:
    return [match["start"].alias("start"), kind.alias("kind"), match["end"].alias("end")]


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(*_span(m, F.lit(KINDS.index(kind)))))


def rule_spans(text: Column) -> Column:
    """Spans (start, kind as a place in ``KINDS``, end) that the strict rules find."""
    own = [_spans(k, F.filter(matches(text, p, HINTS.get(k)), partial(_valid, k))) for k, p in RULES.items()]
    return F.array_sort(F.concat(*own))


def candidates(text: Column) -> Column:
    """Spans that the generators propose, each with its features.

    ``known`` tells whether a span is private where that is certain, and is null elsewhere.
    """

    def placed(m: Column) -> Column:
        before = F.substr(text, F.greatest(m["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(m["start"], F.lit(CONTEXT_CHARS)))
        return F.struct(*(m[f].alias(f) for f in ("start", "end", "value")), _digits(m["value"]).alias("digits"), before.alias("before"))

    def described(kind: str, numbers: Column, m: Column) -> Column:
        value, digits, before = m["value"], m["digits"], m["before"]
        letters, capitals = (F.length(F.regexp_replace(value, f"[^{c}]", "")) for c in ("A-Za-z", "A-Z"))
        features = {
            "digits": F.length(digits),
            "chars": F.length(value),
            "letters": letters,
            "capitals": capitals,
            "other": F.length(value) - F.length(digits) - letters,
            "dots": F.length(F.regexp_replace(value, "[^.]", "")),
            "quoted": before.rlike("[\"']$"),
            "digits_before": F.length(_digits(before)),
        }
        known = {
            "card": lambda: luhn(digits),
            "phone": lambda: F.when(F.array_contains(numbers, digits) | before.rlike(CALLED), True).when(before.rlike(NUMBERED), False),
            "secret": lambda: F.when(before.rlike(ASSIGNED) | value.rlike(KEY_FORMATS), True).when(before.rlike(PUBLIC), False),
        }[kind]()
        return F.struct(*_span(m, F.lit(KINDS.index(kind))), *(features[f].cast("double").alias(f) for f in FEATURES), known.alias("known"))

    # The last ten digits of the document's international numbers: their form without country code.
    international = F.transform(F.regexp_extract_all(text, F.lit(RULES["phone"]), F.lit(0)), lambda n: F.right(_digits(n), F.lit(10)))
    found = {k: F.transform(matches(text, p, HINTS.get(k)), placed) for k, p in GENERATORS.items()}
    return with_value(international, lambda numbers: F.concat(*(F.transform(f, partial(described, k, numbers)) for k, f in found.items())))


def _within(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] <= span["start"]) & (span["end"] <= s["end"]))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as one formula over a candidate's features, and the least score to select it."""

    formula: str
    threshold: float

    def score(self, span: Column) -> Column:
        """The trees' margin for a candidate."""

        def tree(node) -> Column:
            if not isinstance(node, list):
                return F.lit(float(node))
            feature, limit, low, high = node
            return F.when(span[FEATURES[feature]] <= limit, tree(low)).otherwise(tree(high))

        total = F.lit(0.0)
        for weight, root in _read_trees(self.formula):
            total = total + weight * tree(root)
        return total


def _read_trees(printed: str) -> list:
    """(weight, tree) from Spark's printed form; a tree is [feature, limit, low branch, high branch] or a value."""

    def read(lines: Iterator[str]):
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read(lines)
        next(lines)  # the line that begins with Else
        return [int(feature), float(limit), low, read(lines)]

    lines = [line.strip() for line in printed.splitlines()]
    starts = [(i, float(m[1])) for i, line in enumerate(lines) if (m := re.match(r"Tree \d+ \(weight (\S+)\):", line))]
    return [(weight, read(iter(lines[i + 1 :]))) for i, weight in starts]


def fit_span_model(df: DataFrame, text: str = "text") -> SpanModel | None:
    """Fit the trees on the candidates in all different documents.

    Phone numbers and tokens of which it is certain whether they are private teach the
    trees; what made them certain is no feature.  Candidates with the same features are one row
    with their number as its weight, so the trees read far fewer rows than there are candidates.  A quarter of
    the documents, by a hash of their text, is held out to find the lowest threshold with a precision of 95 %.
    Without both kinds of cases, or if no threshold is good enough, there is no model.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = df.select(whole.alias("t")).where(F.col("t").rlike(GENERATORS["phone"]) | F.col("t").rlike(HINTS["secret"]))
    certain = F.filter(candidates(F.col("t")), lambda c: (c["kind"] != KINDS.index("card")) & c["known"].isNotNull())
    held_out = (F.pmod("key", F.lit(4)) == 0).alias("held_out")
    rows = (
        docs.select(F.xxhash64("t").alias("key"), certain.alias("c"))
        .groupBy("key").agg(F.first("c").alias("c"))
        .select(held_out, F.explode("c").alias("c"))
        .groupBy("held_out", *(F.col(f"c.{f}").alias(f) for f in FEATURES), F.col("c.known").cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
        .repartition(16, *FEATURES).sortWithinPartitions(*FEATURES, "label").persist()
    )
    try:
        if rows.where("NOT held_out").select("label").distinct().count() < 2:
            return None
        train = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("NOT held_out"))
        fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=16, seed=1, weightCol="weight").fit(train)
        model = SpanModel(fitted.toDebugString, 0.0)
        score = model.score(F.struct(*FEATURES))
        limits = [i / 10 for i in range(0, 20)]
        right = rows.where("held_out").agg(
            *((F.sum(F.when(score >= limit, F.col("label") * F.col("weight"))) / F.sum(F.when(score >= limit, F.col("weight")))).alias(str(i)) for i, limit in enumerate(limits))
        ).first()
        good = [limit for limit, precision in zip(limits, right, strict=True) if precision is not None and precision >= PRECISION]
        return SpanModel(model.formula, good[0]) if good else None
    finally:
        rows.unpersist()


def find_private_data(df: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (strict rules) and ``private_spans`` (with the candidates that are certain or that ``model`` selects).

    Spans are (start, kind, end) in code points, the end exclusive, by start and
    kind.  A candidate inside a strict span adds nothing and is left out.  Null
    text counts as empty.  All rows and other columns stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("base_spans", rule_spans(whole))

    def private(c: Column) -> Column:
        return F.coalesce(c["known"], model.score(c) >= model.threshold if model else F.lit(False))

    chosen = F.filter(candidates(whole), lambda c: private(c) & ~_within(c, F.col("base_spans")))
    added = F.transform(chosen, lambda c: F.struct(*_span(c, c["kind"])))
    return df.withColumn("private_spans", F.array_sort(F.array_distinct(F.concat("base_spans", added))))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(df: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """Replace each private span of ``text`` by its kind in angle brackets; overlapping spans become one."""
    found = find_private_data(df, model, text)
    whole, name = F.col(text), F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        between = F.concat(F.substr(whole, state["at"] + 1, s["start"] - state["at"]), F.element_at(name, s["kind"] + 1))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.array_append(state["out"], between)).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate("private_spans", start, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(whole, s["at"] + 1)))
    return found.withColumn(text, F.when(F.size("private_spans") > 0, clean).otherwise(whole)).select(*df.columns)
