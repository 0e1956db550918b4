"""Lexicon-based polarity and subjectivity scoring.

Rules (weights are integer hundredths, so sums stay exact):

* Tokens are the maximal matches of ``[a-z]+('[a-z]+)?`` in the lower-cased
  text.  Only opinion tokens score.
* For an opinion token, ``m`` is the previous token's intensity if that token
  is an intensifier, else 100.  The token is negated when the previous token
  is a negator, or the previous token is an intensifier and the one before it
  a negator.
* ``p = clamp(polarity * m, -10000, 10000) * (-1 if negated else 2)`` and
  ``s = min(subjectivity * m, 10000)``.
* Over ``n`` opinion tokens: ``polarity_score = sum(p) / (20000 n)`` and
  ``subjectivity = sum(s) / (10000 n)``, both 0 when ``n`` is 0.  The label is
  negative, neutral or positive by the sign of ``sum(p)``; neutral means
  exactly zero.

Tokens are looked up in the lexicon by native expressions: no shuffle, no
Python, and the same plan for batches, streams and lexicons of any size.
"""

from __future__ import annotations

import json
import logging
import zlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poststream.functions import text
from poststream.operators.common import bounded_broadcast, evaluate_once, with_value

_log = logging.getLogger(__name__)

KINDS = ("opinion", "intensifier", "negator")
TERM_FORM = r"\A[a-z]+('[a-z]+)?\z"
NEUTRAL_MULTIPLIER = 100
WEIGHT_CAP = 10_000


def lexicon_problems(lexicon: DataFrame) -> DataFrame:
    """Add ``problem``: the first rule a lexicon row breaks, or null."""
    pol, subj, inten, kind = (F.col(c) for c in ("polarity", "subjectivity", "intensity", "kind"))
    out_of_range = (
        ~pol.between(-100, 100) | ~subj.between(0, 100) | (inten <= 0)
    )
    extra = (
        ((kind == "opinion") & inten.isNotNull())
        | ((kind == "intensifier") & (pol.isNotNull() | subj.isNotNull()))
        | ((kind == "negator") & (pol.isNotNull() | subj.isNotNull() | inten.isNotNull()))
    )
    problem = (
        F.when(~kind.isin(*KINDS) | kind.isNull(), "bad_kind")
        .when(~F.coalesce(F.col("term").rlike(TERM_FORM), F.lit(False)), "bad_term")
        .when(
            ((kind == "opinion") & (pol.isNull() | subj.isNull())) | ((kind == "intensifier") & inten.isNull()),
            "missing_weight",
        )
        .when(F.coalesce(out_of_range, F.lit(False)), "out_of_range")
        .when(extra, "extra_weight")
    )
    return lexicon.withColumn("problem", problem)


def usable_lexicon(lexicon: DataFrame) -> DataFrame:
    """Rows the scorer uses: a known kind with the weights that kind needs.

    Terms are matched exactly as stored, so a term that no token can equal
    (upper case, spaces) is harmless and kept.
    """
    pol, subj, inten, kind = (F.col(c) for c in ("polarity", "subjectivity", "intensity", "kind"))
    ok = (
        ((kind == "opinion") & pol.between(-100, 100) & subj.between(0, 100))
        | ((kind == "intensifier") & (inten > 0))
        | (kind == "negator")
    )
    return lexicon.where(F.coalesce(ok, F.lit(False)) & F.col("term").isNotNull()).select(
        "term", "kind", "polarity", "subjectivity", "intensity"
    )


ENTRY = "struct<polarity:bigint,subjectivity:bigint,intensity:bigint,negator:boolean>"


@dataclass(frozen=True)
class Lexicon:
    """Usable terms as one constant column: ``buckets`` small maps, a term's map chosen by its CRC-32.

    A map is searched from end to end, so one map per term on average keeps a
    lookup as fast in a large lexicon as in a small one.
    """

    maps: Column
    buckets: int

    def find(self, term: Column) -> Column:
        """The entry of ``term``, or null."""
        return F.try_element_at(F.get(self.maps, (F.crc32(term) % self.buckets).cast("int")), term)


def warn_lexicon_problems(lexicon: DataFrame) -> int:
    """Log a warning for each rule that lexicon rows break, with an example; returns how many rows do.

    Rows of an unknown kind or without the weights their kind needs are not
    used; terms that are not lower-case words are kept but can never match.
    """
    bad = lexicon_problems(lexicon).where(F.col("problem").isNotNull())
    found = bad.groupBy("problem").agg(F.count("*").alias("rows"), F.min("term").alias("example")).collect()
    for r in found:
        _log.warning("%d lexicon rows break a rule: %s (such as %r)", r.rows, r.problem, r.example)
    return sum(r.rows for r in found)


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Read the usable lexicon into the query itself.

    A lexicon is a dictionary of one language, which doesn't grow with the
    messages; every task holds it whole.  Rows that break the lexicon's rules
    are reported as warnings before any scoring starts.
    """
    warn_lexicon_problems(lexicon)
    entries: dict[str, dict] = {}
    for r in usable_lexicon(lexicon).toLocalIterator():
        entry = entries.setdefault(r.term, {})
        if r.kind == "opinion":
            entry |= {"polarity": int(r.polarity), "subjectivity": int(r.subjectivity)}
        elif r.kind == "intensifier":
            entry["intensity"] = int(r.intensity)
        else:
            entry["negator"] = True
    maps: list[dict] = [{} for _ in range(max(1, len(entries)))]
    for term, entry in entries.items():
        maps[zlib.crc32(term.encode()) % len(maps)][term] = entry
    return Lexicon(F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{ENTRY}>>"), len(maps))


def _label(sum_p: Column) -> Column:
    return F.when(sum_p < 0, "negative").when(sum_p == 0, "neutral").when(sum_p > 0, "positive")


def _finish(sum_p: Column, sum_s: Column, n: Column) -> dict[str, Column]:
    has = n > 0
    return {
        "polarity": _label(sum_p),
        "polarity_score": F.when(has, sum_p / (F.lit(20000.0) * n)).otherwise(F.lit(0.0)),
        "subjectivity": F.when(has, sum_s / (F.lit(10000.0) * n)).otherwise(F.lit(0.0)),
    }


def _token_score(pol: Column, subj: Column, mult: Column, negated: Column) -> tuple[Column, Column]:
    p = F.least(F.greatest(pol * mult, F.lit(-WEIGHT_CAP)), F.lit(WEIGHT_CAP)) * F.when(negated, -1).otherwise(2)
    s = F.least(subj * mult, F.lit(WEIGHT_CAP))
    return p.cast("bigint"), s.cast("bigint")


def opinion_tokens(found: Column) -> Column:
    """``array<struct<i, p, s>>``: the place of every opinion token and its integer weights.

    ``found`` holds the lexicon entry (or null) of every token.  It is computed
    once: the lambdas index into it for every opinion token, and Spark may put the
    lookups themselves in place of a column, which takes time by the square of a text's length.
    """

    def weigh(found: Column, x: Column) -> Column:
        before, earlier = F.get(found, x["i"] - 1), F.get(found, x["i"] - 2)
        intensity = before["intensity"]
        negated = F.coalesce(before["negator"], F.lit(False)) | (intensity.isNotNull() & F.coalesce(earlier["negator"], F.lit(False)))
        p, s = _token_score(
            x["e"]["polarity"], x["e"]["subjectivity"], F.coalesce(intensity, F.lit(NEUTRAL_MULTIPLIER).cast("bigint")), negated
        )
        return F.struct(x["i"].alias("i"), p.alias("p"), s.alias("s"))

    def weighed(found: Column) -> Column:
        indexed = F.transform(found, lambda e, i: F.struct(e.alias("e"), i.alias("i")))
        return F.transform(F.filter(indexed, lambda x: x["e"]["polarity"].isNotNull()), partial(weigh, found))

    return with_value(found, weighed)


def score_sums(found: Column) -> Column:
    """``struct<sp, ss, n>``: integer sums of p and s over the opinion tokens, and their count."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        opinion_tokens(found),
        F.struct(zero.alias("sp"), zero.alias("ss"), zero.alias("n")),
        lambda a, h: F.struct((a["sp"] + h["p"]).alias("sp"), (a["ss"] + h["s"]).alias("ss"), (a["n"] + 1).alias("n")),
    )


def sums_and_unknown(tokens: Column, lexicon: Lexicon) -> Column:
    """``struct<sums, unknown>``: the ``score_sums`` of a text's tokens, and the different ones that equal no usable term."""

    def both(tokens: Column, found: Column) -> Column:
        unknown = F.array_distinct(F.filter(tokens, lambda t, i: F.get(found, i).isNull()))
        return F.struct(score_sums(found).alias("sums"), unknown.alias("unknown"))

    return with_value(tokens, lambda tokens: with_value(F.transform(tokens, lexicon.find), partial(both, tokens)))


def score(df: DataFrame, lexicon: Lexicon, word_col: str = "word") -> DataFrame:
    """Append polarity, polarity_score and subjectivity.

    The entries and the integer sums each get their own column so that the
    label and both scores, which read the sums in several conditional
    branches, never evaluate the token lookups twice.
    """
    found = df.withColumn("_found", F.transform(text.tokens(F.col(word_col)), lexicon.find))
    summed = found.withColumn("_sums", score_sums(F.col("_found")))
    sums = F.col("_sums")
    return summed.withColumns(_finish(sums["sp"], sums["ss"], sums["n"])).drop("_sums", "_found")


def term_weights(df: DataFrame, lexicon: Lexicon, word_col: str = "word") -> DataFrame:
    """One row per opinion token: the input columns, ``term``, its weight ``p`` and the text's ``opinions``.

    A text's polarity score is the sum of ``p / (20000 * opinions)`` over its rows.  One more row for each text,
    with a null term and no weight, lets texts be counted in the same pass.
    """

    def weights(tokens: Column) -> Column:
        hits = F.transform(opinion_tokens(F.transform(tokens, lexicon.find)), lambda h: F.struct(F.get(tokens, h["i"]).alias("term"), h["p"].alias("p")))
        return F.array_append(hits, F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("p")))

    hits = evaluate_once(df, with_value(text.tokens(F.col(word_col)), weights), "_hits")
    each = hits.select(*df.columns, (F.size("_hits") - 1).alias("opinions"), F.explode("_hits").alias("_hit"))
    return each.select(*df.columns, "_hit.term", "_hit.p", "opinions")


def opinion_term_occurrences(df: DataFrame, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per opinion token occurrence: the input columns plus ``term``."""
    toks = text.tokens(F.col(word_col))
    ops = bounded_broadcast(usable_lexicon(lexicon).where(F.col("kind") == "opinion").select(F.col("term").alias("token")).distinct())
    return df.withColumn("token", F.explode(toks)).join(ops, "token", "left_semi").withColumnRenamed("token", "term")


def unknown_token_occurrences(df: DataFrame, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per token that equals no usable lexicon term."""
    toks = text.tokens(F.col(word_col))
    terms = bounded_broadcast(usable_lexicon(lexicon).select(F.col("term").alias("token")).distinct())
    return df.select(F.explode(toks).alias("token")).join(terms, "token", "left_anti")
