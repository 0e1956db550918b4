"""Operators over landed feed lines: envelope parsing, checks and routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poststream import schemas
from poststream.functions import payload, tags
from poststream.operators.common import bounded_broadcast, evaluate_once
from poststream.schemas import LINE

_INT64 = r"\A-?[0-9]+\z"


def _int64(c: Column) -> Column:
    return F.when(c.rlike(_INT64), c.try_cast("bigint"))


def _hashtags(body: Column) -> Column:
    """The tag of every hashtag entry, null where it isn't a string; null unless there is a list of entries."""
    objects = F.from_json(body, schemas.TAG_OBJECTS)["data"]["entities"]["hashtags"]
    values = F.from_json(body, schemas.TAG_VALUES)["data"]["entities"]["hashtags"]
    found = F.coalesce(F.transform(objects, lambda e: e["tag"]), F.transform(values, lambda e: F.try_variant_get(e, "$.tag", "variant")))
    return F.transform(found, lambda tag: F.when(F.schema_of_variant(tag) == "STRING", F.try_variant_get(tag, "$", "string")))


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each line's body with the declared envelope schema.

    Adds ``env`` with the raw data fields and the checks the router needs:
    ``is_object`` (valid JSON object), ``has_data`` (object field data),
    ``has_text``/``has_created_at`` (field present, null allowed), ``tags``
    (array of ``struct<pos, tag>``, null when hashtags is missing or not an
    array) plus typed post fields.
    """
    # The parsed envelope and its data map get their own columns: the checks
    # below read them in conditional branches, which would parse again.
    lines = evaluate_once(lines, payload.object_struct(F.col("body"), schemas.ENVELOPE), "_p")
    envelope = payload.whole_object(F.col("_p"))
    lines = lines.withColumn("_data", envelope["data"])
    data = F.col("_data")
    lines = evaluate_once(lines, F.when(data.isNotNull(), _hashtags(F.col("body"))), "_tags")
    indexed = F.transform("_tags", lambda tag, i: F.struct(i.alias("pos"), tag.alias("tag")))
    return lines.withColumn(
        "env",
        F.struct(
            F.coalesce(F.col("body").rlike(r"(?U)\A\s*\z"), F.lit(True)).alias("blank"),
            envelope.isNotNull().alias("is_object"),
            data.isNotNull().alias("has_data"),
            F.coalesce(F.map_contains_key(data, F.lit("text")), F.lit(False)).alias("has_text"),
            F.coalesce(F.map_contains_key(data, F.lit("created_at")), F.lit(False)).alias("has_created_at"),
            _int64(data["id"]).alias("post_id"),
            _int64(data["author_id"]).alias("author_id"),
            data["created_at"].alias("created_at"),
            data["lang"].alias("lang"),
            data["text"].alias("text"),
            F.filter(indexed, lambda x: x["tag"].isNotNull()).alias("tags"),
        ),
    ).drop("_p", "_data", "_tags")


def posts(parsed: DataFrame) -> DataFrame:
    """Typed post rows: one per line whose body has an object field data."""
    e = F.col("env")
    return parsed.where(e["has_data"]).select(
        *LINE,
        "received_at",
        e["post_id"].alias("post_id"),
        e["author_id"].alias("author_id"),
        e["created_at"].alias("created_at"),
        e["lang"].alias("lang"),
        e["text"].alias("text"),
        F.transform(e["tags"], lambda x: x["tag"]).alias("tags"),
    )


def quarantine_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a line fails, or null when it is usable."""
    return parsed.withColumn("reason", quarantine_reason_column(F.col("env")))


def occurrences(parsed: DataFrame, watched: DataFrame) -> DataFrame:
    """One row per hashtag entry with a string tag, flagged when watched.

    ``watched`` holds the normalized watchlist (column ``tag``); it is joined
    as a broadcast side because it is a small, size-checked table.
    """
    e = F.col("env")
    rows = parsed.where(e["has_data"]).select(
        *LINE, "received_at", e["post_id"].alias("post_id"), e["author_id"].alias("author_id"), F.inline(e["tags"])
    )
    rows = rows.select(
        *LINE, "received_at", "post_id", "author_id", F.col("pos").alias("tag_pos"), "tag",
        tags.fold_tag(F.col("tag")).alias("tag_lower"),
    )
    w = bounded_broadcast(watched.select(F.col("tag").alias("tag_lower"), F.lit(True).alias("watched")))
    return rows.join(w, "tag_lower", "left").withColumn("watched", F.coalesce("watched", F.lit(False)))


def route(parsed: DataFrame, watched: DataFrame) -> DataFrame:
    """Keyed log messages: one per watched-hashtag occurrence of a usable line."""
    e = F.col("env")
    usable = parsed.where(quarantine_reason_column(e).isNull())
    rows = usable.select(
        *LINE, "received_at", e["text"].alias("text"), e["created_at"].alias("created_at"), F.inline(e["tags"])
    ).withColumn("tag_lower", tags.fold_tag(F.col("tag")))
    w = bounded_broadcast(watched.select(F.col("tag").alias("tag_lower")))
    matched = rows.join(w, "tag_lower", "left_semi")
    return matched.select(
        *LINE,
        "received_at",
        F.col("pos").alias("tag_pos"),
        F.encode(F.col("tag_lower"), "UTF-8").alias("key"),
        payload.encode_payload(F.col("text"), F.col("created_at")).alias("value"),
    )


def quarantine_reason_column(e: Column) -> Column:
    """First failed check of a parsed line, or null when the router can use it."""
    return (
        F.when(e["blank"], "blank")
        .when(~e["is_object"], "bad_json")
        .when(~e["has_data"], "no_data")
        .when(~e["has_text"], "no_text")
        .when(~e["has_created_at"], "no_created_at")
        .when(e["tags"].isNull(), "no_hashtags")
    )
