"""Declared schemas of every table and payload the jobs read or write."""

from pyspark.sql import types as T

FEED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Columns of Spark's Kafka source; the message log dump carries the same ones.
MESSAGE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

WATCHLIST = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
    T.StructField("subjectivity", T.IntegerType()),
    T.StructField("intensity", T.IntegerType()),
])

POST_VECTORS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("embedded_at", T.TimestampType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

INDEX_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("Hashtag", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("polarity", T.StringType()),
    T.StructField("subjectivity", T.StringType()),
])

INDEX_POSITIONS = T.StructType([
    T.StructField("doc_no", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("indexed_at", T.TimestampType()),
])

TABLES = {
    "feed_lines": FEED_LINES,
    "message_log": MESSAGE_LOG,
    "watchlist": WATCHLIST,
    "lexicon": LEXICON,
    "post_vectors": POST_VECTORS,
    "offset_commits": OFFSET_COMMITS,
    "index_docs": INDEX_DOCS,
    "index_positions": INDEX_POSITIONS,
}

# The message payload the router writes and the consumers parse.
PAYLOAD = "text: string, timestamp: string"

# Envelope of one feed line.  `data` is read as a map of raw JSON texts so that
# a field that is present but null can be told apart from a missing field.
ENVELOPE = "data: map<string, string>"
# Hashtag entries as objects, and as anything at all for lists that hold something else, too.  Variants keep
# the JSON type of a value: a tag must be a string.
TAG_OBJECTS = "data struct<entities: struct<hashtags: array<struct<tag: variant>>>>"
TAG_VALUES = "data struct<entities: struct<hashtags: array<variant>>>"

POSITION = ["topic", "partition", "offset"]
LINE = ["source_file", "line_no"]
