"""Declared schemas of every input and stored table; nothing is inferred."""

from pyspark.sql import types as T

# Headerless labelled corpus: label, post id, time, query tag, handle, text.
RAW_CORPUS = T.StructType(
    [
        T.StructField("_c0", T.IntegerType()),
        T.StructField("_c1", T.StringType()),
        T.StructField("_c2", T.StringType()),
        T.StructField("_c3", T.StringType()),
        T.StructField("_c4", T.StringType()),
        T.StructField("_c5", T.StringType()),
    ]
)

# Prepared corpus CSV with a header: unnamed index, label, printed token list.
PREPARED_CSV = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("words", T.StringType()),
    ]
)

# Prepared corpus stored as a table with a real token array.
PREPARED_TABLE = T.StructType(
    [
        T.StructField("post_ref", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("words", T.ArrayType(T.StringType())),
    ]
)

# Narrow schema of one feed JSON object. Every field is read as text (nested
# objects as their JSON text) and typed afterwards, so a field of an
# unexpected type nulls that field instead of the whole line; the
# corrupt-record column marks lines that are not a JSON object.
FEED_POST = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "post_id", "created_at", "text", "source", "user", "place", "lang", "lon", "lat",
            "_corrupt",
        )
    ]
)

# Fields of the nested objects of a feed post.
FEED_PLACE = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("name", T.StringType())]
)
FEED_USER = T.StructType([T.StructField("handle", T.StringType())])

# Raw feed lines as received.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Framed lines pushed to the stream receiver.
RELAY_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Lines of per-batch text folders.
BATCH_FILES = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Processed tokens and predicted label of one scored post.
RESULT = T.StructType(
    [
        T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("prediction", T.IntegerType()),
    ]
)

# Stored result document.
RESULT_DOC = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("original", T.StringType()),
        T.StructField("result", RESULT),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# Prepared corpus rows as stored: index, label, printed list, source file.
PREPARED_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("words", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

# Unlabelled token lists awaiting a score.
TOKEN_LISTS = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("words", T.ArrayType(T.StringType())),
    ]
)
