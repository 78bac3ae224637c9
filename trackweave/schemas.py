"""Schemas shared by the readers, operators and jobs."""

from pyspark.sql import types as T

# The seven fields the export reads from each enriched track document.
# Every field is nullable and undeclared fields are ignored on read.
TRACK_SCHEMA = T.StructType(
    [
        T.StructField(
            "album",
            T.StructType(
                [
                    T.StructField("uri", T.StringType()),
                    T.StructField(
                        "artists",
                        T.ArrayType(T.StructType([T.StructField("uri", T.StringType())])),
                    ),
                ]
            ),
        ),
        T.StructField(
            "artists",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("uri", T.StringType())]
                )
            ),
        ),
        T.StructField("available_markets", T.ArrayType(T.StringType())),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("uri", T.StringType()),
    ]
)

# The nine scalar columns of a flattened track, in output order.
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("album_uri", T.StringType()),
        T.StructField("album_artist_uris", T.StringType()),
        T.StructField("artist_names", T.StringType()),
        T.StructField("artist_uris", T.StringType()),
        T.StructField("available_markets", T.StringType()),
    ]
)
FLAT_COLUMNS = [f.name for f in FLAT_SCHEMA.fields]

# A message as a Kafka source delivers it (and as the landed copy stores it).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The identifier record each topic message carries once decoded.
ID_RECORD_SCHEMA = T.StructType(
    [T.StructField("track_uri", T.StringType()), T.StructField("other_field", T.StringType())]
)
