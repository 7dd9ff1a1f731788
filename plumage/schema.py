"""Schemas of the raw tables and of the tweet JSON body.

Only the fields that some operator reads are declared in :func:`tweet_json_schema`.
``from_json`` checks the types of numbers, objects and arrays while parsing: a
field of the wrong type (for example ``followers_count`` sent as a string) marks
the whole message as malformed through the ``_corrupt_record`` column.
"""

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("txid", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("function_name", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

def tweet_json_schema(followers_count: T.DataType = T.IntegerType(), fields: tuple[str, ...] = ()) -> T.StructType:
    """Schema of a message body put in an array between two marks, ``{"tweet": [mark, body, mark]}``.

    In the array, text after the body breaks the JSON, or makes a further
    element, instead of being ignored.  Strings are read as variants, which keep their JSON
    type; as strings, a number would pass for its own text.  ``fields`` names further
    fields of the tweet to read as variants, whatever their type.
    """

    def struct(*parts, **kinds) -> T.StructType:
        variants = [T.StructField(name, T.VariantType()) for name in parts]
        return T.StructType(variants + [T.StructField(name, kind) for name, kind in kinds.items()])

    user = struct("screen_name", "lang", id=T.LongType(), followers_count=followers_count)
    contents = struct(hashtags=T.ArrayType(struct("text")), urls=T.ArrayType(struct("url", "expanded_url")),
                      user_mentions=T.ArrayType(struct("screen_name", id=T.LongType())))
    tweet = struct("created_at", "text", "retweet_count", "favorite_count", *fields,
                   id=T.LongType(), user=user, place=struct("country_code"), entities=contents)
    return T.StructType([T.StructField("tweet", T.ArrayType(tweet)), T.StructField(CORRUPT, T.StringType())])


# Strict JSON: no single quotes, no NaN/Infinity literals, no raw control
# characters inside strings.  A failed field conversion sets _corrupt_record.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
}

# Follower classes, in ascending order of their lower limit.
FOLLOWER_CLASSES = ["< 100", "< 10K", "< 100K", ">= 100K"]

# Names of the request functions clients can call.
REQUEST_FUNCTIONS = [
    "hashtag_count",
    "count_per_actor",
    "search",
    "top_hashtags",
    "location_hashtag_count",
]
