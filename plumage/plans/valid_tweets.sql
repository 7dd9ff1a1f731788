-- Valid tweets of tweet_messages, written for DuckDB as an independent check
-- of the Spark parser.  One row per (kafka_partition, msg_offset); copies
-- landed twice are identical, so DISTINCT keeps one.  A message is valid when
-- its body is a JSON object with an integer id and the declared fields have
-- tweet JSON types; reason is 'malformed' or 'not_a_tweet' otherwise.
WITH msg AS (
  SELECT DISTINCT kafka_partition, msg_offset, value, broker_ts FROM tweet_messages
),
typed AS (
  SELECT *,
    CASE WHEN value IS NULL OR trim(value) = '' OR NOT json_valid(value) THEN NULL ELSE value::JSON END AS j
  FROM msg
),
checked AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN NOT (
            (coalesce(json_type(j, '$.id'), 'NULL') IN ('BIGINT', 'NULL')
             OR (json_type(j, '$.id') = 'UBIGINT' AND json_extract(j, '$.id')::UBIGINT <= 9223372036854775807))
        AND coalesce(json_type(j, '$.text'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(j, '$.user'), 'NULL') IN ('OBJECT', 'NULL')
        AND (coalesce(json_type(j, '$.user.id'), 'NULL') IN ('BIGINT', 'NULL')
             OR (json_type(j, '$.user.id') = 'UBIGINT' AND json_extract(j, '$.user.id')::UBIGINT <= 9223372036854775807))
        AND coalesce(json_type(j, '$.user.screen_name'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(j, '$.user.lang'), 'NULL') IN ('VARCHAR', 'NULL')
        AND (coalesce(json_type(j, '$.user.followers_count'), 'NULL') = 'NULL'
             OR (json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
                 AND json_extract(j, '$.user.followers_count')::HUGEINT BETWEEN -2147483648 AND 2147483647))
        AND coalesce(json_type(j, '$.place'), 'NULL') IN ('OBJECT', 'NULL')
        AND coalesce(json_type(j, '$.place.country_code'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(j, '$.entities'), 'NULL') IN ('OBJECT', 'NULL')
        AND coalesce(json_type(j, '$.entities.hashtags'), 'NULL') IN ('ARRAY', 'NULL')
        AND coalesce(json_type(j, '$.entities.urls'), 'NULL') IN ('ARRAY', 'NULL')
        AND coalesce(json_type(j, '$.entities.user_mentions'), 'NULL') IN ('ARRAY', 'NULL')
        AND len(list_filter(coalesce(json_extract(j, '$.entities.user_mentions[*]'), []), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.user_mentions[*].screen_name'), []), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.user_mentions[*].id'), []), lambda x: json_type(x) NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.hashtags[*]'), []), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.hashtags[*].text'), []), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.urls[*]'), []), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.urls[*].url'), []), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
        AND len(list_filter(coalesce(json_extract(j, '$.entities.urls[*].expanded_url'), []), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
      ) THEN 'malformed'
      WHEN coalesce(json_type(j, '$.id'), 'NULL') = 'NULL' THEN 'not_a_tweet'
    END AS reason
  FROM typed
),
valid AS (
  SELECT
    kafka_partition, msg_offset, broker_ts,
    json_extract(j, '$.id')::BIGINT AS tweet_id,
    json_extract_string(j, '$.created_at') AS created_at,
    json_extract_string(j, '$.text') AS text,
    json_extract(j, '$.user.id')::BIGINT AS user_id,
    json_extract_string(j, '$.user.screen_name') AS screen_name,
    json_extract_string(j, '$.user.lang') AS user_lang,
    json_extract(j, '$.user.followers_count')::INTEGER AS followers_count,
    coalesce(json_type(j, '$.place'), 'NULL') <> 'NULL' AS has_place,
    json_extract_string(j, '$.place.country_code') AS country_code,
    list_filter(coalesce(list_transform(json_extract(j, '$.entities.hashtags[*]'), lambda h: json_extract_string(h, '$.text')), []), lambda x: x IS NOT NULL) AS hashtags,
    coalesce(list_transform(json_extract(j, '$.entities.hashtags[*]'), lambda h: json_extract_string(h, '$.text')), []) AS raw_hashtags,
    list_filter(coalesce(list_transform(json_extract(j, '$.entities.urls[*]'), lambda u: coalesce(json_extract_string(u, '$.expanded_url'), json_extract_string(u, '$.url'))), []), lambda x: x IS NOT NULL) AS urls,
    json_extract(j, '$.favorite_count') AS favorite_count,
    json_extract(j, '$.retweet_count') AS retweet_count
  FROM checked
  WHERE reason IS NULL
)
