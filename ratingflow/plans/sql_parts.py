"""Shared SQL fragments (DuckDB dialect) for the reference statements."""

# Distinct topic records decoded into the four payload fields, following the
# decoding rules of ``ratingflow.functions.decode_payload_columns``.
DECODED_RECORDS_CTE = """
rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value, timezone('UTC', "timestamp") AS arrival
  FROM interaction_records
),
txt AS (
  SELECT partition, "offset", arrival,
         CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
              THEN try(decode(value)) END AS js
  FROM rec
),
decoded AS (
  SELECT partition, "offset", arrival,
    CASE WHEN json_type(js, '$.user_id') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(js, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(js, '$.item_id') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(js, '$.item_id') AS INTEGER) END AS item_id,
    CASE WHEN json_type(js, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN try_cast(json_extract_string(js, '$.rating') AS FLOAT)
         WHEN json_type(js, '$.rating') = 'VARCHAR' AND json_extract_string(js, '$.rating') = 'NaN'
           THEN CAST('NaN' AS FLOAT) END AS rating,
    json_extract_string(js, '$.timestamp') AS payload_time
  FROM txt
)"""

# Valid interactions: complete, numeric rating, parseable payload time.
VALID_INTERACTIONS_CTE = DECODED_RECORDS_CTE + """,
valid AS (
  SELECT partition, "offset", user_id, item_id, rating, payload_time,
         try_strptime(payload_time, '%Y-%m-%d %H:%M:%S') AS event_time, arrival
  FROM decoded
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND payload_time IS NOT NULL
    AND regexp_full_match(payload_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(payload_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

# Valid interactions with their 10-second micro-batch bucket.
BUCKETED_CTE = VALID_INTERACTIONS_CTE + """,
bucketed AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 10000000) * 10000000) AS bucket_start FROM valid
),
item_stats AS (
  SELECT bucket_start, item_id, count(*) AS interaction_count, avg(CAST(rating AS DOUBLE)) AS avg_rating,
         count(*) * avg(CAST(rating AS DOUBLE)) AS trending_score
  FROM bucketed GROUP BY bucket_start, item_id
),
top_trending AS (
  SELECT * FROM (
    SELECT bucket_start,
           CAST(row_number() OVER (PARTITION BY bucket_start ORDER BY trending_score DESC, item_id) AS INTEGER) AS rank,
           item_id, interaction_count, avg_rating, trending_score
    FROM item_stats) WHERE rank <= 5
)"""


def round2(expr: str) -> str:
    """DuckDB text rounding ``expr`` (a double) to 2 places, half to even on its exact value."""
    return f"""(CASE WHEN isfinite({expr}) THEN CAST(round_even(CAST({expr} AS DECIMAL(38, 20)) * 100, 0) / 100 AS DOUBLE) ELSE {expr} END)"""
