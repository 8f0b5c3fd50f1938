-- Per normalised weather and hour: forecasts and mean, min, max degrees.
WITH m AS (
    SELECT DISTINCT ON (message_id) message_id, published_at, decode(body) AS txt
    FROM queue_messages WHERE exchange IN ('forecast-x', 'forecast-fan')
), d AS (
    SELECT *, CASE WHEN json_valid(txt) AND right(trim(txt), 1) = '}' THEN txt END AS js FROM m
), o AS (
    SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM d
), f AS (
    SELECT published_at,
           lower(trim(CASE WHEN json_type(obj, '$.weather') = 'VARCHAR' THEN json_extract_string(obj, '$.weather') END,
                      ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS weather,
           CASE WHEN json_type(obj, '$.degrees') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(obj, '$.degrees') AS DOUBLE) END AS degrees
    FROM o
)
SELECT weather, to_timestamp(epoch_us(published_at) // 3600000000 * 3600) AS hour_start, count(*) AS forecasts,
       avg(degrees) AS mean_degrees, min(degrees) AS min_degrees, max(degrees) AS max_degrees
FROM f WHERE weather IN ('sunny', 'rainy', 'snowy', 'cloudy') AND degrees IS NOT NULL
GROUP BY 1, 2
