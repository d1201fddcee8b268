, snaps AS (SELECT DISTINCT ingest_date FROM customer_feed ORDER BY ingest_date DESC LIMIT 2),
snap_rows AS (SELECT * FROM customer_feed WHERE ingest_date IN (SELECT ingest_date FROM snaps)),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ingest_date, customer_id ORDER BY name NULLS FIRST, email NULLS FIRST,
                            city NULLS FIRST, segment NULLS FIRST, signup_date NULLS FIRST) AS rn
  FROM snap_rows WHERE customer_id IS NOT NULL
),
clean AS (
  SELECT customer_id, ingest_date, trim(city, ' ') AS city,
         array_to_string(list_transform(string_split(trim(segment, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment
  FROM ranked
  WHERE rn = 1 AND coalesce(regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND try_cast(signup_date AS DATE) IS NOT NULL, false)
)
SELECT o.customer_id, o.ingest_date AS previous_date, n.ingest_date AS latest_date,
       o.city AS previous_city, n.city AS latest_city, o.segment AS previous_segment, n.segment AS latest_segment
FROM clean o JOIN clean n ON o.customer_id = n.customer_id
WHERE o.ingest_date = (SELECT min(ingest_date) FROM snaps) AND n.ingest_date = (SELECT max(ingest_date) FROM snaps)
  AND (o.city IS DISTINCT FROM n.city OR o.segment IS DISTINCT FROM n.segment)
