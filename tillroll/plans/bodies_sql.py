"""DuckDB statements stating what the body decoding and body loading jobs return.

They use DuckDB's own JSON reader, an independent check of the Spark decoding.
"""

from tillroll.plans.store_sql import CART_TIME_CTES, coordinate_sql

DECODED_BODIES_CTES = r"""
trimmed AS (
  SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS t FROM feed_bodies),
recovered AS (
  SELECT *, regexp_extract(
           CASE WHEN regexp_matches(t, 'Markdown Content:\n')
                THEN regexp_replace(regexp_extract(t, '(?s)^.*?Markdown Content:\n(.*)$', 1),
                                    '^\s+|\s+$', '', 'g')
                ELSE t END, '(?s)^[^\[{]*([\[{].*)$', 1) AS rec
  FROM trimmed),
decoded AS (
  SELECT *, CASE WHEN json_valid(body) THEN body WHEN json_valid(rec) THEN rec END AS d
  FROM recovered),
unwrapped AS (
  SELECT *, CASE WHEN json_type(d) = 'OBJECT' AND json_type(d, '$.data') = 'OBJECT'
                      AND json_type(d, '$.data.content') = 'VARCHAR'
                      AND json_valid(json_extract_string(d, '$.data.content'))
                 THEN json_extract_string(d, '$.data.content') ELSE d END AS payload
  FROM decoded),
classified AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                 WHEN status IS NULL OR status <> 200 THEN 'http_error'
                 WHEN payload IS NULL THEN 'not_json'
                 WHEN json_type(payload) = 'ARRAY' THEN 'array'
                 WHEN json_type(payload) = 'OBJECT' AND len(json_keys(payload)) = 0
                   THEN 'empty_object'
                 WHEN json_type(payload) = 'OBJECT' THEN 'object'
                 ELSE 'scalar' END AS outcome
  FROM unwrapped),
records AS (
  SELECT body_id, resource, load_id, fetched_at, CAST(pos AS INT) AS pos,
         json_extract(payload, '$[' || pos || ']') AS record
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos FROM classified
        WHERE outcome = 'array')),
typed_records AS (
  SELECT *, CASE WHEN json_type(record) = 'OBJECT'
                      AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND TRY_CAST(json_extract_string(record, '$.id') AS DOUBLE)
                          = floor(TRY_CAST(json_extract_string(record, '$.id') AS DOUBLE))
                 THEN TRY_CAST(TRY_CAST(json_extract_string(record, '$.id') AS DOUBLE) AS BIGINT)
            END AS record_id
  FROM records)"""

DECODE_FEED_BODIES_SQL = "WITH " + DECODED_BODIES_CTES + """
SELECT body_id, resource, load_id, outcome,
       CAST(CASE WHEN outcome = 'array' THEN json_array_length(payload)
                 WHEN outcome = 'empty_object' THEN 0 END AS INT) AS record_count
FROM classified"""

BODY_RECORDS_SQL = "WITH " + DECODED_BODIES_CTES + """
SELECT body_id, resource, load_id, pos, record_id,
       CASE WHEN json_type(record) = 'OBJECT' THEN
         len(list_filter(json_keys(record), lambda k: NOT list_contains(
           CASE resource
             WHEN 'products' THEN ['id','title','price','description','category','image','rating']
             WHEN 'users' THEN ['id','email','username','name','address','phone']
             WHEN 'carts' THEN ['id','userId','date','products'] ELSE [] END, k))) > 0
       END AS has_unknown_fields
FROM typed_records"""


def _winners(resource: str) -> str:
    return f"""
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY load_id DESC,
                                 fetched_at DESC, body_id DESC, pos DESC) AS rn
    FROM typed_records WHERE resource = '{resource}' AND record_id IS NOT NULL)
  WHERE rn = 1)"""


LOAD_PRODUCTS_FROM_BODIES_SQL = "WITH " + DECODED_BODIES_CTES + "," + _winners("products") + """
SELECT record_id AS id, json_extract_string(record, '$.title') AS title,
       TRY_CAST(json_extract_string(record, '$.price') AS DECIMAL(12,2)) AS price,
       json_extract_string(record, '$.description') AS description,
       json_extract_string(record, '$.category') AS category,
       json_extract_string(record, '$.image') AS image,
       TRY_CAST(json_extract_string(record, '$.rating.rate') AS DOUBLE) AS rating_rate,
       TRY_CAST(json_extract_string(record, '$.rating.count') AS INT) AS rating_count,
       fetched_at AS updated_at
FROM winners"""

LOAD_CUSTOMERS_FROM_BODIES_SQL = ("WITH " + DECODED_BODIES_CTES + "," + _winners("users") + f"""
SELECT record_id AS id, json_extract_string(record, '$.email') AS email,
       json_extract_string(record, '$.username') AS username,
       json_extract_string(record, '$.name.firstname') AS first_name,
       json_extract_string(record, '$.name.lastname') AS last_name,
       json_extract_string(record, '$.address.city') AS city,
       json_extract_string(record, '$.address.street') AS street,
       TRY_CAST(json_extract_string(record, '$.address.number') AS INT) AS street_number,
       json_extract_string(record, '$.address.zipcode') AS zipcode,
       {coordinate_sql("json_extract_string(record, '$.address.geolocation.lat')")} AS lat,
       {coordinate_sql("json_extract_string(record, '$.address.geolocation.long')")} AS lng,
       json_extract_string(record, '$.phone') AS phone, fetched_at AS updated_at
FROM winners""")

LOAD_CARTS_FROM_BODIES_SQL = ("WITH " + DECODED_BODIES_CTES + """,
cart_dates AS (SELECT json_extract_string(record, '$.date') AS date FROM typed_records
               WHERE resource = 'carts'),""" + CART_TIME_CTES.replace("FROM cart_feed",
                                                                    "FROM cart_dates") + """,
firsts AS (
  SELECT record_id, fetched_at AS inserted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY load_id, fetched_at,
                                 body_id, pos) AS rn
    FROM typed_records WHERE resource = 'carts' AND record_id IS NOT NULL) WHERE rn = 1),
""" + _winners("carts") + """
SELECT w.record_id AS id, TRY_CAST(json_extract_string(w.record, '$.userId') AS BIGINT)
         AS customer_id,
       t.parsed AS cart_date, f.inserted_at, w.fetched_at AS updated_at
FROM winners w JOIN firsts f ON f.record_id = w.record_id
LEFT JOIN cart_time t ON t.date_text = json_extract_string(w.record, '$.date')""")

CART_ITEMS_FROM_BODIES_SQL = "WITH " + DECODED_BODIES_CTES + "," + _winners("carts") + """,
lines AS (
  SELECT record_id, fetched_at, unnest(CAST(json_extract(record, '$.products') AS JSON[])) AS line FROM winners
  WHERE json_type(record, '$.products') = 'ARRAY' AND load_id = (
    SELECT max(load_id) FROM classified WHERE resource = 'carts' AND outcome = 'array'))
SELECT record_id AS cart_id, TRY_CAST(json_extract_string(line, '$.productId') AS BIGINT) AS product_id,
       TRY_CAST(json_extract_string(line, '$.quantity') AS INT) AS quantity,
       fetched_at AS inserted_at, fetched_at AS updated_at
FROM lines"""
