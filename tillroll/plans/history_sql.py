"""DuckDB statements stating what the change-tracking jobs return."""

from tillroll.plans.store_sql import CART_TIME_CTES, PRICE_SQL, STORE_CTES, coordinate_sql

_PRICE_VERSIONS = f"""
price_per_load AS (
  SELECT id, load_id, stage_at, price FROM (
    SELECT f.id, f.load_id, r.products_at AS stage_at, {PRICE_SQL.replace('price', 'f.price')}
             AS price,
           row_number() OVER (PARTITION BY f.id, f.load_id ORDER BY f.seq DESC) AS rn
    FROM product_feed f JOIN load_runs r ON r.load_id = f.load_id
    WHERE f.id IS NOT NULL AND r.products_at IS NOT NULL) WHERE rn = 1),
price_marked AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS n FROM price_per_load
  WINDOW w AS (PARTITION BY id ORDER BY load_id)),
price_history AS (
  SELECT id, price, stage_at AS valid_from,
         lead(stage_at) OVER (PARTITION BY id ORDER BY load_id) AS valid_to
  FROM price_marked WHERE n = 1 OR price IS DISTINCT FROM prev)"""

PRODUCT_PRICE_HISTORY_SQL = "WITH " + _PRICE_VERSIONS + "\nSELECT * FROM price_history"

_CUSTOMER_COLUMNS = ["email", "username", "first_name", "last_name", "city", "street",
                     "street_number", "zipcode", "lat", "lng", "phone"]

CUSTOMER_HISTORY_SQL = f"""
WITH per_load AS (
  SELECT id, load_id, stage_at, email, username, name.firstname AS first_name,
         name.lastname AS last_name, address.city AS city, address.street AS street,
         address.number AS street_number, address.zipcode AS zipcode,
         {coordinate_sql('address.geolocation.lat')} AS lat,
         {coordinate_sql('address.geolocation.long')} AS lng, phone
  FROM (SELECT f.*, r.customers_at AS stage_at,
               row_number() OVER (PARTITION BY f.id, f.load_id ORDER BY f.seq DESC) AS rn
        FROM user_feed f JOIN load_runs r ON r.load_id = f.load_id
        WHERE f.id IS NOT NULL AND r.customers_at IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, row({', '.join(_CUSTOMER_COLUMNS)}) AS cmp,
         lag(row({', '.join(_CUSTOMER_COLUMNS)})) OVER w AS prev, row_number() OVER w AS n
  FROM per_load WINDOW w AS (PARTITION BY id ORDER BY load_id)),
versions AS (
  SELECT id, {', '.join(_CUSTOMER_COLUMNS)}, stage_at AS valid_from,
         lead(stage_at) OVER (PARTITION BY id ORDER BY load_id) AS valid_to
  FROM marked WHERE n = 1 OR cmp IS DISTINCT FROM prev)
SELECT *, valid_to IS NULL AS is_current FROM versions"""


def _snapshot_diff_sql(entity: str, feed: str, stage_col: str, fields: str) -> str:
    snap = f"""
    SELECT id, idx, rec FROM (
      SELECT f.id, l.idx, row({fields}) AS rec,
             row_number() OVER (PARTITION BY f.id, f.load_id ORDER BY f.seq DESC) AS rn
      FROM {feed} f JOIN loads_{entity} l ON l.load_id = f.load_id
      WHERE f.id IS NOT NULL) WHERE rn = 1"""
    return f"""
loads_{entity} AS (SELECT load_id, row_number() OVER (ORDER BY load_id) AS idx FROM load_runs
                   WHERE {stage_col} IS NOT NULL),
snap_{entity} AS ({snap}),
pairs_{entity} AS (
  SELECT coalesce(c.idx, p.idx) AS idx, c.rec AS cur, p.rec AS prev, c.id AS cid, p.id AS pid
  FROM snap_{entity} c
  FULL JOIN (SELECT id, idx + 1 AS idx, rec FROM snap_{entity}) p
    ON p.id = c.id AND p.idx = c.idx),
diff_{entity} AS (
  SELECT '{entity}' AS entity, l.load_id,
         count(*) FILTER (WHERE pid IS NULL AND cid IS NOT NULL) AS added,
         count(*) FILTER (WHERE cid IS NULL AND pid IS NOT NULL) AS removed,
         count(*) FILTER (WHERE cid IS NOT NULL AND pid IS NOT NULL
                          AND cur IS DISTINCT FROM prev) AS changed,
         count(*) FILTER (WHERE cid IS NOT NULL AND pid IS NOT NULL
                          AND cur IS NOT DISTINCT FROM prev) AS unchanged
  FROM loads_{entity} l LEFT JOIN pairs_{entity} x ON x.idx = l.idx
  GROUP BY 1, 2)"""


SNAPSHOT_DIFF_BY_LOAD_SQL = "WITH " + ",".join([
    _snapshot_diff_sql("products", "product_feed", "products_at",
                       "title, price, description, category, image, rating"),
    _snapshot_diff_sql("customers", "user_feed", "customers_at",
                       "email, username, name, address, phone"),
    _snapshot_diff_sql("carts", "cart_feed", "carts_at", "userId, date, products"),
]) + """
SELECT * FROM diff_products UNION ALL SELECT * FROM diff_customers
UNION ALL SELECT * FROM diff_carts"""

CART_CHANGE_LOG_SQL = "WITH " + _snapshot_diff_sql(
    "carts", "cart_feed", "carts_at", "userId, date, products") + """,
snap AS (
  SELECT id, idx, userId, date, products FROM (
    SELECT f.*, l.idx,
           row_number() OVER (PARTITION BY f.id, f.load_id ORDER BY f.seq DESC) AS rn
    FROM cart_feed f JOIN loads_carts l ON l.load_id = f.load_id
    WHERE f.id IS NOT NULL) WHERE rn = 1)
SELECT c.id AS cart_id, l.load_id,
       c.userId IS DISTINCT FROM p.userId AS customer_changed,
       c.date IS DISTINCT FROM p.date AS date_changed,
       c.products IS DISTINCT FROM p.products AS lines_changed
FROM snap c JOIN snap p ON p.id = c.id AND p.idx + 1 = c.idx
JOIN loads_carts l ON l.idx = c.idx
WHERE c.userId IS DISTINCT FROM p.userId OR c.date IS DISTINCT FROM p.date
   OR c.products IS DISTINCT FROM p.products"""

VANISHED_CARTS_SQL = "WITH " + STORE_CTES + """,
last_seen AS (SELECT id, max(load_id) AS last_seen_load FROM cart_counting GROUP BY id)
SELECT c.id AS cart_id, CAST(s.last_seen_load AS INT) AS last_seen_load, c.customer_id,
       c.cart_date
FROM carts c JOIN last_seen s ON s.id = c.id
WHERE s.last_seen_load < (SELECT load_id FROM last_cart_load)"""

LATE_ARRIVING_CARTS_SQL = "WITH " + CART_TIME_CTES + """,
loads AS (
  SELECT load_id, row_number() OVER (ORDER BY load_id) AS idx,
         lag(started_at) OVER (ORDER BY load_id) AS prev_started
  FROM load_runs WHERE carts_at IS NOT NULL),
first_rec AS (
  SELECT * FROM (
    SELECT f.id, f.load_id, f.fetched_at, f.date,
           row_number() OVER (PARTITION BY f.id ORDER BY f.load_id, f.seq DESC) AS rn
    FROM cart_feed f JOIN loads l ON l.load_id = f.load_id WHERE f.id IS NOT NULL)
  WHERE rn = 1)
SELECT r.id AS cart_id, t.parsed AS first_date, r.fetched_at AS first_seen,
       CAST(floor((epoch_us(r.fetched_at) - epoch_us(t.parsed)) / 86400000000) AS INT)
         AS delay_days
FROM first_rec r JOIN loads l ON l.load_id = r.load_id
LEFT JOIN cart_time t ON t.date_text = r.date
WHERE l.idx > 1 AND t.parsed IS NOT NULL AND t.parsed < l.prev_started"""

PRICE_CHANGE_ALERTS_SQL = "WITH " + _PRICE_VERSIONS + """
SELECT id, valid_from, old_price, price AS new_price, change_ratio FROM (
  SELECT *, lag(price) OVER (PARTITION BY id ORDER BY valid_from) AS old_price,
         CAST(price AS DOUBLE) / CAST(lag(price) OVER (PARTITION BY id ORDER BY valid_from)
                                      AS DOUBLE) AS change_ratio
  FROM price_history)
WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price > 0
  AND (change_ratio >= 1.5 OR change_ratio <= 0.5)"""

PRICE_RESTATED_REVENUE_SQL = "WITH " + STORE_CTES + "," + _PRICE_VERSIONS + """
SELECT CAST(f.cart_date AS DATE) AS sales_date, sum(f.line_revenue) AS revenue_current,
       sum(h.price * f.quantity) AS revenue_then
FROM fact f JOIN carts c ON c.id = f.cart_id
LEFT JOIN price_history h ON h.id = f.product_id AND h.valid_from <= c.inserted_at
     AND (h.valid_to IS NULL OR c.inserted_at < h.valid_to)
GROUP BY 1"""

DUPLICATE_CUSTOMER_ACCOUNTS_SQL = "WITH " + STORE_CTES + """
SELECT email_key, list(DISTINCT id ORDER BY id) AS ids, count(DISTINCT id) AS accounts
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, id
      FROM customers WHERE email IS NOT NULL)
GROUP BY email_key HAVING count(DISTINCT id) >= 2"""

STORE_STATE_AT_LOAD_SQL = ("WITH runs_to_3 AS (SELECT * FROM load_runs WHERE load_id <= 3), "
                           + STORE_CTES.replace("load_runs", "runs_to_3") + """
SELECT 'products' AS table_name, id, updated_at FROM products
UNION ALL SELECT 'customers', id, updated_at FROM customers
UNION ALL SELECT 'carts', id, updated_at FROM carts""")

CONFORM_CARTS_TO_TARGET_SQL = "WITH " + STORE_CTES + """
SELECT id, customer_id AS user_id, cart_date, inserted_at, updated_at FROM carts"""
