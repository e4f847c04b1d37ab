"""DuckDB statements stating what the feed-level jobs return."""

from tillroll.plans.store_sql import CART_TIME_CTES, PRICE_SQL, coordinate_sql

FLATTEN_PRODUCTS_SQL = f"""
SELECT id, title, {PRICE_SQL} AS price, description, category, image,
       rating.rate AS rating_rate, rating.count AS rating_count, load_id, seq
FROM product_feed"""

FLATTEN_CUSTOMERS_SQL = f"""
SELECT id, email, username, name.firstname AS first_name, name.lastname AS last_name,
       address.city AS city, address.street AS street, address.number AS street_number,
       address.zipcode AS zipcode, {coordinate_sql('address.geolocation.lat')} AS lat,
       {coordinate_sql('address.geolocation.long')} AS lng, phone, load_id, seq
FROM user_feed"""

FLATTEN_CARTS_SQL = "WITH " + CART_TIME_CTES + """
SELECT f.id, f.userId AS customer_id, t.parsed AS cart_date,
       CAST(coalesce(len(f.products), 0) AS INT) AS line_count, f.load_id, f.seq
FROM cart_feed f LEFT JOIN cart_time t ON t.date_text = f.date"""

EXPLODE_CART_ITEMS_SQL = """
SELECT id AS cart_id, CAST(pos - 1 AS INT) AS line_pos, products[pos].productId AS product_id,
       products[pos].quantity AS quantity, load_id, seq
FROM (SELECT *, unnest(range(1, len(products) + 1)) AS pos FROM cart_feed
      WHERE len(products) > 0)"""

CART_DATE_PARSING_SQL = "WITH " + CART_TIME_CTES + """
SELECT f.date AS date_text, t.parsed, count(*) AS occurrences
FROM cart_feed f LEFT JOIN cart_time t ON t.date_text = f.date
GROUP BY f.date, t.parsed"""

COORDINATE_PARSING_SQL = f"""
WITH texts AS (
  SELECT address.geolocation.lat AS coord_text FROM user_feed
  UNION ALL SELECT address.geolocation.long FROM user_feed)
SELECT coord_text, {coordinate_sql('coord_text')} AS value, count(*) AS occurrences
FROM texts GROUP BY coord_text"""


def _row_counts(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, load_id, count(*) AS records,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed} d
                                         WHERE d.load_id = f.load_id)) AS exact_copies,
       count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {feed} d
                                              WHERE d.load_id = f.load_id AND d.id IS NOT NULL)
                              GROUP BY id HAVING count(*) >= 2)) AS conflicting_ids
FROM {feed} f GROUP BY load_id"""


LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    _row_counts(f) for f in ("product_feed", "user_feed", "cart_feed"))


def _quarantine(feed: str, stage_col: str) -> str:
    return f"""
SELECT DISTINCT '{feed}' AS feed, f.load_id, f.seq, f.id,
       CASE WHEN f.id IS NULL THEN 'null_id' ELSE 'conflict_superseded' END AS reason
FROM {feed} f JOIN load_runs r ON r.load_id = f.load_id AND r.{stage_col} IS NOT NULL
WHERE f.id IS NULL OR EXISTS (SELECT 1 FROM {feed} g WHERE g.load_id = f.load_id
                              AND g.id = f.id AND g.seq > f.seq)"""


FEED_QUARANTINE_SQL = " UNION ALL ".join([
    _quarantine("product_feed", "products_at"), _quarantine("user_feed", "customers_at"),
    _quarantine("cart_feed", "carts_at")])

FEED_QUALITY_REPORT_SQL = "WITH " + CART_TIME_CTES + f""",
checks AS (
  SELECT 'product_feed' AS feed, load_id, 'null_price' AS check_name, count(*) AS n
    FROM product_feed WHERE price IS NULL GROUP BY load_id
  UNION ALL SELECT 'product_feed', load_id, 'null_category', count(*)
    FROM product_feed WHERE category IS NULL GROUP BY load_id
  UNION ALL SELECT 'product_feed', load_id, 'null_rating', count(*)
    FROM product_feed WHERE rating IS NULL GROUP BY load_id
  UNION ALL SELECT 'user_feed', load_id, 'bad_coordinate',
    sum(CASE WHEN address.geolocation.lat IS NOT NULL
              AND ({coordinate_sql('address.geolocation.lat')}) IS NULL THEN 1 ELSE 0 END
      + CASE WHEN address.geolocation.long IS NOT NULL
              AND ({coordinate_sql('address.geolocation.long')}) IS NULL THEN 1 ELSE 0 END)
    FROM user_feed GROUP BY load_id
  UNION ALL SELECT 'user_feed', load_id, 'null_address', count(*)
    FROM user_feed WHERE address IS NULL GROUP BY load_id
  UNION ALL SELECT 'cart_feed', f.load_id, 'bad_date', count(*)
    FROM cart_feed f LEFT JOIN cart_time t ON t.date_text = f.date
    WHERE f.date IS NOT NULL AND t.parsed IS NULL GROUP BY f.load_id
  UNION ALL SELECT 'cart_feed', load_id, 'null_date', count(*)
    FROM cart_feed WHERE date IS NULL GROUP BY load_id
  UNION ALL SELECT 'cart_feed', load_id, 'empty_lines', count(*)
    FROM cart_feed WHERE products IS NULL OR len(products) = 0 GROUP BY load_id
  UNION ALL SELECT 'cart_feed', load_id, 'bad_quantity', count(*)
    FROM (SELECT load_id, unnest(products) AS l FROM cart_feed)
    WHERE l.quantity IS NULL OR l.quantity < 1 GROUP BY load_id
  UNION ALL SELECT 'cart_feed', load_id, 'null_product', count(*)
    FROM (SELECT load_id, unnest(products) AS l FROM cart_feed)
    WHERE l.productId IS NULL GROUP BY load_id)
SELECT feed, load_id, check_name, CAST(n AS BIGINT) AS bad_count FROM checks WHERE n > 0"""
