"""DuckDB statements that state what the store tables, the fact and the marts hold.

They are an independent, row-by-row formulation of the same rules (window
``row_number`` instead of ``max_by``, SQL string functions instead of Spark
expressions) and are used by the tests as the expected result over the landed
tables registered as views under their own names.
"""

# Cart time grammar, the same one ``tillroll.functions.parsing`` accepts.
_CART_TIME_PATTERN = (
    r"^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})|(\d{4})-W(\d{2})-(\d))"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:(Z)|([+-])(\d{2}):(\d{2}))?)?$"
)

# Coordinate number grammar: digits with single underscores, one optional point, exponent.
_COORD_PATTERN = (r"[+-]?(?:[0-9](?:_?[0-9])*\.(?:[0-9](?:_?[0-9])*)?|\.[0-9](?:_?[0-9])*"
                  r"|[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?")

# Parsed cart time of every distinct date text of cart_feed.
CART_TIME_CTES = """
date_texts AS (SELECT DISTINCT date AS date_text FROM cart_feed WHERE date IS NOT NULL),
date_parts AS (
  SELECT date_text,
         regexp_extract(date_text, '@P', ['y','mo','d','cy','cmo','cd','wy','w','wd',
                                          'hh','mi','ss','fr','z','sg','oh','om']) AS p
  FROM date_texts WHERE regexp_matches(date_text, '@P')),
date_days AS (
  SELECT date_text, p,
         CASE WHEN p.wy <> '' THEN
                CASE WHEN TRY_CAST(p.w AS INT) BETWEEN 1 AND 53 AND TRY_CAST(p.wd AS INT) BETWEEN 1 AND 7
                      AND week(make_date(TRY_CAST(p.wy AS INT), 1, 4)
                               - CAST(isodow(make_date(TRY_CAST(p.wy AS INT), 1, 4)) - 1 AS INT)
                               + (TRY_CAST(p.w AS INT) - 1) * 7 + (TRY_CAST(p.wd AS INT) - 1))
                          = TRY_CAST(p.w AS INT)
                     THEN make_date(TRY_CAST(p.wy AS INT), 1, 4)
                          - CAST(isodow(make_date(TRY_CAST(p.wy AS INT), 1, 4)) - 1 AS INT)
                          + (TRY_CAST(p.w AS INT) - 1) * 7 + (TRY_CAST(p.wd AS INT) - 1) END
              ELSE CAST(try_strptime(coalesce(nullif(p.y, '') || '-' || p.mo || '-' || p.d,
                                              p.cy || '-' || p.cmo || '-' || p.cd),
                                     '%Y-%m-%d') AS DATE) END AS day
  FROM date_parts),
cart_time AS (
  SELECT date_text,
         CASE WHEN day IS NOT NULL
               AND coalesce(TRY_CAST(nullif(p.hh, '') AS INT), 0) < 24
               AND coalesce(TRY_CAST(nullif(p.mi, '') AS INT), 0) < 60
               AND coalesce(TRY_CAST(nullif(p.ss, '') AS INT), 0) < 60
               AND coalesce(TRY_CAST(nullif(p.oh, '') AS INT), 0) < 24
               AND coalesce(TRY_CAST(nullif(p.om, '') AS INT), 0) < 60
          THEN make_timestamp(
            (CAST(day - DATE '1970-01-01' AS BIGINT) * 86400
             + coalesce(TRY_CAST(nullif(p.hh, '') AS BIGINT), 0) * 3600
             + coalesce(TRY_CAST(nullif(p.mi, '') AS BIGINT), 0) * 60
             + coalesce(TRY_CAST(nullif(p.ss, '') AS BIGINT), 0)
             - (CASE WHEN p.sg = '-' THEN -1 ELSE 1 END)
               * (coalesce(TRY_CAST(nullif(p.oh, '') AS BIGINT), 0) * 3600
                  + coalesce(TRY_CAST(nullif(p.om, '') AS BIGINT), 0) * 60)) * 1000000
            + CASE WHEN p.fr <> '' THEN CAST(rpad(left(p.fr, 6), 6, '0') AS BIGINT) ELSE 0 END)
          END AS parsed
  FROM date_days)
""".replace("@P", _CART_TIME_PATTERN)


def coordinate_sql(text: str) -> str:
    """DuckDB expression converting coordinate text by the store's coordinate rule."""
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '{_COORD_PATTERN}') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN CAST('nan' AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') THEN "
            f"CASE WHEN {t} LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END "
            f"END")


PRICE_SQL = "CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2))"

# The four store tables and the fact, as CTEs over the landed tables.
STORE_CTES = CART_TIME_CTES + f""",
product_latest AS (
  SELECT f.*, r.products_at AS stage_at,
         row_number() OVER (PARTITION BY f.id ORDER BY f.load_id DESC, f.seq DESC) AS rn
  FROM product_feed f JOIN load_runs r ON r.load_id = f.load_id
  WHERE f.id IS NOT NULL AND r.products_at IS NOT NULL),
products AS (
  SELECT id, title, {PRICE_SQL} AS price, description, category, image,
         rating.rate AS rating_rate, rating.count AS rating_count, stage_at AS updated_at
  FROM product_latest WHERE rn = 1),
user_latest AS (
  SELECT f.*, r.customers_at AS stage_at,
         row_number() OVER (PARTITION BY f.id ORDER BY f.load_id DESC, f.seq DESC) AS rn
  FROM user_feed f JOIN load_runs r ON r.load_id = f.load_id
  WHERE f.id IS NOT NULL AND r.customers_at IS NOT NULL),
customers AS (
  SELECT id, email, username, name.firstname AS first_name, name.lastname AS last_name,
         address.city AS city, address.street AS street, address.number AS street_number,
         address.zipcode AS zipcode,
         {coordinate_sql('address.geolocation.lat')} AS lat,
         {coordinate_sql('address.geolocation.long')} AS lng,
         phone, stage_at AS updated_at
  FROM user_latest WHERE rn = 1),
cart_counting AS (
  SELECT f.*, r.carts_at AS stage_at
  FROM cart_feed f JOIN load_runs r ON r.load_id = f.load_id
  WHERE f.id IS NOT NULL AND r.carts_at IS NOT NULL),
cart_latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_id DESC, seq DESC) AS rn,
         min(stage_at) OVER (PARTITION BY id) AS first_stage_at
  FROM cart_counting),
carts AS (
  SELECT c.id, c.userId AS customer_id, t.parsed AS cart_date,
         c.first_stage_at AS inserted_at, c.stage_at AS updated_at
  FROM cart_latest c LEFT JOIN cart_time t ON t.date_text = c.date
  WHERE c.rn = 1),
last_cart_load AS (
  SELECT load_id, carts_at FROM load_runs WHERE carts_at IS NOT NULL
  ORDER BY load_id DESC LIMIT 1),
last_load_carts AS (
  SELECT f.id, f.products, l.carts_at,
         row_number() OVER (PARTITION BY f.id ORDER BY f.seq DESC) AS rn
  FROM cart_feed f JOIN last_cart_load l ON l.load_id = f.load_id
  WHERE f.id IS NOT NULL),
cart_items AS (
  SELECT id AS cart_id, line.productId AS product_id, line.quantity AS quantity,
         carts_at AS inserted_at, carts_at AS updated_at
  FROM (SELECT id, carts_at, unnest(products) AS line FROM last_load_carts WHERE rn = 1)),
fact AS (
  SELECT CAST(c.id AS VARCHAR) || '-' || CAST(i.product_id AS VARCHAR) AS line_id,
         c.id AS cart_id, c.cart_date, c.customer_id, cu.username, cu.city, i.product_id,
         p.title AS product_name, p.category, p.price, i.quantity,
         p.price * i.quantity AS line_revenue
  FROM carts c JOIN cart_items i ON i.cart_id = c.id
  JOIN products p ON p.id = i.product_id
  LEFT JOIN customers cu ON cu.id = c.customer_id)
"""


def with_store(select: str) -> str:
    """A full statement: the store CTEs followed by ``select``."""
    return "WITH " + STORE_CTES + "\n" + select


PRODUCTS_TABLE_SQL = with_store("SELECT * FROM products")
CUSTOMERS_TABLE_SQL = with_store("SELECT * FROM customers")
CARTS_TABLE_SQL = with_store("SELECT * FROM carts")
CART_ITEMS_TABLE_SQL = with_store("SELECT * FROM cart_items")
FACT_SALES_LINE_SQL = with_store("SELECT * FROM fact")
MART_SALES_DAILY_SQL = with_store("""
SELECT CAST(cart_date AS DATE) AS sales_date, count(DISTINCT cart_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, sum(line_revenue) AS revenue
FROM fact GROUP BY 1""")
MART_SALES_BY_CATEGORY_SQL = with_store("""
SELECT category, CAST(sum(quantity) AS BIGINT) AS units_sold, sum(line_revenue) AS revenue
FROM fact GROUP BY 1""")
MART_TOP_CUSTOMERS_SQL = with_store("""
SELECT customer_id, username, count(DISTINCT cart_id) AS orders,
       sum(line_revenue) AS total_revenue
FROM fact GROUP BY 1, 2""")
JOIN_CART_ITEMS_SQL = with_store("""
SELECT i.cart_id, i.product_id, i.quantity, c.customer_id, c.cart_date
FROM cart_items i JOIN carts c ON c.id = i.cart_id""")
JOIN_PRODUCTS_SQL = with_store("""
SELECT i.cart_id, i.product_id, i.quantity, p.title AS product_name, p.category, p.price
FROM cart_items i JOIN products p ON p.id = i.product_id""")
JOIN_CUSTOMERS_LEFT_SQL = with_store("""
SELECT c.id AS cart_id, c.customer_id, cu.username, cu.city
FROM carts c LEFT JOIN customers cu ON cu.id = c.customer_id""")
