"""DuckDB statement stating what the nightly load reports."""

NIGHTLY_STORE_LOAD_SQL = """
WITH tabs AS (SELECT * FROM (VALUES ('products'), ('customers'), ('carts'), ('cart_items'))
              AS t(table_name)),
received AS (
  SELECT 'product_feed' AS feed, load_id, count(*) AS n FROM product_feed GROUP BY load_id
  UNION ALL SELECT 'user_feed', load_id, count(*) FROM user_feed GROUP BY load_id
  UNION ALL SELECT 'cart_feed', load_id, count(*) FROM cart_feed GROUP BY load_id),
first_seen AS (
  SELECT 'products' AS table_name, f.id, min(f.load_id) AS load_id
  FROM product_feed f JOIN load_runs r ON r.load_id = f.load_id
  WHERE f.id IS NOT NULL AND r.products_at IS NOT NULL GROUP BY f.id
  UNION ALL
  SELECT 'customers', f.id, min(f.load_id)
  FROM user_feed f JOIN load_runs r ON r.load_id = f.load_id
  WHERE f.id IS NOT NULL AND r.customers_at IS NOT NULL GROUP BY f.id
  UNION ALL
  SELECT 'carts', f.id, min(f.load_id)
  FROM cart_feed f JOIN load_runs r ON r.load_id = f.load_id
  WHERE f.id IS NOT NULL AND r.carts_at IS NOT NULL GROUP BY f.id),
item_counts AS (
  SELECT load_id, sum(coalesce(len(products), 0)) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, id ORDER BY seq DESC) AS rn
    FROM cart_feed WHERE id IS NOT NULL) WHERE rn = 1 GROUP BY load_id),
grid AS (
  SELECT r.*, t.table_name,
         (SELECT max(q.load_id) FROM load_runs q
          WHERE q.carts_at IS NOT NULL AND q.load_id <= r.load_id) AS items_load
  FROM load_runs r, tabs t)
SELECT g.load_id, g.table_name,
       CASE g.table_name WHEN 'products' THEN g.products_at IS NOT NULL
                         WHEN 'customers' THEN g.customers_at IS NOT NULL
                         ELSE g.carts_at IS NOT NULL END AS committed,
       coalesce((SELECT n FROM received x
                 WHERE x.load_id = g.load_id
                   AND x.feed = CASE g.table_name WHEN 'products' THEN 'product_feed'
                                                  WHEN 'customers' THEN 'user_feed'
                                                  ELSE 'cart_feed' END), 0) AS records_received,
       CASE WHEN g.table_name = 'cart_items'
            THEN coalesce((SELECT CAST(n AS BIGINT) FROM item_counts i
                           WHERE i.load_id = g.items_load), 0)
            ELSE (SELECT count(*) FROM first_seen s
                  WHERE s.table_name = g.table_name AND s.load_id <= g.load_id) END AS rows_after
FROM grid g"""
