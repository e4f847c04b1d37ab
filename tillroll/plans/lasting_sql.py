"""Statements that give the reports of the lasting store and of restated days, load by load from the feeds."""

from tillroll.plans.store_sql import CART_TIME_CTES, PRICE_SQL

_STAGES = """
runs AS (SELECT 'products' AS table_name, load_id, products_at AS at FROM load_runs
         UNION ALL SELECT 'customers', load_id, customers_at FROM load_runs
         UNION ALL SELECT 'carts', load_id, carts_at FROM load_runs),
records AS (SELECT r.table_name, r.load_id, r.at IS NOT NULL AS committed, f.seq, f.id FROM runs r JOIN (
              SELECT 'products' AS table_name, load_id, seq, id FROM product_feed
              UNION ALL SELECT 'customers', load_id, seq, id FROM user_feed
              UNION ALL SELECT 'carts', load_id, seq, id FROM cart_feed) f USING (table_name, load_id)
            WHERE f.id IS NOT NULL)"""

APPEND_NIGHT_TO_STORE_SQL = f"""
WITH {_STAGES},
ids AS (SELECT DISTINCT table_name, load_id, id FROM records WHERE committed),
firsts AS (SELECT table_name, id, min(load_id) AS first FROM ids GROUP BY ALL),
keyed AS (SELECT r.load_id, r.table_name, count(*) FILTER (i.id IS NOT NULL AND f.first = r.load_id) AS inserted,
                 count(*) FILTER (i.id IS NOT NULL AND f.first < r.load_id) AS overwritten,
                 count(*) FILTER (i.id IS NULL AND f.first < r.load_id) AS kept, 0::BIGINT AS removed
          FROM runs r LEFT JOIN firsts f USING (table_name)
          LEFT JOIN ids i ON i.table_name = r.table_name AND i.load_id = r.load_id AND i.id = f.id
          WHERE r.at IS NOT NULL GROUP BY ALL),
lines AS (SELECT l.load_id, coalesce(sum(len(c.products)), 0)::BIGINT AS n FROM load_runs l LEFT JOIN (
            SELECT load_id, id, arg_max({{'p': products}}, seq).p AS products FROM cart_feed
            WHERE id IS NOT NULL GROUP BY load_id, id) c USING (load_id)
          WHERE l.carts_at IS NOT NULL GROUP BY l.load_id)
SELECT load_id, table_name, inserted, overwritten, kept, removed FROM keyed
UNION ALL SELECT load_id, 'cart_items', n, 0, 0, coalesce(lag(n) OVER (ORDER BY load_id), 0) FROM lines"""

BACKFILL_FAILED_STAGES_SQL = f"""
WITH {_STAGES},
latest AS (SELECT table_name, id, committed, max({{'load_id': load_id, 'seq': seq}}) AS record FROM records GROUP BY ALL)
SELECT l.table_name, l.id, l.record.load_id AS load_id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'overwritten' END AS change
FROM latest l LEFT JOIN latest s ON s.table_name = l.table_name AND s.id = l.id AND s.committed
WHERE NOT l.committed AND (s.id IS NULL OR l.record > s.record)"""

DASHBOARD_RESTATEMENTS_SQL = f"""
WITH {CART_TIME_CTES},
carts AS (SELECT load_id, id, arg_max({{'date': date, 'products': products}}, seq) AS record
          FROM cart_feed WHERE id IS NOT NULL GROUP BY load_id, id),
lines AS (SELECT c.load_id, c.id AS cart_id, CAST(t.parsed AS DATE) AS sales_date, unnest(c.record.products) AS line
          FROM carts c LEFT JOIN cart_time t ON t.date_text = c.record.date),
prices AS (SELECT r.load_id, f.id, arg_max({{'price': {PRICE_SQL}}}, {{'load_id': f.load_id, 'seq': f.seq}}).price AS price
           FROM load_runs r JOIN load_runs l ON l.load_id <= r.load_id AND l.products_at IS NOT NULL
           JOIN product_feed f ON f.load_id = l.load_id WHERE f.id IS NOT NULL GROUP BY r.load_id, f.id),
shown AS (SELECT r.load_id, max(l.load_id) AS cart_load FROM load_runs r
          JOIN load_runs l ON l.load_id <= r.load_id AND l.carts_at IS NOT NULL GROUP BY r.load_id),
marts AS (SELECT s.load_id, l.sales_date, count(DISTINCT l.cart_id) AS orders, sum(l.line.quantity)::BIGINT AS units,
                 sum(p.price * l.line.quantity)::DECIMAL(33, 2) AS revenue
          FROM shown s JOIN lines l ON l.load_id = s.cart_load
          JOIN prices p ON p.load_id = s.load_id AND p.id = l.line.productId GROUP BY s.load_id, l.sales_date),
steps AS (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS before FROM load_runs),
days AS (SELECT s.load_id, s.before, d.sales_date FROM steps s CROSS JOIN (SELECT DISTINCT sales_date FROM marts) d)
SELECT d.load_id, d.sales_date, b.orders AS orders_before, a.orders AS orders_after, b.units AS units_before,
       a.units AS units_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM days d
LEFT JOIN marts a ON a.load_id = d.load_id AND a.sales_date IS NOT DISTINCT FROM d.sales_date
LEFT JOIN marts b ON b.load_id = d.before AND b.sales_date IS NOT DISTINCT FROM d.sales_date
WHERE a.orders IS DISTINCT FROM b.orders OR a.units IS DISTINCT FROM b.units OR a.revenue IS DISTINCT FROM b.revenue"""
