"""DuckDB statements stating what the dashboard and analysis jobs return."""

from tillroll.plans.store_sql import STORE_CTES

# Store CTEs plus the per-cart summary and the per-customer lifetime summary.
REPORT_CTES = STORE_CTES + """,
cvs AS (
  SELECT cart_id, any_value(customer_id) AS customer_id, any_value(cart_date) AS cart_date,
         count(*) AS lines, count(DISTINCT product_id) AS distinct_products,
         CAST(sum(quantity) AS BIGINT) AS units, sum(line_revenue) AS cart_value
  FROM fact GROUP BY cart_id),
cps AS (
  SELECT s.customer_id, cu.username, min(s.cart_date) AS first_purchase,
         max(s.cart_date) AS last_purchase, count(*) AS orders,
         CAST(sum(s.units) AS BIGINT) AS units, CAST(sum(s.cart_value) AS DECIMAL(33,2)) AS revenue,
         avg(CAST(s.cart_value AS DOUBLE)) AS avg_cart_value
  FROM cvs s LEFT JOIN customers cu ON cu.id = s.customer_id
  WHERE s.customer_id IS NOT NULL GROUP BY s.customer_id, cu.username),
mtc AS (
  SELECT customer_id, username, count(DISTINCT cart_id) AS orders,
         sum(line_revenue) AS total_revenue FROM fact GROUP BY 1, 2)
"""


def with_reports(select: str) -> str:
    return "WITH " + REPORT_CTES + "\n" + select


TOP_CUSTOMERS_RANKED_SQL = with_reports("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id, username NULLS FIRST)
            AS INT) AS rank_no, customer_id, username, orders, total_revenue
FROM mtc WHERE customer_id IS NOT NULL AND total_revenue IS NOT NULL
ORDER BY total_revenue DESC, customer_id, username NULLS FIRST LIMIT 10""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_reports("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INT) AS rank_no, *
FROM (SELECT product_id, any_value(product_name) AS product_name,
             any_value(category) AS category, CAST(sum(quantity) AS BIGINT) AS units,
             count(DISTINCT cart_id) AS carts, sum(line_revenue) AS revenue
      FROM fact GROUP BY product_id HAVING sum(line_revenue) IS NOT NULL)
ORDER BY revenue DESC, product_id LIMIT 20""")

DAILY_SALES_BY_CATEGORY_SQL = with_reports("""
SELECT CAST(cart_date AS DATE) AS sales_date, category, count(DISTINCT cart_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, sum(line_revenue) AS revenue
FROM fact GROUP BY 1, 2""")

MONTHLY_SALES_SQL = with_reports("""
SELECT CAST(date_trunc('month', cart_date) AS DATE) AS month, count(DISTINCT cart_id) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units_sold,
       sum(line_revenue) AS revenue
FROM fact GROUP BY 1""")

SALES_BY_CITY_SQL = with_reports("""
SELECT city, count(DISTINCT cart_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(line_revenue) AS revenue
FROM fact GROUP BY 1""")

CART_VALUE_SUMMARY_SQL = with_reports("SELECT * FROM cvs")

AVERAGE_ORDER_VALUE_DAILY_SQL = with_reports("""
SELECT CAST(cart_date AS DATE) AS sales_date, count(*) AS orders,
       avg(CAST(cart_value AS DOUBLE)) AS avg_cart_value, avg(CAST(units AS DOUBLE)) AS avg_units,
       max(cart_value) AS max_cart_value
FROM cvs GROUP BY 1""")

REVENUE_RUNNING_TOTALS_SQL = with_reports("""
SELECT sales_date, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY sales_date ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND CURRENT ROW) AS DECIMAL(33,2)) AS running_revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY sales_date RANGE BETWEEN INTERVAL 6 DAY
                                            PRECEDING AND CURRENT ROW) AS DECIMAL(33,2))
         AS revenue_7d
FROM (SELECT CAST(cart_date AS DATE) AS sales_date, sum(line_revenue) AS revenue
      FROM fact WHERE cart_date IS NOT NULL GROUP BY 1)""")

CUSTOMER_PURCHASE_SUMMARY_SQL = with_reports("SELECT * FROM cps")

NEW_VS_RETURNING_DAILY_SQL = with_reports("""
SELECT sales_date,
       count(DISTINCT customer_id) FILTER (WHERE first_day = sales_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE first_day < sales_date) AS returning_customers,
       CAST(sum(cart_value) FILTER (WHERE first_day = sales_date) AS DECIMAL(33,2)) AS revenue_new,
       CAST(sum(cart_value) FILTER (WHERE first_day < sales_date) AS DECIMAL(33,2))
         AS revenue_returning
FROM (SELECT customer_id, cart_value, CAST(cart_date AS DATE) AS sales_date,
             min(CAST(cart_date AS DATE)) OVER (PARTITION BY customer_id) AS first_day
      FROM cvs WHERE customer_id IS NOT NULL AND cart_date IS NOT NULL)
GROUP BY sales_date""")

MONTHLY_COHORT_RETENTION_SQL = with_reports("""
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers,
       any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM (SELECT customer_id, cohort_month,
             CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12
                  + month(cohort_month)) AS INT) AS months_since,
             count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM (SELECT customer_id, CAST(date_trunc('month', cart_date) AS DATE) AS month,
                   min(CAST(date_trunc('month', cart_date) AS DATE))
                     OVER (PARTITION BY customer_id) AS cohort_month
            FROM cvs WHERE customer_id IS NOT NULL AND cart_date IS NOT NULL))
GROUP BY 1, 2""")

RFM_SCORES_SQL = with_reports("""
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY recency_days, customer_id) - 1)
                      / count(*) OVER ()) AS INT) AS r_score,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY frequency DESC, customer_id) - 1)
                      / count(*) OVER ()) AS INT) AS f_score,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY monetary DESC, customer_id) - 1)
                      / count(*) OVER ()) AS INT) AS m_score
FROM (SELECT customer_id,
             CAST(floor((epoch_us(max(last_purchase) OVER ()) - epoch_us(last_purchase))
                        / 86400000000) AS INT) AS recency_days,
             orders AS frequency, revenue AS monetary
      FROM cps WHERE last_purchase IS NOT NULL AND revenue IS NOT NULL)""")

CATEGORY_SHARE_BY_MONTH_SQL = with_reports("""
SELECT month, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE)
       END AS share
FROM (SELECT CAST(date_trunc('month', cart_date) AS DATE) AS month, category,
             sum(line_revenue) AS revenue
      FROM fact WHERE cart_date IS NOT NULL AND line_revenue IS NOT NULL GROUP BY 1, 2)""")

CUSTOMER_GEO_GRID_SQL = with_reports("""
SELECT CAST(floor(c.lat) AS INT) AS cell_lat, CAST(floor(c.lng) AS INT) AS cell_lng,
       count(*) AS customers, CAST(sum(p.revenue) AS DECIMAL(33,2)) AS revenue
FROM customers c LEFT JOIN cps p ON p.customer_id = c.id
WHERE isfinite(c.lat) AND isfinite(c.lng) AND c.lat BETWEEN -90 AND 90
  AND c.lng BETWEEN -180 AND 180
GROUP BY 1, 2""")

CART_SIZE_DISTRIBUTION_SQL = with_reports("""
SELECT lines, count(*) AS carts, CAST(sum(cart_value) AS DECIMAL(33,2)) AS revenue
FROM cvs GROUP BY 1""")

CATEGORY_PRICE_STATS_SQL = with_reports("""
SELECT category, count(*) AS products, count(price) AS priced, min(price) AS min_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, max(price) AS max_price
FROM products GROUP BY 1""")

REVENUE_CONCENTRATION_SQL = with_reports("""
SELECT row_number() OVER w AS rank_no, customer_id, username, total_revenue,
       CAST(sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS cumulative_share
FROM mtc WHERE customer_id IS NOT NULL AND total_revenue > 0
WINDOW w AS (ORDER BY total_revenue DESC, customer_id, username NULLS FIRST)""")

UNSOLD_PRODUCTS_SQL = with_reports("""
SELECT id, title, category, price FROM products
WHERE id NOT IN (SELECT product_id FROM fact)""")

CUSTOMER_REPEAT_GAPS_SQL = with_reports("""
SELECT customer_id, count(*) AS gaps, avg(gap) AS avg_gap_days, min(gap) AS min_gap_days,
       max(gap) AS max_gap_days
FROM (SELECT customer_id,
             (epoch_us(cart_date) - epoch_us(lag(cart_date) OVER (PARTITION BY customer_id
                                                ORDER BY cart_date, cart_id))) / 86400000000.0
             AS gap
      FROM cvs WHERE customer_id IS NOT NULL AND cart_date IS NOT NULL)
WHERE gap IS NOT NULL GROUP BY customer_id""")

SALES_BY_HOUR_OF_WEEK_SQL = with_reports("""
SELECT CAST(isodow(cart_date) AS INT) AS weekday, CAST(hour(cart_date) AS INT) AS hour,
       count(DISTINCT cart_id) AS orders, sum(line_revenue) AS revenue
FROM fact WHERE cart_date IS NOT NULL GROUP BY 1, 2""")

ORPHAN_LINES_REPORT_SQL = with_reports("""
SELECT reason, count(*) AS rows, count(DISTINCT cart_id) AS carts,
       CAST(sum(quantity) AS BIGINT) AS units
FROM (SELECT 'null_product' AS reason, cart_id, quantity FROM cart_items
      WHERE product_id IS NULL
      UNION ALL SELECT 'unknown_product', cart_id, quantity FROM cart_items
      WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
      UNION ALL SELECT 'null_customer', cart_id, quantity FROM fact WHERE customer_id IS NULL
      UNION ALL SELECT 'unknown_customer', cart_id, quantity FROM fact
      WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers))
GROUP BY reason""")

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = with_reports("""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       any_value(ca.n) AS carts_a, any_value(cb.n) AS carts_b,
       count(*) / (any_value(ca.n) + any_value(cb.n) - count(*)) AS jaccard
FROM (SELECT DISTINCT cart_id, product_id FROM fact) a
JOIN (SELECT DISTINCT cart_id, product_id FROM fact) b
  ON a.cart_id = b.cart_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT cart_id) AS n FROM fact GROUP BY 1) ca
  ON ca.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT cart_id) AS n FROM fact GROUP BY 1) cb
  ON cb.product_id = b.product_id
GROUP BY 1, 2 HAVING count(*) >= 20""")
