"""DuckDB statement stating what the arrivals-per-minute stream returns over the whole feed."""

STREAM_ARRIVALS_PER_MINUTE_SQL = """
SELECT load_id, date_trunc('minute', fetched_at) AS window_start, count(*) AS records,
       count(DISTINCT id) AS distinct_carts,
       CAST(sum(coalesce(len(products), 0)) AS BIGINT) AS lines
FROM cart_feed GROUP BY 1, 2"""
