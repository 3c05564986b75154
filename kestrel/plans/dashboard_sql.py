"""Reference SQL (DuckDB dialect) for the dashboard jobs, over a view named
``store_orders``.  Tests run these in DuckDB and compare with the Spark jobs.
"""

CLEANED_ORDERS_SQL = """
WITH parsed AS (
  SELECT * REPLACE (
    CAST(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(order_date, '%m/%d/%Y') END AS TIMESTAMP) AS order_date)
  FROM store_orders
)
SELECT * FROM parsed
WHERE row_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
  AND ship_mode IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
  AND country IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
  AND region IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
  AND product_name IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND quantity IS NOT NULL
  AND discount IS NOT NULL AND NOT isnan(discount) AND profit IS NOT NULL AND NOT isnan(profit)
  AND loaded_at IS NOT NULL
"""


def _over_cleaned(body: str) -> str:
    return f"WITH cleaned AS ({CLEANED_ORDERS_SQL})\n{body}"


MONTHLY_SALES_SQL = _over_cleaned(
    "SELECT strftime(order_date, '%Y-%m') AS month, sum(sales) AS sales FROM cleaned GROUP BY 1"
)

SALES_KPIS_SQL = _over_cleaned(
    """SELECT total_sales, total_profit,
       '$' || format('{:,.2f}', round_even(total_sales, 2)) AS total_sales_text,
       '$' || format('{:,.2f}', round_even(total_profit, 2)) AS total_profit_text
FROM (SELECT coalesce(sum(sales), 0.0) AS total_sales, coalesce(sum(profit), 0.0) AS total_profit FROM cleaned)"""
)

SALES_PIVOT_SQL = _over_cleaned(
    """SELECT c.category, s.sub_category, coalesce(sum(x.sales), 0.0) AS sales
FROM (SELECT DISTINCT category FROM cleaned) c
CROSS JOIN (SELECT DISTINCT sub_category FROM cleaned) s
LEFT JOIN cleaned x ON x.category = c.category AND x.sub_category = s.sub_category
GROUP BY 1, 2"""
)

SEGMENT_PROFIT_SHARE_SQL = _over_cleaned(
    """SELECT segment, profit,
       round_even(100.0 * profit / nullif(sum(profit) OVER (), 0.0), 1) AS share_pct
FROM (SELECT segment, sum(profit) AS profit FROM cleaned GROUP BY 1)"""
)

CATEGORY_SUMMARY_SQL = _over_cleaned(
    "SELECT category, sum(sales) AS sales, sum(profit) AS profit FROM cleaned GROUP BY 1"
)

SUBCATEGORY_PROFIT_RANKED_SQL = _over_cleaned(
    """SELECT sub_category, profit, CAST(row_number() OVER (ORDER BY profit DESC, sub_category) AS INTEGER) AS rank
FROM (SELECT sub_category, sum(profit) AS profit FROM cleaned GROUP BY 1)"""
)

FILTER_CHOICES_SQL = _over_cleaned(
    """SELECT DISTINCT 'category' AS kind, category AS value FROM cleaned
UNION ALL SELECT DISTINCT 'segment', segment FROM cleaned
UNION ALL SELECT 'min_date', strftime(min(order_date), '%Y-%m-%d') FROM cleaned HAVING count(*) > 0
UNION ALL SELECT 'max_date', strftime(max(order_date), '%Y-%m-%d') FROM cleaned HAVING count(*) > 0"""
)

SALES_DASHBOARD_CELLS_SQL = f"""
WITH kpis AS ({SALES_KPIS_SQL}),
monthly AS ({MONTHLY_SALES_SQL}),
piv AS ({SALES_PIVOT_SQL}),
seg AS ({SEGMENT_PROFIT_SHARE_SQL}),
cat AS ({CATEGORY_SUMMARY_SQL}),
sub AS ({SUBCATEGORY_PROFIT_RANKED_SQL})
SELECT 'total_sales' AS report, NULL::VARCHAR AS k1, NULL::VARCHAR AS k2, total_sales AS value FROM kpis
UNION ALL SELECT 'total_profit', NULL, NULL, total_profit FROM kpis
UNION ALL SELECT 'monthly_sales', month, NULL, sales FROM monthly
UNION ALL SELECT 'pivot', category, sub_category, sales FROM piv
UNION ALL SELECT 'segment_profit', segment, NULL, profit FROM seg
UNION ALL SELECT 'segment_share', segment, NULL, share_pct FROM seg
UNION ALL SELECT 'category_sales', category, NULL, sales FROM cat
UNION ALL SELECT 'category_profit', category, NULL, profit FROM cat
UNION ALL SELECT 'subcategory_profit', sub_category, NULL, profit FROM sub
"""

MONTHLY_SALES_REVISIONS_SQL = _over_cleaned(
    """, arrived AS (
  SELECT strftime(order_date, '%Y-%m') AS month, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS loaded_month,
         count(*) AS lines, sum(sales) AS sales
  FROM cleaned GROUP BY 1, 2)
SELECT *, sum(sales) OVER (PARTITION BY month ORDER BY loaded_month) AS known_sales,
       sum(sales) OVER (PARTITION BY month ORDER BY loaded_month) / nullif(sum(sales) OVER (PARTITION BY month), 0) AS known_share
FROM arrived"""
)
