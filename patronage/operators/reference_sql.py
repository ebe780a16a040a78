"""Plain SQL statements of what the main results compute, over tables named
``invoice_lines`` and ``segment_scheme``.

They state each result in the simplest single-machine form (ordered windows
over the whole table, exact aggregates) and serve as the independent check of
the distributed plans. They run on DuckDB in the tests.
"""

# The working table: distinct raw rows that are completed sales.
WORKING_LINES = """
SELECT DISTINCT *
FROM invoice_lines
WHERE NOT (
    coalesce(starts_with(InvoiceNo, 'C'), false)
    OR coalesce(Quantity <= 0, false)
    OR coalesce(UnitPrice <= 0 AND NOT isnan(UnitPrice), false)
)
"""

# Per customer recency, frequency and exact spend against the latest date.
CUSTOMER_RFM = f"""
WITH w AS ({WORKING_LINES}),
ref AS (SELECT max(InvoiceDate) AS d FROM w)
SELECT CustomerID,
       max(InvoiceDate) AS last_purchase,
       CAST(floor((epoch_us((SELECT d FROM ref)) - epoch_us(max(InvoiceDate))) / 86400000000.0) AS BIGINT)
           AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency,
       CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS monetary
FROM w
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
"""

# Mid-rank scores from ordered windows over the whole customer table.
RFM_SCORES = f"""
WITH c AS (
    SELECT CustomerID, recency_days, frequency, CAST(monetary AS DECIMAL(38,4)) AS m
    FROM ({CUSTOMER_RFM})
),
r AS (
    SELECT *,
        count(*) OVER (ORDER BY recency_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r_at,
        count(*) OVER (PARTITION BY recency_days) AS r_t,
        count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_at,
        count(*) OVER (PARTITION BY frequency) AS f_t,
        count(*) OVER (ORDER BY m RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m_at,
        count(*) OVER (PARTITION BY m) AS m_t,
        count(*) OVER () AS n
    FROM c
)
SELECT CustomerID, recency_days, frequency, CAST(m AS DOUBLE) AS monetary,
       CAST(6 - ((5 * (2 * r_at - r_t)) // (2 * n) + 1) AS INTEGER) AS recency_score,
       CAST((5 * (2 * f_at - f_t)) // (2 * n) + 1 AS INTEGER) AS frequency_score,
       CAST((5 * (2 * m_at - m_t)) // (2 * n) + 1 AS INTEGER) AS monetary_score
FROM r
"""

# Segment label from the score total: the scheme row with the largest threshold not above it.
CUSTOMER_SEGMENTS = f"""
WITH s AS ({RFM_SCORES}),
t AS (SELECT *, coalesce(recency_score, 0) + coalesce(frequency_score, 0) + coalesce(monetary_score, 0) AS total FROM s)
SELECT t.CustomerID, t.recency_days, t.frequency, t.monetary, t.recency_score, t.frequency_score,
       t.monetary_score, g.segment, g.segment_order
FROM t
JOIN segment_scheme g
  ON g.min_score_total = (SELECT max(min_score_total) FROM segment_scheme WHERE min_score_total <= t.total)
"""

SEGMENT_COUNTS = f"""
WITH seg AS ({CUSTOMER_SEGMENTS})
SELECT g.segment, g.segment_order, CAST(count(seg.CustomerID) AS BIGINT) AS customers
FROM segment_scheme g LEFT JOIN seg ON seg.segment = g.segment
GROUP BY g.segment, g.segment_order
ORDER BY g.segment_order
"""

SEGMENT_REVENUE = f"""
WITH seg AS ({CUSTOMER_SEGMENTS}),
per AS (
    SELECT g.segment, g.segment_order, count(seg.CustomerID) AS customers,
           coalesce(sum(CAST(seg.monetary AS DECIMAL(38,4))), 0) AS revenue,
           avg(CAST(seg.monetary AS DECIMAL(38,4))) AS mean_m,
           median(seg.monetary) AS median_m
    FROM segment_scheme g LEFT JOIN seg ON seg.segment = g.segment
    GROUP BY g.segment, g.segment_order
)
SELECT segment, segment_order, CAST(customers AS BIGINT) AS customers,
       CAST(round(revenue, 2) AS DOUBLE) AS revenue,
       CAST(round(revenue * 100 / sum(revenue) OVER (), 2) AS DOUBLE) AS revenue_share_percent,
       CAST(round(mean_m, 2) AS DOUBLE) AS monetary_mean,
       CAST(round(CAST(median_m AS DECIMAL(38,6)), 2) AS DOUBLE) AS monetary_median
FROM per ORDER BY segment_order
"""

DATASET_SUMMARY = f"""
WITH w AS ({WORKING_LINES})
SELECT count(*) AS rows, count(DISTINCT CustomerID) AS customers, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT Country) AS countries, min(InvoiceDate) AS first_date, max(InvoiceDate) AS last_date,
       CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
       avg(CAST(Quantity AS DOUBLE)) AS mean_quantity, avg(UnitPrice) AS mean_unit_price
FROM w
"""

COUNTRY_REVENUE = f"""
WITH w AS ({WORKING_LINES}),
per AS (
    SELECT Country, sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4))) AS rev
    FROM w WHERE Country IS NOT NULL GROUP BY Country
)
SELECT Country, CAST(rev AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY rev DESC, Country COLLATE "binary" ASC) AS INTEGER) AS revenue_rank
FROM per ORDER BY revenue_rank
"""

MONTHLY_TRENDS = f"""
WITH w AS ({WORKING_LINES})
SELECT strftime(InvoiceDate, '%Y-%m') AS month, count(DISTINCT InvoiceNo) AS transactions,
       CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM w GROUP BY 1 ORDER BY 1
"""

DUPLICATE_COUNT = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows
FROM invoice_lines
"""

CLEANING_FUNNEL = """
WITH d AS (SELECT DISTINCT * FROM invoice_lines),
f AS (
    SELECT coalesce(starts_with(InvoiceNo, 'C'), false) AS r1,
           coalesce(Quantity <= 0, false) AND NOT coalesce(starts_with(InvoiceNo, 'C'), false) AS r2,
           coalesce(UnitPrice <= 0 AND NOT isnan(UnitPrice), false) AS r3
    FROM d
)
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS deduplicated_rows,
       count(*) FILTER (WHERE r1) AS r1_rows, count(*) FILTER (WHERE r2) AS r2_rows,
       count(*) FILTER (WHERE r3) AS r3_rows, count(*) FILTER (WHERE r1 OR r2 OR r3) AS invalid_rows,
       count(*) - count(*) FILTER (WHERE r1 OR r2 OR r3) AS valid_rows
FROM f
"""

RFM_SUMMARY = f"""
WITH c AS ({CUSTOMER_RFM})
SELECT count(DISTINCT CustomerID) AS customers, avg(recency_days) AS mean_recency_days,
       avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
       min(recency_days) AS min_recency_days, max(recency_days) AS max_recency_days,
       median(CAST(frequency AS DOUBLE)) AS median_frequency, median(monetary) AS median_monetary
FROM c
"""

SCORE_DISTRIBUTION = f"""
WITH s AS ({RFM_SCORES})
SELECT metric, score, count(*) AS customers FROM (
    SELECT 'recency' AS metric, recency_score AS score FROM s
    UNION ALL SELECT 'frequency', frequency_score FROM s
    UNION ALL SELECT 'monetary', monetary_score FROM s
) WHERE score IS NOT NULL GROUP BY metric, score ORDER BY metric, score
"""

# Customers and spend quartiles per segment and country of the latest line that states one.
CUSTOMER_VALUE_BANDS = f"""
WITH seg AS ({CUSTOMER_SEGMENTS}),
place AS (
    SELECT CustomerID, Country
    FROM ({WORKING_LINES})
    WHERE Country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY InvoiceDate DESC, Country) = 1
)
SELECT segment, Country, count(*) AS customers,
       quantile_cont(monetary, 0.25) AS monetary_q1,
       quantile_cont(monetary, 0.5) AS monetary_median,
       quantile_cont(monetary, 0.75) AS monetary_q3
FROM seg LEFT JOIN place USING (CustomerID)
GROUP BY segment, Country
"""

# Median of the whole days between a customer's neighbouring invoices.
REPEAT_PURCHASE_INTERVAL = f"""
WITH i AS (
    SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS t FROM ({WORKING_LINES}) GROUP BY CustomerID, InvoiceNo
),
g AS (SELECT CustomerID, t, lag(t) OVER (PARTITION BY CustomerID ORDER BY t) AS before FROM i)
SELECT CustomerID, count(*) AS invoices,
       CAST(median((epoch_us(t) - epoch_us(before)) // 86400000000) AS DOUBLE) AS median_days
FROM g GROUP BY CustomerID
"""

# Cancelled share of all invoices per customer of the raw lines.
CANCELLATION_RATE = f"""
WITH seg AS ({CUSTOMER_SEGMENTS})
SELECT l.CustomerID, any_value(seg.segment) AS segment, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT InvoiceNo) FILTER (starts_with(InvoiceNo, 'C')) AS cancelled_invoices,
       count(DISTINCT InvoiceNo) FILTER (starts_with(InvoiceNo, 'C')) / count(DISTINCT InvoiceNo) AS cancellation_rate
FROM invoice_lines l LEFT JOIN seg USING (CustomerID)
GROUP BY l.CustomerID
"""

# Customers active in the months after their first purchase.
COHORT_RETENTION = f"""
WITH w AS (
    SELECT *, date_trunc('month', InvoiceDate) AS m,
           date_trunc('month', min(InvoiceDate) OVER (PARTITION BY CustomerID)) AS c
    FROM ({WORKING_LINES})
),
size AS (SELECT c, count(DISTINCT CustomerID) AS customers FROM w GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, date_diff('month', c, m) AS months_since,
       any_value(customers) AS cohort_customers, count(DISTINCT CustomerID) AS active_customers,
       count(DISTINCT CustomerID) / any_value(customers) AS retention_rate,
       CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM w JOIN size USING (c)
GROUP BY c, m
"""

# The first customer, by spend descending, at whom each share of all revenue is reached.
REVENUE_CONCENTRATION = f"""
WITH c AS (SELECT CAST(monetary AS DECIMAL(38,4)) AS m FROM ({CUSTOMER_RFM})),
r AS (
    SELECT m, row_number() OVER (ORDER BY m DESC) AS i, count(*) OVER () AS n, sum(m) OVER () AS total,
           sum(m) OVER (ORDER BY m DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
    FROM c
)
SELECT p * 10 AS revenue_percent, min(i) AS customers, 100 * min(i) / any_value(n) AS customer_percent,
       CAST(max(m) AS DOUBLE) AS lowest_monetary
FROM r JOIN range(1, 10) AS shares(p) ON 10 * reached >= p * total
GROUP BY p
"""

# Segments after taking cancelled amounts off each customer's spend.
NET_SPEND_SEGMENTS = f"""
WITH cancelled AS (
    SELECT CustomerID, -sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4))) AS amount
    FROM (SELECT DISTINCT * FROM invoice_lines WHERE starts_with(InvoiceNo, 'C'))
    GROUP BY CustomerID
),
net AS (
    SELECT seg.*, coalesce(amount, 0) AS amount, CAST(monetary AS DECIMAL(38,4)) - coalesce(amount, 0) AS m
    FROM ({CUSTOMER_SEGMENTS}) seg LEFT JOIN cancelled USING (CustomerID)
),
r AS (
    SELECT *, count(*) OVER (ORDER BY m RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           count(*) OVER (PARTITION BY m) AS ties, count(*) OVER () AS n
    FROM net
),
t AS (SELECT *, recency_score + frequency_score + (5 * (2 * upto - ties)) // (2 * n) + 1 AS total FROM r)
SELECT CustomerID, monetary, CAST(amount AS DOUBLE) AS cancelled_amount, CAST(m AS DOUBLE) AS net_monetary,
       t.segment, g.segment AS net_segment
FROM t
JOIN segment_scheme g
  ON g.min_score_total = (SELECT max(min_score_total) FROM segment_scheme WHERE min_score_total <= t.total)
"""

# The five items that share the most invoices with each item.
CROSS_SELL_ITEMS = f"""
WITH w AS ({WORKING_LINES}),
held AS (SELECT DISTINCT InvoiceNo, StockCode FROM w WHERE StockCode IS NOT NULL),
item AS (SELECT StockCode, count(*) AS invoices FROM held GROUP BY StockCode),
pair AS (
    SELECT a.StockCode, b.StockCode AS companion_code, count(*) AS invoices_together
    FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode
    GROUP BY a.StockCode, b.StockCode
),
top AS (
    SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY invoices_together DESC, companion_code) AS companion_rank
    FROM pair QUALIFY companion_rank <= 5
)
SELECT top.StockCode, companion_rank, companion_code, invoices_together,
       invoices_together / i.invoices AS confidence,
       invoices_together / i.invoices / (c.invoices / (SELECT count(DISTINCT InvoiceNo) FROM w)) AS lift
FROM top JOIN item i ON i.StockCode = top.StockCode JOIN item c ON c.StockCode = companion_code
"""
