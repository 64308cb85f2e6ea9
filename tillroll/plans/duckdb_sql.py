"""DuckDB statements stating what the queries return, used to test them.

Each constant is a complete DuckDB query over the landed tables registered as
views under their own names (``invoice_lines``, ``excluded_codes``,
``segment_rules``). They are written independently of the Spark code:
window functions and plain SQL, with exact decimal arithmetic where the
results are exact. Doubles are cast so both engines agree on types.
"""


def _div_round(num: str, den: str, scale: int, half_even: bool = True) -> str:
    """Exact round(num / den, scale) of positive integer expressions, as a DuckDB expression."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    q, r = f"({n} // {d})", f"({n} % {d})"
    tie = f"({q} % 2 = 1)" if half_even else "true"
    up = f"CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {tie}) THEN 1 ELSE 0 END"
    return f"(CAST({q} + {up} AS DECIMAL(38,0)) / {10 ** scale})"


# Typed raw lines: trimmed ids, 'nan' ids and NaN prices null, prices rounded to cents
# half away from zero on their shortest decimal text.
_RAW = r"""
raw AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date,
         CASE WHEN lower(CAST(unit_price AS VARCHAR)) LIKE '%nan%' THEN NULL
              ELSE TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) END AS unit_price,
         NULLIF(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), 'nan') AS customer_id,
         country
  FROM invoice_lines)"""

# Lines as the exploratory analysis reads them: unrounded double prices.
_NB_RAW = r"""
nb_raw AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date,
         CASE WHEN lower(CAST(unit_price AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE unit_price END AS unit_price,
         NULLIF(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), 'nan') AS customer_id,
         country
  FROM invoice_lines)"""

_PIPELINE_KEEP = """
  NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND customer_id IS NOT NULL AND customer_id <> ''
  AND coalesce(quantity > 0 AND unit_price > 0, false)
  AND coalesce(country = 'United Kingdom', false)
  AND NOT coalesce(stock_code IN (SELECT stock_code FROM excluded_codes), false)
  AND NOT coalesce(lower(description) LIKE '%test%', false)"""

_SQL_KEEP = """
  NOT starts_with(invoice_no, 'C')
  AND customer_id IS NOT NULL AND customer_id <> ''
  AND quantity > 0 AND unit_price > 0
  AND country = 'United Kingdom'
  AND stock_code NOT IN (SELECT stock_code FROM excluded_codes)
  AND lower(description) NOT LIKE '%test%'"""

_CLEANED_COLUMNS = """invoice_no, stock_code, description, quantity, CAST(invoice_date AS DATE) AS invoice_date,
         unit_price, customer_id, country, CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_revenue"""

_CLEANED = f"""
cleaned AS (SELECT {_CLEANED_COLUMNS} FROM raw WHERE {_PIPELINE_KEEP})"""

_CLEANED_SQL = f"""
cleaned_sql AS (SELECT {_CLEANED_COLUMNS} FROM raw WHERE {_SQL_KEEP})"""

_CLEANED_NB = """
cleaned_nb AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         CAST(quantity AS DOUBLE) * unit_price AS line_revenue
  FROM nb_raw
  WHERE NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND customer_id IS NOT NULL
    AND coalesce(quantity > 0 AND unit_price > 0, false)
    AND coalesce(country = 'United Kingdom', false))"""


def _metrics(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT customer_id, CAST(DATE '2011-12-10' - max(invoice_date) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(sum(line_revenue) AS DECIMAL(18,2)) AS monetary_value
  FROM {source} GROUP BY customer_id)"""


_SEGMENT = """(SELECT r.segment FROM segment_rules r WHERE r.min_total <= {total}
   ORDER BY r.min_total DESC LIMIT 1)"""

_BIN = """CASE WHEN {v} <= {e}[1] THEN 1 WHEN {v} <= {e}[2] THEN 2 WHEN {v} <= {e}[3] THEN 3 ELSE 4 END"""

_SCORES = f"""
ranked AS (
  SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS frank, count(*) OVER () AS n
  FROM metrics),
edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
         quantile_cont(CAST(monetary_value AS DOUBLE), [0.25, 0.5, 0.75]) AS m
  FROM metrics),
scored AS (
  SELECT customer_id, recency_days, frequency, monetary_value,
         5 - {_BIN.format(v='recency_days', e='r')} AS r_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (frank - 1) + n - 2) // (n - 1)) END AS f_score,
         {_BIN.format(v='CAST(monetary_value AS DOUBLE)', e='m')} AS m_score
  FROM ranked, edges),
scores AS (
  SELECT customer_id, recency_days, frequency, monetary_value, CAST(r_score AS INTEGER) AS r_score,
         CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         {_SEGMENT.format(total='r_score + f_score + m_score')} AS segment
  FROM scored)"""

_SCORES_SQL = f"""
edges_sql AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
         quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS f,
         quantile_cont(CAST(monetary_value AS DOUBLE), [0.25, 0.5, 0.75]) AS m
  FROM metrics_sql),
scored_sql AS (
  SELECT customer_id, recency_days, frequency, monetary_value,
         CASE WHEN recency_days <= r[1] THEN 4 WHEN recency_days <= r[2] THEN 3
              WHEN recency_days <= r[3] THEN 2 ELSE 1 END AS r_score,
         CASE WHEN frequency >= f[3] THEN 4 WHEN frequency >= f[2] THEN 3
              WHEN frequency >= f[1] THEN 2 ELSE 1 END AS f_score,
         CASE WHEN CAST(monetary_value AS DOUBLE) >= m[3] THEN 4 WHEN CAST(monetary_value AS DOUBLE) >= m[2] THEN 3
              WHEN CAST(monetary_value AS DOUBLE) >= m[1] THEN 2 ELSE 1 END AS m_score
  FROM metrics_sql, edges_sql),
scores_sql AS (
  SELECT customer_id, recency_days, frequency, monetary_value, CAST(r_score AS INTEGER) AS r_score,
         CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         {_SEGMENT.format(total='r_score + f_score + m_score')} AS segment
  FROM scored_sql)"""

_BASE = f"WITH {_RAW},{_CLEANED},{_metrics('metrics', 'cleaned')}"
_BASE_SQL = f"WITH {_RAW},{_CLEANED_SQL},{_metrics('metrics_sql', 'cleaned_sql')}"

LOAD_RAW_TRANSACTIONS = f"WITH {_RAW} SELECT * FROM raw"

CLEAN_TRANSACTIONS = f"WITH {_RAW},{_CLEANED} SELECT * FROM cleaned"

CLEAN_TRANSACTIONS_SQL = f"WITH {_RAW},{_CLEANED_SQL} SELECT * FROM cleaned_sql"

CLEAN_TRANSACTIONS_NOTEBOOK = f"WITH {_NB_RAW},{_CLEANED_NB} SELECT * FROM cleaned_nb"

REJECTED_LINES = f"""WITH {_RAW},
labelled AS (
  SELECT *, CASE
    WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
    WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer'
    WHEN NOT coalesce(quantity > 0 AND unit_price > 0, false) THEN 'bad_quantity_or_price'
    WHEN NOT coalesce(country = 'United Kingdom', false) THEN 'other_country'
    WHEN coalesce(stock_code IN (SELECT stock_code FROM excluded_codes), false) THEN 'excluded_code'
    WHEN coalesce(lower(description) LIKE '%test%', false) THEN 'test_item'
  END AS reject_reason FROM raw)
SELECT * FROM labelled WHERE reject_reason IS NOT NULL"""

RFM_METRICS = f"{_BASE} SELECT * FROM metrics"

RFM_SCORES = f"{_BASE},{_SCORES} SELECT * FROM scores"

RFM_SCORES_SQL = f"{_BASE_SQL},{_SCORES_SQL} SELECT * FROM scores_sql"

FREQUENCY_RANK = f"""{_BASE}
SELECT customer_id, frequency, CAST(row_number() OVER (ORDER BY frequency, customer_id) AS BIGINT) AS frequency_rank
FROM metrics"""

SEGMENT_COUNTS = f"""{_BASE},{_SCORES}
SELECT segment, CAST(count(*) AS BIGINT) AS customer_count FROM scores GROUP BY segment"""

SEGMENT_SUMMARY = f"""{_BASE},{_SCORES},
seg AS (SELECT segment, count(*) AS n, sum(recency_days) AS r, sum(frequency) AS f,
               sum(monetary_value) AS m, CAST(sum(monetary_value) * 100 AS HUGEINT) AS mc
        FROM scores GROUP BY segment)
SELECT segment, CAST(n AS BIGINT) AS customer_count,
       CAST({_div_round('r', 'n', 2)} AS DOUBLE) AS avg_recency,
       CAST({_div_round('f', 'n', 2)} AS DOUBLE) AS avg_frequency,
       CAST({_div_round('mc', 'n * 100', 2)} AS DOUBLE) AS avg_monetary,
       CAST(m AS DECIMAL(18,2)) AS total_revenue,
       CAST({_div_round('mc * 100', 'sum(mc) OVER ()', 1)} AS DOUBLE) AS revenue_share_pct,
       CAST({_div_round('n * 100', 'sum(n) OVER ()', 1)} AS DOUBLE) AS customer_share_pct
FROM seg"""

SEGMENT_SUMMARY_SQL = f"""{_BASE_SQL},{_SCORES_SQL},
seg AS (SELECT segment, count(*) AS n, sum(recency_days) AS r, sum(frequency) AS f,
               sum(monetary_value) AS m, CAST(sum(monetary_value) * 100 AS HUGEINT) AS mc
        FROM scores_sql GROUP BY segment)
SELECT segment, CAST(n AS BIGINT) AS customer_count,
       CAST({_div_round('n * 100', 'sum(n) OVER ()', 1, False)} AS DECIMAL(5,1)) AS customer_pct,
       CAST({_div_round('r', 'n', 1, False)} AS DECIMAL(10,1)) AS avg_recency_days,
       CAST({_div_round('f', 'n', 1, False)} AS DECIMAL(10,1)) AS avg_orders,
       CAST({_div_round('mc', 'n * 100', 2, False)} AS DECIMAL(18,2)) AS avg_spend,
       CAST(m AS DECIMAL(18,2)) AS total_revenue,
       CAST({_div_round('mc * 100', 'sum(mc) OVER ()', 1, False)} AS DECIMAL(5,1)) AS revenue_share_pct
FROM seg"""

CUSTOMER_REPORT = f"""{_BASE},{_SCORES}
SELECT CAST(row_number() OVER (ORDER BY segment, monetary_value DESC, customer_id) AS BIGINT) AS report_row, *
FROM scores"""

TOP_CUSTOMERS = f"""{_BASE}
SELECT CAST(row_number() OVER (ORDER BY monetary_value DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, monetary_value, frequency, recency_days
FROM metrics ORDER BY monetary_value DESC, customer_id LIMIT 10"""

FIRST_PURCHASE_MONTH = f"""WITH {_RAW},{_CLEANED}
SELECT customer_id, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS cohort_month
FROM cleaned GROUP BY customer_id"""

ACTIVE_MONTHS = f"""WITH {_RAW},{_CLEANED}
SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS activity_month FROM cleaned"""

_COUNTS = """
pairs AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM {src}),
firsts AS (SELECT customer_id, min(m) AS c FROM pairs GROUP BY customer_id),
counts AS (
  SELECT strftime(f.c, '%Y-%m') AS cohort_month,
         CAST((year(p.m) - year(f.c)) * 12 + month(p.m) - month(f.c) AS INTEGER) AS cohort_index,
         CAST(count(*) AS BIGINT) AS customer_count
  FROM pairs p JOIN firsts f USING (customer_id) GROUP BY 1, 2),
sized AS (
  SELECT *, max(CASE WHEN cohort_index = 0 THEN customer_count END) OVER (PARTITION BY cohort_month) AS size
  FROM counts),
retention AS (
  SELECT cohort_month, cohort_index, customer_count,
         CAST({rnd} AS DECIMAL(5,2)) AS retention_pct
  FROM sized)"""

_RETENTION = f"WITH {_RAW},{_CLEANED},{_COUNTS.format(src='cleaned', rnd=_div_round('customer_count * 100', 'size', 2))}"
_RETENTION_SQL = f"WITH {_RAW},{_CLEANED_SQL},{_COUNTS.format(src='cleaned_sql', rnd=_div_round('customer_count * 100', 'size', 2, False))}"

COHORT_COUNTS = f"{_RETENTION} SELECT cohort_month, cohort_index, customer_count FROM counts"

COHORT_RETENTION = f"{_RETENTION} SELECT * FROM retention"

COHORT_RETENTION_SQL = f"{_RETENTION_SQL} SELECT * FROM retention"

AVG_RETENTION_CURVE = f"""{_RETENTION}
SELECT cohort_index AS months_since_acquisition,
       CAST({_div_round('sum(retention_pct) * 100', 'count(*) * 100', 2)} AS DECIMAL(5,2)) AS avg_retention_pct,
       min(retention_pct) AS min_retention_pct, max(retention_pct) AS max_retention_pct
FROM retention GROUP BY cohort_index"""

AVG_RETENTION_CURVE_SQL = f"""{_RETENTION_SQL}
SELECT cohort_index AS months_since_acquisition,
       CAST({_div_round('sum(retention_pct) * 100', 'count(*) * 100', 1, False)} AS DECIMAL(5,1)) AS avg_retention_pct,
       CAST(round(min(retention_pct), 1) AS DECIMAL(5,1)) AS min_retention_pct,
       CAST(round(max(retention_pct), 1) AS DECIMAL(5,1)) AS max_retention_pct
FROM retention GROUP BY cohort_index"""

AVERAGE_RETENTION = f"""{_RETENTION_SQL}
SELECT cohort_index AS months_since_acquisition,
       CAST({_div_round('sum(retention_pct) * 100', 'count(*) * 100', 1, False)} AS DECIMAL(5,1)) AS avg_retention_pct,
       CAST(count(*) AS BIGINT) AS cohorts_contributing
FROM retention GROUP BY cohort_index"""

RETENTION_PREVIEW = f"""{_RETENTION_SQL}
SELECT * FROM retention ORDER BY cohort_month, cohort_index LIMIT 30"""

COHORT_OVERVIEW = f"""{_RETENTION}
SELECT CAST(count(DISTINCT cohort_month) AS BIGINT) AS cohorts, CAST(count(DISTINCT cohort_index) AS BIGINT) AS offsets,
       CAST(count(*) AS BIGINT) AS cells FROM retention"""

MISSING_VALUES = f"""WITH {_RAW},
c AS (SELECT count(*) AS n,
  count(*) - count(invoice_no) AS invoice_no, count(*) - count(stock_code) AS stock_code,
  count(*) - count(description) AS description, count(*) - count(quantity) AS quantity,
  count(*) - count(invoice_date) AS invoice_date, count(*) - count(unit_price) AS unit_price,
  count(*) - count(customer_id) AS customer_id, count(*) - count(country) AS country FROM raw),
u AS (UNPIVOT c ON invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
      INTO NAME column_name VALUE missing_count)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
       CAST({_div_round('missing_count * 100', 'n', 2)} AS DOUBLE) AS missing_pct
FROM u WHERE missing_count > 0"""

RAW_OVERVIEW = f"""WITH {_RAW}
SELECT CAST(count(*) AS BIGINT) AS row_count, min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       CAST(count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id END) AS BIGINT) AS customers
FROM raw"""

CANCELLATION_COUNT = """
SELECT CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS cancelled_lines FROM invoice_lines"""

VIOLATION_COUNTS = f"""WITH {_RAW},{_CLEANED_SQL}
SELECT CAST(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customers,
       CAST(sum(CASE WHEN quantity <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_quantity,
       CAST(sum(CASE WHEN unit_price <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_price
FROM cleaned_sql"""

CLEANED_OVERVIEW = f"""WITH {_RAW},{_CLEANED_SQL}
SELECT min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS unique_invoices,
       CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM cleaned_sql"""

ROW_COUNTS = f"""WITH {_RAW},{_CLEANED_SQL}
SELECT 'raw_transactions' AS source, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL
SELECT 'cleaned_transactions', CAST(count(*) AS BIGINT) FROM cleaned_sql"""

MONTHLY_REVENUE = f"""WITH {_NB_RAW}
SELECT strftime(invoice_date, '%Y-%m') AS month,
       CAST(sum(CAST(CAST(quantity AS DOUBLE) * unit_price AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM nb_raw WHERE CAST(quantity AS DOUBLE) * unit_price > 0 GROUP BY 1"""

CLEANING_FUNNEL = f"""WITH {_RAW},
tagged AS (
  SELECT customer_id, CASE
    WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 1
    WHEN customer_id IS NULL OR customer_id = '' THEN 2
    WHEN NOT coalesce(quantity > 0 AND unit_price > 0, false) THEN 3
    WHEN NOT coalesce(country = 'United Kingdom', false) THEN 4
    WHEN coalesce(stock_code IN (SELECT stock_code FROM excluded_codes), false) THEN 5
    WHEN coalesce(lower(description) LIKE '%test%', false) THEN 6
    ELSE 7 END AS fail_step FROM raw),
steps(step_no, step) AS (VALUES (0, 'raw'), (1, 'no_cancellation'), (2, 'has_customer'),
  (3, 'positive_quantity_price'), (4, 'country'), (5, 'product_code'), (6, 'no_test'))
SELECT CAST(step_no AS INTEGER) AS step_no, step,
       CAST((SELECT count(*) FROM tagged t WHERE t.fail_step > s.step_no) AS BIGINT) AS rows_left,
       CAST((SELECT count(DISTINCT customer_id) FROM tagged t
             WHERE t.fail_step > s.step_no AND customer_id <> '') AS BIGINT) AS customers_left
FROM steps s"""

QUERIES = {
    "load_raw_transactions": LOAD_RAW_TRANSACTIONS,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "clean_transactions_sql": CLEAN_TRANSACTIONS_SQL,
    "clean_transactions_notebook": CLEAN_TRANSACTIONS_NOTEBOOK,
    "rejected_lines": REJECTED_LINES,
    "cleaning_funnel": CLEANING_FUNNEL,
    "rfm_metrics": RFM_METRICS,
    "rfm_scores": RFM_SCORES,
    "rfm_scores_sql": RFM_SCORES_SQL,
    "frequency_rank": FREQUENCY_RANK,
    "segment_counts": SEGMENT_COUNTS,
    "segment_summary": SEGMENT_SUMMARY,
    "segment_summary_sql": SEGMENT_SUMMARY_SQL,
    "customer_report": CUSTOMER_REPORT,
    "top_customers": TOP_CUSTOMERS,
    "first_purchase_month": FIRST_PURCHASE_MONTH,
    "active_months": ACTIVE_MONTHS,
    "cohort_counts": COHORT_COUNTS,
    "cohort_retention": COHORT_RETENTION,
    "cohort_retention_sql": COHORT_RETENTION_SQL,
    "avg_retention_curve": AVG_RETENTION_CURVE,
    "avg_retention_curve_sql": AVG_RETENTION_CURVE_SQL,
    "average_retention": AVERAGE_RETENTION,
    "retention_preview": RETENTION_PREVIEW,
    "cohort_overview": COHORT_OVERVIEW,
    "missing_values": MISSING_VALUES,
    "raw_overview": RAW_OVERVIEW,
    "cancellation_count": CANCELLATION_COUNT,
    "violation_counts": VIOLATION_COUNTS,
    "cleaned_overview": CLEANED_OVERVIEW,
    "row_counts": ROW_COUNTS,
    "monthly_revenue": MONTHLY_REVENUE,
}


# ---- Notebook profile: timestamp recency, unrounded revenue, numeric id tie order ----

_METRICS_NB = """
metrics_nb AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', max(invoice_date), TIMESTAMP '2011-12-10 00:00:00') / 86400.0) AS INTEGER)
           AS recency_days,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(round_even(sum(CAST(line_revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS monetary_value
  FROM cleaned_nb GROUP BY customer_id)"""

_SCORES_NB = f"""
ranked_nb AS (
  SELECT *, row_number() OVER (ORDER BY frequency, TRY_CAST(customer_id AS DECIMAL(38,0)) NULLS FIRST,
                                        customer_id) AS frank,
         count(*) OVER () AS n
  FROM metrics_nb),
edges_nb AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
         quantile_cont(monetary_value, [0.25, 0.5, 0.75]) AS m
  FROM metrics_nb),
scored_nb AS (
  SELECT customer_id, recency_days, frequency, monetary_value,
         5 - {_BIN.format(v='recency_days', e='r')} AS r_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (frank - 1) + n - 2) // (n - 1)) END AS f_score,
         {_BIN.format(v='monetary_value', e='m')} AS m_score
  FROM ranked_nb, edges_nb),
scores_nb AS (
  SELECT customer_id, recency_days, frequency, monetary_value, CAST(r_score AS INTEGER) AS r_score,
         CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         {_SEGMENT.format(total='r_score + f_score + m_score')} AS segment
  FROM scored_nb)"""

_BASE_NB = f"WITH {_NB_RAW},{_CLEANED_NB},{_METRICS_NB},{_SCORES_NB}"

RFM_SCORES_NOTEBOOK = f"{_BASE_NB} SELECT * FROM scores_nb"

QUARTILE_EDGES = f"""{_BASE},
e AS (SELECT count(*) AS n,
             quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
             quantile_cont(CAST(monetary_value AS DOUBLE), [0.25, 0.5, 0.75]) AS m FROM metrics)
SELECT 'recency_days' AS metric, CAST(n AS BIGINT) AS n, r[1] AS p25, r[2] AS p50, r[3] AS p75 FROM e
UNION ALL SELECT 'frequency_rank', CAST(n AS BIGINT),
  CASE WHEN n > 0 THEN 1 + (n - 1) * 0.25 END, CASE WHEN n > 0 THEN 1 + (n - 1) * 0.5 END,
  CASE WHEN n > 0 THEN 1 + (n - 1) * 0.75 END FROM e
UNION ALL SELECT 'monetary_value', CAST(n AS BIGINT), m[1], m[2], m[3] FROM e"""

SEGMENT_SHARES = f"""{_BASE},{_SCORES},
seg AS (SELECT segment, count(*) AS n, sum(monetary_value) AS m, CAST(sum(monetary_value) * 100 AS HUGEINT) AS mc
        FROM scores GROUP BY segment),
shares AS (
  SELECT segment, CAST(n AS BIGINT) AS count, CAST(m AS DECIMAL(18,2)) AS revenue,
         CAST({_div_round('n * 100', 'sum(n) OVER ()', 1)} AS DOUBLE) AS cust_pct,
         CAST({_div_round('mc * 100', 'sum(mc) OVER ()', 1)} AS DOUBLE) AS rev_pct
  FROM seg)
SELECT r.segment, r.position, s.count, s.revenue, s.cust_pct, s.rev_pct
FROM segment_rules r LEFT JOIN shares s USING (segment)"""

PROFILE_SEGMENT_COMPARISON = f"""WITH {_RAW},{_CLEANED},{_metrics('metrics', 'cleaned')},{_SCORES},
{_CLEANED_SQL},{_metrics('metrics_sql', 'cleaned_sql')},{_SCORES_SQL},
{_NB_RAW},{_CLEANED_NB},{_METRICS_NB},{_SCORES_NB},
ids AS (SELECT customer_id FROM scores UNION SELECT customer_id FROM scores_sql
        UNION SELECT customer_id FROM scores_nb)
SELECT i.customer_id, a.segment AS segment_default, b.segment AS segment_sql, c.segment AS segment_notebook,
       coalesce(a.segment IS NOT NULL AND b.segment IS NOT NULL AND c.segment IS NOT NULL
                AND a.segment = b.segment AND a.segment = c.segment, false) AS agree
FROM ids i LEFT JOIN scores a USING (customer_id) LEFT JOIN scores_sql b USING (customer_id)
     LEFT JOIN scores_nb c USING (customer_id)"""

LINE_COHORT_INDEX = f"""WITH {_RAW},{_CLEANED},
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS c FROM cleaned GROUP BY 1)
SELECT l.customer_id, l.invoice_no, l.invoice_date, f.c AS cohort_month,
       CAST((year(l.invoice_date) - year(f.c)) * 12 + month(l.invoice_date) - month(f.c) AS INTEGER) AS cohort_index
FROM cleaned l JOIN firsts f USING (customer_id)"""

AVERAGE_RETENTION_PREVIEW = f"""{_RETENTION}
SELECT cohort_index AS months_since_acquisition,
       CAST({_div_round('sum(retention_pct) * 100', 'count(*) * 100', 1, False)} AS DECIMAL(5,1)) AS avg_retention_pct
FROM retention GROUP BY cohort_index ORDER BY cohort_index LIMIT 13"""

_MATRIX_CELLS = f"""
nb_pairs AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM cleaned_nb),
nb_firsts AS (SELECT customer_id, min(m) AS c FROM nb_pairs GROUP BY customer_id),
nb_counts AS (
  SELECT strftime(f.c, '%Y-%m') AS cohort_month,
         (year(p.m) - year(f.c)) * 12 + month(p.m) - month(f.c) AS i, count(*) AS cnt
  FROM nb_pairs p JOIN nb_firsts f USING (customer_id) GROUP BY 1, 2),
nb_cells AS (
  SELECT cohort_month, i, max(CASE WHEN i = 0 THEN cnt END) OVER (PARTITION BY cohort_month) AS size,
         CAST({_div_round('cnt * 100', 'max(CASE WHEN i = 0 THEN cnt END) OVER (PARTITION BY cohort_month)', 1)}
              AS DOUBLE) AS pct
  FROM nb_counts)"""

RETENTION_MATRIX = f"""WITH {_NB_RAW},{_CLEANED_NB},{_MATRIX_CELLS},
width AS (SELECT max(i) AS w FROM nb_cells),
cohort AS (SELECT DISTINCT cohort_month, size FROM nb_cells),
grid AS (SELECT c.cohort_month, c.size, g.i FROM cohort c, width, range(0, width.w + 1) g(i))
SELECT g.cohort_month, CAST(g.size AS BIGINT) AS cohort_size, list(x.pct ORDER BY g.i) AS retention
FROM grid g LEFT JOIN nb_cells x ON x.cohort_month = g.cohort_month AND x.i = g.i
GROUP BY g.cohort_month, g.size"""

RETENTION_CURVE_NOTEBOOK = f"""WITH {_NB_RAW},{_CLEANED_NB},{_MATRIX_CELLS}
SELECT CAST(i AS INTEGER) AS months_since_acquisition, CAST(sum(CAST(pct AS DECIMAL(30,1))) AS DOUBLE) / count(pct) AS avg_retention_pct,
       min(pct) AS min_retention_pct, max(pct) AS max_retention_pct
FROM nb_cells GROUP BY i"""

FIRST_MONTH_DROPOFF = f"""WITH {_NB_RAW},{_CLEANED_NB},{_MATRIX_CELLS}
SELECT CAST(sum(CAST(pct AS DECIMAL(30,1))) FILTER (WHERE i = 0) AS DOUBLE)
         / count(pct) FILTER (WHERE i = 0) AS month_0_pct,
       CAST(sum(CAST(pct AS DECIMAL(30,1))) FILTER (WHERE i = 1) AS DOUBLE)
         / count(pct) FILTER (WHERE i = 1) AS month_1_pct
FROM nb_cells"""

def _describe(name: str, v: str, src: str) -> str:
    """Describe statistics of one column, values taken at their shortest decimal text."""
    d = f"CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,10))"
    pos = "row_number() OVER (ORDER BY x) - 1"
    quart = []
    for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        h = f"(n - 1) * {p}"
        lo = f"(SELECT x FROM ranked_{name} WHERE pos = CAST(floor({h}) AS BIGINT))"
        hi = f"(SELECT x FROM ranked_{name} WHERE pos = CAST(ceil({h}) AS BIGINT))"
        frac = f"CAST({h} - floor({h}) AS DECIMAL(38,10))"
        quart.append(f"CAST(round_even({lo} + ({hi} - {lo}) * {frac}, 2) AS DOUBLE) AS {col}")
    return f"""(WITH vals_{name} AS (SELECT {d} AS x, CAST({v} AS DOUBLE) AS f FROM {src} WHERE {v} IS NOT NULL),
    ranked_{name} AS (SELECT x, {pos} AS pos FROM vals_{name}),
    stats_{name} AS (SELECT count(*) AS n, sum(x) AS s, stddev_samp(f) AS sd, min(x) AS lo, max(x) AS hi
                     FROM vals_{name})
  SELECT '{name}' AS column_name, CAST(n AS BIGINT) AS count,
         CASE WHEN n > 0 THEN CAST({_div_round('s * 10000000000', 'n * 10000000000', 2)} AS DOUBLE) END AS mean,
         round_even(sd, 2) AS std, CAST(round_even(lo, 2) AS DOUBLE) AS min,
         {", ".join(quart)}, CAST(round_even(hi, 2) AS DOUBLE) AS max
  FROM stats_{name})"""


DESCRIBE_RAW_VALUES = f"""WITH {_NB_RAW}
SELECT * FROM {_describe('quantity', 'quantity', 'nb_raw')}
UNION ALL SELECT * FROM {_describe('unit_price', 'unit_price', 'nb_raw')}"""

DESCRIBE_RFM = f"""{_BASE_NB}
SELECT * FROM {_describe('recency_days', 'recency_days', 'scores_nb')}
UNION ALL SELECT * FROM {_describe('frequency', 'frequency', 'scores_nb')}
UNION ALL SELECT * FROM {_describe('monetary_value', 'monetary_value', 'scores_nb')}"""

_LONG_NB = """
long_nb AS (
  SELECT customer_id, segment, 'recency_days' AS metric, CAST(recency_days AS DOUBLE) AS value FROM scores_nb
  UNION ALL SELECT customer_id, segment, 'frequency', CAST(frequency AS DOUBLE) FROM scores_nb
  UNION ALL SELECT customer_id, segment, 'monetary_value', monetary_value FROM scores_nb)"""

RFM_HISTOGRAM = f"""{_BASE_NB},{_LONG_NB},
caps AS (SELECT metric, quantile_cont(value, 0.99) AS cap FROM long_nb GROUP BY metric),
capped AS (SELECT l.metric, CASE WHEN l.value > c.cap THEN c.cap ELSE l.value END AS v
           FROM long_nb l JOIN caps c USING (metric)),
st AS (SELECT metric, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM capped GROUP BY metric),
binned AS (SELECT c.metric, CAST(least(greatest(floor((c.v - s.lo) * 40 / (s.hi - s.lo)) + 1, 1), 40) AS INTEGER) AS bin
           FROM capped c JOIN st s USING (metric) WHERE c.v IS NOT NULL),
counts AS (SELECT metric, bin, count(*) AS n FROM binned GROUP BY 1, 2)
SELECT s.metric, CAST(b.bin AS INTEGER) AS bin, s.lo + (b.bin - 1) * ((s.hi - s.lo) / 40) AS bin_start,
       CASE WHEN b.bin = 40 THEN s.hi ELSE s.lo + b.bin * ((s.hi - s.lo) / 40) END AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS customers
FROM st s CROSS JOIN range(1, 41) b(bin) LEFT JOIN counts c ON c.metric = s.metric AND c.bin = b.bin"""

SEGMENT_POINTS = f"""{_BASE_NB},
caps AS (SELECT segment, quantile_cont(monetary_value, 0.97) AS cap FROM scores_nb GROUP BY segment)
SELECT s.customer_id, s.segment, s.recency_days, s.frequency,
       CASE WHEN s.monetary_value > c.cap THEN c.cap ELSE s.monetary_value END AS monetary_capped
FROM scores_nb s JOIN caps c USING (segment)"""

_CAPPED_95 = """
caps95 AS (SELECT metric, quantile_cont(value, 0.95) AS cap FROM long_nb GROUP BY metric),
capped95 AS (SELECT l.segment, l.metric, CASE WHEN l.value > c.cap THEN c.cap ELSE l.value END AS value
             FROM long_nb l JOIN caps95 c USING (metric))"""

SEGMENT_MEDIANS = f"""{_BASE_NB},{_LONG_NB},{_CAPPED_95}
SELECT segment, metric, quantile_cont(value, 0.5) AS median FROM capped95 GROUP BY segment, metric"""

SEGMENT_DENSITY = f"""{_BASE_NB},{_LONG_NB},{_CAPPED_95},
st AS (SELECT segment, metric, count(value) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
       FROM capped95 GROUP BY segment, metric),
bw AS (SELECT *, CASE WHEN n >= 2 AND hi > lo AND sd > 0 THEN sd * pow(n, -0.2) END AS h FROM st),
grid AS (SELECT b.segment, b.metric, b.n, b.h, p.point,
                CASE WHEN p.point = 100 THEN b.hi ELSE b.lo + (p.point - 1) * ((b.hi - b.lo) / 99) END AS x
         FROM bw b CROSS JOIN range(1, 101) p(point)),
sums AS (SELECT g.segment, g.metric, g.point, sum(exp(-0.5 * pow((g.x - c.value) / g.h, 2))) AS s
         FROM grid g JOIN capped95 c ON c.segment = g.segment AND c.metric = g.metric
         WHERE g.h IS NOT NULL AND c.value IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.segment, g.metric, CAST(g.point AS INTEGER) AS point, g.x,
       CASE WHEN g.h IS NOT NULL THEN coalesce(s.s, 0) / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM grid g LEFT JOIN sums s USING (segment, metric, point)"""

_FEATURES = """
ext AS (SELECT min(recency_days) AS r0, max(recency_days) AS r1, min(frequency) AS f0, max(frequency) AS f1,
               min(CAST(monetary_value AS DOUBLE)) AS m0, max(CAST(monetary_value AS DOUBLE)) AS m1 FROM scores),
features AS (
  SELECT s.customer_id, s.segment,
         1.0 - CASE WHEN r1 > r0 THEN (recency_days - r0) / CAST(r1 - r0 AS DOUBLE) ELSE 0.0 END AS x_recency,
         CASE WHEN f1 > f0 THEN (frequency - f0) / CAST(f1 - f0 AS DOUBLE) ELSE 0.0 END AS x_frequency,
         CASE WHEN m1 > m0 THEN (CAST(monetary_value AS DOUBLE) - m0) / (m1 - m0) ELSE 0.0 END AS x_monetary
  FROM scores s, ext)"""

SCALE_FEATURES = f"""{_BASE},{_SCORES},{_FEATURES}
SELECT customer_id, x_recency, x_frequency, x_monetary FROM features"""

SEGMENT_INERTIA = f"""{_BASE},{_SCORES},{_FEATURES},
means AS (SELECT segment, avg(x_recency) AS a, avg(x_frequency) AS b, avg(x_monetary) AS c FROM features GROUP BY 1)
SELECT f.segment, CAST(count(*) AS BIGINT) AS customers,
       sum(pow(x_recency - a, 2) + pow(x_frequency - b, 2) + pow(x_monetary - c, 2)) AS within_ss
FROM features f JOIN means USING (segment) GROUP BY f.segment"""

SEGMENT_SILHOUETTE = f"""{_BASE},{_SCORES},{_FEATURES},
pair AS (
  SELECT p.customer_id, p.segment AS own, q.segment AS other,
         sum(sqrt(pow(p.x_recency - q.x_recency, 2) + pow(p.x_frequency - q.x_frequency, 2)
                  + pow(p.x_monetary - q.x_monetary, 2))) AS d, count(*) AS c
  FROM features p, features q WHERE p.customer_id <> q.customer_id GROUP BY 1, 2, 3),
per AS (
  SELECT customer_id,
         max(CASE WHEN own = other THEN d / c END) AS a,
         min(CASE WHEN own <> other THEN d / c END) AS b
  FROM pair GROUP BY customer_id),
s AS (SELECT f.customer_id, CASE WHEN p.a IS NULL THEN 0.0
                                 WHEN greatest(p.a, p.b) = 0 THEN 0.0
                                 ELSE (p.b - p.a) / greatest(p.a, p.b) END AS s
      FROM features f LEFT JOIN per p USING (customer_id))
SELECT CASE WHEN (SELECT count(DISTINCT segment) FROM features) >= 2 THEN avg(s) END AS silhouette,
       CAST(count(*) AS BIGINT) AS customers FROM s"""

INCREMENTAL_RFM_METRICS = f"""WITH {_RAW},{_CLEANED}
SELECT customer_id, max(invoice_date) AS last_purchase, CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(line_revenue) AS DECIMAL(18,2)) AS monetary_value
FROM cleaned GROUP BY customer_id"""

EXPORT_REPORTS = f"""{_RETENTION},{_metrics('metrics', 'cleaned')},
seg AS (SELECT count(*) AS customers FROM metrics)
SELECT 'rfm_segments' AS report, CAST(customers AS BIGINT) AS row_count FROM seg
UNION ALL SELECT 'segment_summary', CAST((SELECT count(*) FROM ({SEGMENT_COUNTS})) AS BIGINT)
UNION ALL SELECT 'cohort_retention', CAST((SELECT count(*) FROM retention) AS BIGINT)
UNION ALL SELECT 'avg_retention_curve', CAST((SELECT count(DISTINCT cohort_index) FROM retention) AS BIGINT)"""

QUERIES.update({
    "rfm_scores_notebook": RFM_SCORES_NOTEBOOK,
    "quartile_edges": QUARTILE_EDGES,
    "segment_shares": SEGMENT_SHARES,
    "profile_segment_comparison": PROFILE_SEGMENT_COMPARISON,
    "line_cohort_index": LINE_COHORT_INDEX,
    "average_retention_preview": AVERAGE_RETENTION_PREVIEW,
    "retention_matrix": RETENTION_MATRIX,
    "retention_curve_notebook": RETENTION_CURVE_NOTEBOOK,
    "first_month_dropoff": FIRST_MONTH_DROPOFF,
    "describe_raw_values": DESCRIBE_RAW_VALUES,
    "describe_rfm": DESCRIBE_RFM,
    "rfm_histogram": RFM_HISTOGRAM,
    "segment_points": SEGMENT_POINTS,
    "segment_medians": SEGMENT_MEDIANS,
    "segment_density": SEGMENT_DENSITY,
    "scale_features": SCALE_FEATURES,
    "segment_inertia": SEGMENT_INERTIA,
    "segment_silhouette": SEGMENT_SILHOUETTE,
    "stream_clean_lines": CLEAN_TRANSACTIONS,
    "stream_monthly_revenue": MONTHLY_REVENUE,
    "stream_rfm_metrics": RFM_METRICS,
    "stream_cohort_counts": COHORT_COUNTS,
    "incremental_active_months": ACTIVE_MONTHS,
    "incremental_rfm_metrics": INCREMENTAL_RFM_METRICS,
    "export_reports": EXPORT_REPORTS,
    "full_run": SEGMENT_SUMMARY,
    "full_run_sql": SEGMENT_SUMMARY_SQL,
})

_PURCHASES = f"""WITH {_RAW},{_CLEANED},
purchases AS (SELECT DISTINCT customer_id, invoice_date AS day FROM cleaned WHERE invoice_date < DATE '2011-12-10')"""

WINBACK_TRIGGERS = f"""{_PURCHASES},
next AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS later FROM purchases)
SELECT customer_id, day AS last_purchase, day + 90 AS trigger_date, later AS returned_on
FROM next WHERE day + 90 <= DATE '2011-12-10' AND (later IS NULL OR later - day >= 90)"""

SECOND_PURCHASE_CURVE = f"""{_PURCHASES},
firsts AS (SELECT customer_id, min(day) AS first FROM purchases GROUP BY customer_id),
waits AS (SELECT customer_id, count(day) > 0 AS back, coalesce(min(day), DATE '2011-12-09') - any_value(first) AS days
          FROM firsts f LEFT JOIN purchases p USING (customer_id) WHERE day > first GROUP BY customer_id
          UNION ALL
          SELECT customer_id, false, DATE '2011-12-09' - min(day) FROM purchases GROUP BY customer_id HAVING count(*) = 1),
steps AS (SELECT days, count(*) AS returned, (SELECT count(*) FROM waits w WHERE w.days >= s.days) AS at_risk
          FROM waits s WHERE back GROUP BY days)
SELECT CAST(days AS INT) AS days, at_risk, returned,
       100 * (1 - product(1 - returned / at_risk) OVER (ORDER BY days)) AS returned_pct FROM steps"""

SEGMENT_MIGRATION = f"""WITH {_RAW},{_CLEANED},
snapshots AS (SELECT CAST(range AS DATE) AS s FROM range(DATE '2010-01-10', DATE '2011-12-11', INTERVAL 1 MONTH)),
metrics AS (SELECT s, customer_id, s - max(invoice_date) AS r, count(DISTINCT invoice_no) AS f,
                   CAST(sum(line_revenue) AS DOUBLE) AS m
            FROM cleaned JOIN snapshots ON invoice_date < s GROUP BY s, customer_id),
edges AS (SELECT s, count(*) AS n, quantile_cont(CAST(r AS DOUBLE), [0.25, 0.5, 0.75]) AS re,
                 quantile_cont(m, [0.25, 0.5, 0.75]) AS me FROM metrics GROUP BY s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY f, customer_id) - 1 AS place FROM metrics),
totals AS (SELECT s, customer_id,
                  CASE WHEN r <= re[1] THEN 4 WHEN r <= re[2] THEN 3 WHEN r <= re[3] THEN 2 ELSE 1 END
                  + CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * place + n - 2) // (n - 1)) END
                  + CASE WHEN m <= me[1] THEN 1 WHEN m <= me[2] THEN 2 WHEN m <= me[3] THEN 3 ELSE 4 END AS total
           FROM ranked JOIN edges USING (s)),
placed AS (SELECT s, customer_id, arg_max(segment, min_total) FILTER (total >= min_total) AS segment
           FROM totals CROSS JOIN segment_rules GROUP BY s, customer_id),
moves AS (SELECT CAST(s - INTERVAL 1 MONTH AS DATE) AS from_snapshot, s AS to_snapshot,
                 CASE WHEN lag(s) OVER w IS NULL THEN 'New' ELSE lag(segment) OVER w END AS from_segment,
                 segment AS to_segment
          FROM placed WINDOW w AS (PARTITION BY customer_id ORDER BY s))
SELECT from_snapshot, to_snapshot, from_segment, to_segment, count(*) AS customer_count
FROM moves WHERE to_snapshot > DATE '2010-01-10' GROUP BY ALL"""

PRODUCT_BUNDLES = f"""WITH {_RAW},{_CLEANED},
items AS (SELECT DISTINCT invoice_no, stock_code FROM cleaned WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
held AS (SELECT stock_code, count(*) AS n FROM items GROUP BY stock_code),
pairs AS (SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS invoices
          FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT product_a, product_b, invoices, 100 * invoices / a.n AS a_to_b_pct, 100 * invoices / b.n AS b_to_a_pct,
       invoices * (SELECT count(DISTINCT invoice_no) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.stock_code = product_a JOIN held b ON b.stock_code = product_b"""

ROLLING_ACTIVE_CUSTOMERS = f"""WITH {_RAW},{_CLEANED},
days AS (SELECT CAST(range AS DATE) AS day
         FROM range((SELECT min(invoice_date) FROM cleaned), (SELECT max(invoice_date) + 1 FROM cleaned), INTERVAL 1 DAY)),
active AS (SELECT DISTINCT day, customer_id FROM days JOIN (SELECT DISTINCT customer_id, invoice_date FROM cleaned)
           ON invoice_date BETWEEN day - 27 AND day)
SELECT day, (SELECT count(*) FROM active a WHERE a.day = d.day) AS active_customers,
       (SELECT count(*) FROM active a ANTI JOIN active b ON b.customer_id = a.customer_id AND b.day = a.day - 1
        WHERE a.day = d.day) AS joined,
       (SELECT count(*) FROM active a ANTI JOIN active b ON b.customer_id = a.customer_id AND b.day = a.day + 1
        WHERE a.day = d.day - 1) AS dropped
FROM days d"""

PRICE_HISTORY = f"""WITH {_RAW},{_CLEANED},
lines AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM cleaned WHERE stock_code IS NOT NULL),
months AS (SELECT stock_code, month, unit_price AS list_price FROM lines GROUP BY stock_code, month, unit_price
           QUALIFY row_number() OVER (PARTITION BY stock_code, month ORDER BY count(*) DESC, unit_price DESC) = 1),
starts AS (SELECT stock_code, month, list_price FROM months
           QUALIFY list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY stock_code ORDER BY month)),
periods AS (SELECT stock_code, month AS valid_from, list_price,
                   lead(month) OVER (PARTITION BY stock_code ORDER BY month) - 1 AS valid_to FROM starts)
SELECT stock_code, valid_from, valid_to, list_price, count(*) AS lines,
       count(*) FILTER (unit_price < list_price) AS below_list, count(*) FILTER (unit_price > list_price) AS above_list,
       CAST(coalesce(sum((list_price - unit_price) * quantity) FILTER (unit_price < list_price), 0) AS DECIMAL(18,2)) AS discount
FROM periods JOIN lines USING (stock_code) WHERE invoice_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-01-01')
GROUP BY ALL"""

# Cancellations are served one after the other, as a list of what each purchase still holds.
CANCELLATION_MATCHES = f"""WITH RECURSIVE {_RAW},
entries AS (SELECT customer_id, stock_code, invoice_no, starts_with(invoice_no, 'C') AS back, abs(sum(quantity)) AS units,
                   min(invoice_date) AS t
            FROM raw WHERE invoice_no <> '' AND stock_code <> '' AND customer_id <> '' AND quantity <> 0
                       AND starts_with(invoice_no, 'C') = (quantity < 0) GROUP BY ALL),
sales AS (SELECT customer_id, stock_code, list({{'nr': invoice_no, 't': t}} ORDER BY t, invoice_no) AS sale,
                 list(units ORDER BY t, invoice_no) AS held FROM entries WHERE NOT back GROUP BY ALL),
returns AS (SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY t, invoice_no) AS k FROM entries WHERE back),
served AS (
  SELECT customer_id, stock_code, 0 AS k, coalesce(sale, []) AS sale, coalesce(held, []) AS held, [] :: HUGEINT[] AS taken,
         NULL :: VARCHAR AS nr, NULL :: TIMESTAMP AS t, 0 :: HUGEINT AS units
  FROM (SELECT DISTINCT customer_id, stock_code FROM returns) LEFT JOIN sales USING (customer_id, stock_code)
  UNION ALL
  SELECT customer_id, stock_code, k, sale, list_transform(held, lambda h, i: h - taken[i]), taken, nr, t, units
  FROM (SELECT s.customer_id, s.stock_code, r.k, s.sale, s.held, r.invoice_no AS nr, r.t, r.units,
               list_transform(s.held, lambda h, i: CASE WHEN s.sale[i].t > r.t THEN 0 ELSE
                 greatest(0, least(h, r.units - coalesce(list_sum(s.held[:i - 1]), 0))) END) AS taken
        FROM served s JOIN returns r ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.k = s.k + 1)),
pairs AS (SELECT customer_id, stock_code, nr, t, unnest(sale) AS sale, unnest(taken) AS units FROM served WHERE k > 0)
SELECT customer_id, stock_code, nr AS cancellation_no, t AS cancelled_at, sale.nr AS purchase_no, sale.t AS purchased_at,
       CAST(units AS BIGINT) AS units FROM pairs WHERE units > 0
UNION ALL
SELECT customer_id, stock_code, nr, t, NULL, NULL, CAST(units - coalesce(list_sum(taken), 0) AS BIGINT)
FROM served WHERE k > 0 AND units > coalesce(list_sum(taken), 0)"""

QUERIES.update({
    "rolling_active_customers": ROLLING_ACTIVE_CUSTOMERS,
    "price_history": PRICE_HISTORY,
    "cancellation_matches": CANCELLATION_MATCHES,
    "winback_triggers": WINBACK_TRIGGERS,
    "second_purchase_curve": SECOND_PURCHASE_CURVE,
    "segment_migration": SEGMENT_MIGRATION,
    "product_bundles": PRODUCT_BUNDLES,
})
