"""Plain SQL statements of what some jobs return, over views named after the
tables (``payments``, ``payments_recent``). They are written for DuckDB and
serve as independent checks of the Spark jobs on small tables: a second,
single-process formulation of the same definition.
"""

# Count and share of each fraud label value.
CLASS_BALANCE_SQL = """
SELECT FraudResult, count(*) AS transactions,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM payments WHERE FraudResult IS NOT NULL GROUP BY FraudResult
"""

# Fraud rate per exact product category text.
FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT ProductCategory, avg(FraudResult) AS fraud_rate,
       coalesce(sum(FraudResult), 0) AS fraud_count, count(FraudResult) AS total_transactions
FROM payments WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory
"""

# Fraud rate per exact channel text.
FRAUD_RATE_BY_CHANNEL_SQL = """
SELECT ChannelId, avg(FraudResult) AS fraud_rate,
       coalesce(sum(FraudResult), 0) AS fraud_count, count(FraudResult) AS total_transactions
FROM payments WHERE ChannelId IS NOT NULL GROUP BY ChannelId
"""

# Fraud rate per exact provider text.
FRAUD_RATE_BY_PROVIDER_SQL = """
SELECT ProviderId, avg(FraudResult) AS fraud_rate,
       coalesce(sum(FraudResult), 0) AS fraud_count, count(FraudResult) AS total_transactions
FROM payments WHERE ProviderId IS NOT NULL GROUP BY ProviderId
"""

# Rows with a TransactionId per customer.
CUSTOMER_TXN_COUNTS_SQL = """
SELECT CustomerId, count(TransactionId) AS n FROM payments WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""

# The latest delivery of every TransactionId, with its number of deliveries.
TRANSACTION_DEDUP_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY TransactionId) AS deliveries,
         row_number() OVER (PARTITION BY TransactionId ORDER BY ingested_at DESC) AS rn
  FROM payments
) WHERE rn = 1
"""

# Rows beyond the first of every TransactionId (nulls as one value).
DUPLICATE_KEYS_SQL = """
SELECT (SELECT count(*) FROM payments)
     - (SELECT count(*) FROM (SELECT DISTINCT TransactionId FROM payments)) AS duplicate_ids
"""

# Rows beyond the first of every distinct whole row.
DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM payments)
     - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS duplicate_rows
"""

# Distinct customers and accounts, rows and rows per customer.
ENTITY_COUNTS_SQL = """
SELECT count(DISTINCT CustomerId) AS customers, count(DISTINCT AccountId) AS accounts,
       count(*) AS rows, count(*) / nullif(count(DISTINCT CustomerId), 0) AS rows_per_customer
FROM payments
"""

# Shares of debits, credits and zero amounts over all rows.
AMOUNT_SIGN_SPLIT_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE NOT isnan(Amount) AND Amount > 0) / count(*) AS positive_percent,
       100.0 * count(*) FILTER (WHERE NOT isnan(Amount) AND Amount < 0) / count(*) AS negative_percent,
       100.0 * count(*) FILTER (WHERE Amount = 0) / count(*) AS zero_percent
FROM payments
"""

# Binned candidate predictors of one table: Amount at the deciles of a cut table,
# categorical fields by exact text. {rows} is the binned table, {cuts} the one
# whose Amount deciles cut the bins; both are views with a column y.
_BINNED_SQL = """
amt_cuts AS (
  SELECT quantile_cont(a, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS c
  FROM (SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM {cuts}) WHERE a IS NOT NULL
),
amt AS (
  SELECT y, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM {rows}
),
amt_k AS (
  SELECT y, a, c, len(list_filter(c, lambda x: x < a)) AS k FROM amt, amt_cuts
),
pairs AS (
  SELECT 'Amount' AS feature,
         CASE WHEN a IS NULL THEN 'missing' ELSE CAST(k + 1 AS VARCHAR) END AS bin,
         CASE WHEN a IS NOT NULL AND k > 0 THEN c[k] END AS lower,
         CASE WHEN a IS NOT NULL AND k < 9 THEN c[k + 1] END AS upper, y
  FROM amt_k
  UNION ALL SELECT 'ProductCategory', coalesce(ProductCategory, 'missing'), NULL, NULL, y FROM {rows}
  UNION ALL SELECT 'ChannelId', coalesce(ChannelId, 'missing'), NULL, NULL, y FROM {rows}
  UNION ALL SELECT 'ProviderId', coalesce(ProviderId, 'missing'), NULL, NULL, y FROM {rows}
  UNION ALL SELECT 'PricingStrategy', coalesce(CAST(PricingStrategy AS VARCHAR), 'missing'), NULL, NULL, y FROM {rows}
)
"""

# Weight of evidence of fraud per (feature, bin).
WOE_BINNING_SQL = (
    "WITH labelled AS (SELECT *, FraudResult AS y FROM payments WHERE FraudResult IS NOT NULL),"
    + _BINNED_SQL.format(rows="labelled", cuts="labelled")
    + """,
counts AS (
  SELECT feature, bin, lower, upper,
         sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS events,
         sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS non_events
  FROM pairs GROUP BY feature, bin, lower, upper
),
shares AS (
  SELECT *, (events + 0.5) / (sum(events) OVER w + 0.5 * count(*) OVER w) AS es,
            (non_events + 0.5) / (sum(non_events) OVER w + 0.5 * count(*) OVER w) AS ns
  FROM counts WINDOW w AS (PARTITION BY feature)
)
SELECT feature, bin, lower, upper, events, non_events, ln(es / ns) AS woe, (es - ns) * ln(es / ns) AS iv_part
FROM shares
"""
)

# Information value per candidate predictor.
INFORMATION_VALUE_SQL = (
    "SELECT feature, sum(iv_part) AS iv, CAST(count(*) AS INTEGER) AS bins, sum(iv_part) > 0.3 AS selected FROM ("
    + WOE_BINNING_SQL
    + ") GROUP BY feature"
)

# Population stability of the candidate predictors, labelled period to new period.
DRIFT_MONITOR_SQL = (
    "WITH both_periods AS ("
    " SELECT Amount, ProductCategory, ChannelId, ProviderId, PricingStrategy, 1 AS y FROM payments"
    " UNION ALL"
    " SELECT Amount, ProductCategory, ChannelId, ProviderId, PricingStrategy, 0 AS y FROM payments_recent),"
    + _BINNED_SQL.format(rows="both_periods", cuts="payments")
    + """,
counts AS (
  SELECT feature, bin, sum(y) AS nb, sum(1 - y) AS nc FROM pairs GROUP BY feature, bin
),
shares AS (
  SELECT feature, bin,
         (nb + 0.5) / (sum(nb) OVER w + 0.5 * count(*) OVER w) AS base_share,
         (nc + 0.5) / (sum(nc) OVER w + 0.5 * count(*) OVER w) AS current_share
  FROM counts WINDOW w AS (PARTITION BY feature)
),
parts AS (
  SELECT *, (current_share - base_share) * ln(current_share / base_share) AS psi_part FROM shares
)
SELECT *, sum(psi_part) OVER (PARTITION BY feature) AS psi FROM parts
"""
)
