-- Revenue with subtotals.
WITH
cur_payments AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      user_id DESC NULLS LAST, ticket_id DESC NULLS LAST, pass_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, external_id DESC NULLS LAST, reference_id DESC NULLS LAST, payment_method DESC NULLS LAST, status DESC NULLS LAST, financial_transaction_id DESC NULLS LAST, franchise_id DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS _rn
    FROM payment_transactions) WHERE _rn = 1),
successful AS (
  SELECT * FROM cur_payments WHERE lower(trim(coalesce(status, ''), ' ')) = 'successful'),
m3 AS (
  SELECT franchise_id, revenue_date, currency, payment_method, revenue_type,
         count(*) AS successful_transactions, sum(coalesce(amount, 0)) AS total_revenue
  FROM (
    SELECT nullif(franchise_id, '00000000-0000-0000-0000-000000000000') AS franchise_id,
           CAST(coalesce(created_at, updated_at, version_ts) AS DATE) AS revenue_date,
           coalesce(currency, 'UGX') AS currency,
           upper(trim(coalesce(payment_method, 'UNKNOWN'), ' ')) AS payment_method,
           CASE WHEN pass_id IS NOT NULL AND pass_id <> '00000000-0000-0000-0000-000000000000' THEN 'pass'
                WHEN ticket_id IS NOT NULL AND ticket_id <> '00000000-0000-0000-0000-000000000000' THEN 'ticket'
                ELSE 'wallet' END AS revenue_type,
           amount
    FROM successful)
  GROUP BY franchise_id, revenue_date, currency, payment_method, revenue_type)
SELECT CASE grouping_id(franchise_id, revenue_month, revenue_type)
            WHEN 0 THEN 'franchise_month_type' WHEN 1 THEN 'franchise_month'
            WHEN 3 THEN 'franchise' ELSE 'total' END AS level,
       franchise_id, revenue_month, revenue_type,
       CAST(sum(successful_transactions) AS BIGINT) AS successful_transactions, sum(total_revenue) AS total_revenue
FROM (SELECT *, strftime(revenue_date, '%Y-%m') AS revenue_month FROM m3)
GROUP BY ROLLUP (franchise_id, revenue_month, revenue_type)
