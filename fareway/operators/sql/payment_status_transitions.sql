-- Consecutive status pairs across payment versions.
WITH
versions AS (
  SELECT id, version_ts, lower(trim(coalesce(status, ''), ' ')) AS status FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id, coalesce(updated_at, created_at, _loaded_at)
             ORDER BY _load_id DESC, user_id DESC NULLS LAST, ticket_id DESC NULLS LAST, pass_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, external_id DESC NULLS LAST, reference_id DESC NULLS LAST, payment_method DESC NULLS LAST, status DESC NULLS LAST, financial_transaction_id DESC NULLS LAST, franchise_id DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS _rn
    FROM payment_transactions) WHERE _rn = 1)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS payments FROM (
  SELECT id, lag(status) OVER (PARTITION BY id ORDER BY version_ts) AS from_status, status AS to_status FROM versions)
WHERE from_status IS NOT NULL GROUP BY 1, 2
