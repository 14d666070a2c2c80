-- Reversed payments that were successful before.
WITH
cur_payments AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      user_id DESC NULLS LAST, ticket_id DESC NULLS LAST, pass_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, external_id DESC NULLS LAST, reference_id DESC NULLS LAST, payment_method DESC NULLS LAST, status DESC NULLS LAST, financial_transaction_id DESC NULLS LAST, franchise_id DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS _rn
    FROM payment_transactions) WHERE _rn = 1)
SELECT c.id, c.franchise_id, c.amount, lower(trim(coalesce(c.status, ''), ' ')) AS current_status,
       max(coalesce(p.updated_at, p.created_at, p._loaded_at)) AS success_at, c.version_ts AS reversed_at,
       date_diff('microsecond', max(coalesce(p.updated_at, p.created_at, p._loaded_at)), c.version_ts) / 3600000000.0 AS hours_to_reverse
FROM cur_payments c JOIN payment_transactions p ON p.id = c.id
WHERE lower(trim(coalesce(c.status, ''), ' ')) IN ('refunded', 'reversed')
  AND lower(trim(coalesce(p.status, ''), ' ')) = 'successful'
  AND coalesce(p.updated_at, p.created_at, p._loaded_at) < c.version_ts
GROUP BY c.id, c.franchise_id, c.amount, c.status, c.version_ts
