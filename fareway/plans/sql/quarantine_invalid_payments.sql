-- Landed payments diverted to quarantine, with the first failed rule.
SELECT id, _load_id, reason FROM (
  SELECT id, _load_id,
         CASE WHEN created_at IS NULL AND updated_at IS NULL THEN 'no_audit_time'
              WHEN amount IS NULL THEN 'no_amount' WHEN amount < 0 THEN 'negative_amount'
              WHEN trim(coalesce(status, ''), ' ') = '' THEN 'no_status' END AS reason
  FROM payment_transactions) WHERE reason IS NOT NULL
