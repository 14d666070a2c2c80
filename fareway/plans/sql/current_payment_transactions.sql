-- Newest version of every payment.
WITH
cur_payments AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      user_id DESC NULLS LAST, ticket_id DESC NULLS LAST, pass_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, external_id DESC NULLS LAST, reference_id DESC NULLS LAST, payment_method DESC NULLS LAST, status DESC NULLS LAST, financial_transaction_id DESC NULLS LAST, franchise_id DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS _rn
    FROM payment_transactions) WHERE _rn = 1)
SELECT * FROM cur_payments
