-- Refunded share of purchase value per merchant.
, m AS (
    SELECT upper(regexp_replace(regexp_replace(merchant_name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS merchant, transaction_type, _money
    FROM silver_txn WHERE _is_resolvable
), a AS (
    SELECT merchant,
           CAST(count(*) FILTER (WHERE transaction_type = 'PURCHASE') AS BIGINT) AS purchases,
           CAST(count(*) FILTER (WHERE transaction_type = 'REFUND') AS BIGINT) AS refunds,
           CAST(-coalesce(sum(_money) FILTER (WHERE transaction_type = 'PURCHASE'), 0) AS DOUBLE) AS purchase_amount,
           CAST(coalesce(sum(_money) FILTER (WHERE transaction_type = 'REFUND'), 0) AS DOUBLE) AS refund_amount
    FROM m WHERE merchant IS NOT NULL AND merchant <> '' GROUP BY merchant
)
SELECT *, CASE WHEN purchase_amount <> 0 THEN refund_amount / purchase_amount END AS refund_ratio FROM a WHERE purchases > 0
