SELECT DISTINCT transaction_id, created_at AS paid_at, created_at + INTERVAL 1 HOUR AS due_at
FROM payment_transaction payment
WHERE translate(pay_status, 'CAPTURED', 'captured') = 'captured'
  AND transaction_id IS NOT NULL AND created_at IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM purchase_summary purchase
      WHERE purchase.transaction_id = payment.transaction_id
        AND abs(epoch_us(purchase.received_at) - epoch_us(payment.created_at)) <= 3600000000
  )
