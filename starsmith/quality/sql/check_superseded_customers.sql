-- Customer records that lose to another of the same id.
SELECT * FROM ranked_customer_records WHERE flag_last > 1
