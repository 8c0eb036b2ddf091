-- Raw product versions without a usable cost, or whose start sorts after their end.
SELECT *, coalesce($int(prd_cost) < 0, true) AS bad_cost,
       coalesce(prd_start_dt > prd_end_dt, false) AS starts_after_end
FROM crm_prd_info
WHERE bad_cost OR starts_after_end
