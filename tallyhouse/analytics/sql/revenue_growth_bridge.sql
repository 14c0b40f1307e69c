WITH spend AS (
    SELECT coalesce(customer_id::VARCHAR, 'guests') AS buyer, month_start, sum(revenue) AS amount,
           month_start = min(month_start) OVER (PARTITION BY buyer) AS is_first
    FROM ${sale_lines}
    GROUP BY buyer, month_start
), earlier AS (SELECT buyer, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, amount AS before FROM spend),
changes AS (
    SELECT *, buyer <> 'guests' AS known, coalesce(amount, 0) - coalesce(before, 0) AS change
    FROM spend FULL JOIN earlier USING (buyer, month_start)
)
SELECT month_start, coalesce(sum(before), 0) AS prev_month_revenue,
       sum(if(known AND is_first, change, 0)) AS acquired,
       sum(if(known AND NOT is_first AND before IS NULL, change, 0)) AS reactivated,
       sum(if(known AND amount > before, change, 0)) AS expansion,
       sum(if(known AND amount < before, change, 0)) AS contraction,
       sum(if(known AND amount IS NULL, change, 0)) AS lapsed,
       sum(if(known, 0, change)) AS guests,
       coalesce(sum(amount), 0) AS revenue
FROM changes
WHERE month_start <= (SELECT max(month_start) FROM spend)
GROUP BY month_start
