-- Growth in whole hundredths of a percent, for a relation named months with year_month and revenue.
SELECT * EXCLUDE (change, base),
       (sign(change) * sign(base) * ((20000 * abs(change) + abs(base)) // (2 * abs(base))) * 0.01)::DECIMAL(23, 2)
           AS mom_growth_pct
FROM (SELECT *, ((revenue - prev_month_revenue) * 100)::HUGEINT AS change,
             nullif((prev_month_revenue * 100)::HUGEINT, 0) AS base
      FROM (SELECT months.*, earlier.revenue AS prev_month_revenue
            FROM months ASOF LEFT JOIN months AS earlier ON months.year_month > earlier.year_month))
