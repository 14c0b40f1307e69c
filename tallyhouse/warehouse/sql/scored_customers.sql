-- Quintiles and segments for a relation named measures with recency_days, frequency, monetary and tie_break.
SELECT * EXCLUDE (tie_break),
       CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
            WHEN least(r_score, f_score) >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New/Promising'
            WHEN r_score <= 2 AND least(f_score, m_score) >= 4 THEN 'At-Risk'
            WHEN greatest(r_score, f_score) <= 2 THEN 'Lost'
            ELSE 'Others' END AS segment
FROM (SELECT *,
             (ntile(5) OVER (ORDER BY recency_days DESC, tie_break))::INT AS r_score,
             (ntile(5) OVER (ORDER BY frequency, tie_break))::INT AS f_score,
             (ntile(5) OVER (ORDER BY monetary NULLS FIRST, tie_break))::INT AS m_score
      FROM measures)
