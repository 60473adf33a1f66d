-- The persona of each of the 125 score codes.
SELECT rfm_code,
    CASE
        WHEN rfm_code SIMILAR TO '[45][45][45]' THEN 'Champions'
        WHEN rfm_code SIMILAR TO '[45][12].' THEN 'New Customers'
        WHEN rfm_code SIMILAR TO '[12][45].' THEN 'At Risk (Can''t Lose)'
        WHEN rfm_code SIMILAR TO '[12].[45]' THEN 'Big Spenders at Risk'
        WHEN rfm_code SIMILAR TO '3[345].' THEN 'Potential Loyalists'
        ELSE 'Needs Attention'
    END AS customer_persona
FROM (SELECT CAST(range AS VARCHAR) AS rfm_code FROM range(111, 556))
WHERE rfm_code SIMILAR TO '[1-5]+'
