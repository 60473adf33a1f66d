SELECT CAST(grouping(country, age_group, gender) AS INTEGER) AS level, country, age_group, gender,
    count(*) AS customers,
    CAST(sum(total_orders) AS BIGINT) AS orders,
    sum(total_revenue) AS revenue,
    sum(total_profit) AS profit
FROM {{lifetime_figures}}
JOIN dim_customers USING (customer_key)
JOIN {{customer_age_band}} USING (customer_key)
GROUP BY CUBE (country, age_group, gender)
HAVING count(*) > 0
