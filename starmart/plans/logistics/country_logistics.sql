SELECT country,
    avg(days_to_ship) AS avg_days_to_ship,
    count(*) FILTER (is_late = 1) AS late_orders,
    late_orders / nullif(count(order_number), 0) AS late_shipment_rate,
    count(order_number) AS total_orders,
    CAST(sum(units) AS BIGINT) AS total_units,
    total_units / nullif(total_orders, 0) AS avg_units_per_order
FROM {{order_fulfilment}}
GROUP BY country
