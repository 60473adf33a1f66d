SELECT metrics.*, age_group, r_score, f_score, m_score, rfm_code, customer_persona,
    country_total_profit, profit_contribution_pct
FROM {{customer_base_metrics}} AS metrics
JOIN {{customer_age_band}} USING (customer_key)
JOIN {{customer_rfm_scores}} USING (customer_key)
JOIN {{customer_persona}} USING (customer_key)
JOIN {{country_profit_share}} USING (customer_key)
