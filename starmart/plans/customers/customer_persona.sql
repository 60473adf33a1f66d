SELECT customer_key, rfm_code, customer_persona
FROM {{customer_rfm_scores}}
JOIN {{persona_of_code}} ON rfm_code = CAST(100 * r_score + 10 * f_score + m_score AS VARCHAR)
