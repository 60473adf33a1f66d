SELECT * FROM {{month_trends}}
