-- An expression: whether a customer row breaks a text limit.
length(customer_number) > 20 OR length(first_name) > 50 OR length(last_name) > 50 OR length(country) > 50
    OR length(marital_status) > 15 OR length(gender) > 10
