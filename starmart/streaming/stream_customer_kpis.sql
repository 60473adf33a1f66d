SELECT * FROM {{lifetime_figures}}
