SELECT * FROM {{country_logistics}}
