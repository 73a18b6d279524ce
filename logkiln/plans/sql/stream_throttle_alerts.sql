SELECT * FROM {{notifications}}
