SELECT * FROM geo
