SELECT * FROM egrowth
