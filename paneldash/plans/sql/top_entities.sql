SELECT * FROM top10
