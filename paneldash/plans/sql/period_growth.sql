SELECT * FROM growth
