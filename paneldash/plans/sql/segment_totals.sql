SELECT * FROM segtot
