SELECT * FROM b_clean
