SELECT * FROM e_clean
