SELECT * FROM u_clean
