SELECT * FROM e_merged
