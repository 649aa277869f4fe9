SELECT * FROM b_merged
