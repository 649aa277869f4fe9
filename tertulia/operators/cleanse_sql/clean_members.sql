SELECT * FROM mb_clean
