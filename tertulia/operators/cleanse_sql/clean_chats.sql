SELECT * FROM c_clean
