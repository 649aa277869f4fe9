SELECT * FROM msg_clean
