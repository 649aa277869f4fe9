SELECT * FROM dim_chats
