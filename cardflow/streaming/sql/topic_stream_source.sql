SELECT * FROM pos_messages
