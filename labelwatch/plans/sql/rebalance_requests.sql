SELECT msg_offset, value FROM request_messages
