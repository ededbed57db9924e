SELECT * FROM compacted_messages
