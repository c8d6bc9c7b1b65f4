"""Readers and writers: landed tables, JSON feed frames, binary Avro messages."""
