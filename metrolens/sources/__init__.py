"""Raw feed schemas, readers, validation, and table writers."""
