"""Writers: the keyed-table upsert, text landing, key export and topic encoding."""
