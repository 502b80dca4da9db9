"""Readers and writers: landed files, the store, snapshots and relational databases."""
