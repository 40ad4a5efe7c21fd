"""Working with the cluster: sessions, shared folders, scratch tables and concurrent actions."""
