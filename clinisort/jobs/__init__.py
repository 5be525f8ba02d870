"""Jobs that modify persistent state: tables, object store files and models."""
