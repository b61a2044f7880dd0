"""Jobs that read and write persisted tables, shared by the CLI and the named queries."""
