"""Jobs that read and write a warehouse."""
