"""Jobs that read stored tables, run the operators and write layers."""
