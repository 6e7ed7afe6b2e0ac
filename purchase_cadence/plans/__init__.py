"""End-to-end jobs that read input files or tables, persist their results, and can be rerun or resumed."""
