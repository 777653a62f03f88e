"""End-to-end jobs, run by the CLI, that read input paths and write results."""
