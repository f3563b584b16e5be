"""DataFrame-to-DataFrame operators the load, the checks and the reports are built from."""
