"""Jobs that read input directories, run operators, write outputs and report results. Each is a CLI command."""
