"""DataFrame transforms the jobs are built from."""
