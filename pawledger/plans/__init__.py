"""The clinic's jobs: reports, loads, checks, maintenance and input/output, one function per job."""
