"""Batch jobs that write their results to an output directory.

Each ``write_*`` function takes DataFrames; the matching ``run_*`` function takes paths instead and
is called by the CLI. Jobs never overwrite or delete an existing directory.
"""
