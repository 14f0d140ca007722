"""End-to-end jobs that read their input, write output tables and report the results.

Every job can be rerun, including after an interruption, and overwrites its previous output.
"""
