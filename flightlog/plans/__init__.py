"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the Parquet tables balloon_log, relay_batches,
observatories and kv_pairs.
"""
